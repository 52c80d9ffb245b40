"""Batch jobs. Each job reads from a store, composes operators and writes its outputs in a single commit."""
