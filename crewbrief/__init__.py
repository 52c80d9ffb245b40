"""Synchronize a railway's staff, work orders and pre-work briefings using Spark."""

__version__ = "0.1.0"
