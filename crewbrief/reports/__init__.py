"""Read-only reports on briefings, feeds and the state of the stored tables."""
