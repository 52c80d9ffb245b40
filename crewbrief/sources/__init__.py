"""Data sources and sinks: directories, databases, feeds and external services."""
