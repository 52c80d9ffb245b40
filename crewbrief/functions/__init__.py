"""Column expressions for text, timestamps, payload parsing and request signing."""
