"""Structured Streaming jobs over delivered shift files as they land."""
