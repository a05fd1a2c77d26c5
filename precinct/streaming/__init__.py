"""Structured Streaming jobs over landed snapshot and occurrence files."""
