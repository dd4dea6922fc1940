"""Structured Streaming jobs over extracts that arrive as files."""
