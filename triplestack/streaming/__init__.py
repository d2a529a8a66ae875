"""Structured Streaming jobs over landing graph files."""
