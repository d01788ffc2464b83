"""Structured Streaming jobs over arriving reviews and delivered files."""
