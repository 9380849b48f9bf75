"""Structured Streaming jobs over arriving observation files."""
