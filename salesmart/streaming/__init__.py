"""Structured Streaming jobs over arriving marketplace extracts."""
