"""Structured Streaming jobs over the record topic."""
