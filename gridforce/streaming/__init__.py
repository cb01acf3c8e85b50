"""Structured Streaming jobs over the raw archive."""
