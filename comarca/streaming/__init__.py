"""Structured Streaming jobs over the income feed."""
