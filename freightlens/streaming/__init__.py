"""Structured Streaming jobs over the tracking feed."""
