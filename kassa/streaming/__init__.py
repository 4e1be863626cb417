"""Structured Streaming jobs over the posting feed."""
