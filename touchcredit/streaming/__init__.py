"""Structured Streaming jobs over the touch log."""
