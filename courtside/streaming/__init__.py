"""Structured Streaming jobs over landing folders that keep growing."""
