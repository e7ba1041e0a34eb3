"""Restartable Structured Streaming jobs over arriving pages and fetch attempts."""
