"""Structured Streaming jobs that incrementally update stored tables as usage, statements and billed lines arrive."""
