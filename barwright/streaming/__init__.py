"""Structured Streaming jobs that incrementally update topics and tables."""
