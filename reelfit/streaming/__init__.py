"""Structured Streaming jobs that incrementally update tables from event streams."""
