"""Structured Streaming jobs that incrementally update tables as files, rows and responses arrive."""
