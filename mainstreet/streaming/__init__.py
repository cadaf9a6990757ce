"""Structured Streaming jobs that incrementally update tables during a harvest."""
