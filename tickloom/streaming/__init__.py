"""Structured Streaming jobs that incrementally update stored tables, handling late and duplicate input."""
