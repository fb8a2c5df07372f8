"""Structured Streaming jobs that keep maintained tables current as feeds arrive."""
