"""Readers of stored tables and landed feeds, and file sinks."""
