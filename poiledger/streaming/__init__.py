"""Structured Streaming jobs that process incoming change files and edits."""
