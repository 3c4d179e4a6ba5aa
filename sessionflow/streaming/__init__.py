"""Structured Streaming jobs: the stateful sessionizer and stream monitors."""
