"""Continuous jobs on Structured Streaming file sources."""
