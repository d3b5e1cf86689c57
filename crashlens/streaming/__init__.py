"""Structured Streaming jobs that keep crash results current as rows arrive."""
