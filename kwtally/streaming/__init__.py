"""Structured Streaming jobs: counts kept current as files and lines arrive."""
