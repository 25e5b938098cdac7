"""Structured Streaming jobs: exports typed, counted and merged as they arrive."""
