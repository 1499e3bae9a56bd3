"""Structured Streaming jobs: file arrivals, table appends, live silver."""
