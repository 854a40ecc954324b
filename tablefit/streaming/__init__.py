"""Incremental jobs on Structured Streaming: loads, cleaning, scoring and run tracking."""
