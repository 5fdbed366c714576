"""Structured Streaming jobs. Each processes the files that arrived since its last run."""
