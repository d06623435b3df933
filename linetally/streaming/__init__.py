"""Incremental jobs: daily merges into stored tables and Structured Streaming."""
