"""Incremental jobs fed by Structured Streaming sources."""
