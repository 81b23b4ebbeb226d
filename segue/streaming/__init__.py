"""Structured Streaming jobs that update saved tables with exactly-once semantics across restarts."""
