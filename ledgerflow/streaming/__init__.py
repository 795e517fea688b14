"""Structured Streaming jobs: change-log append, live loan state, monitor metrics, alerts."""
