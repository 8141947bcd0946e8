"""Structured Streaming versions of the scoring, alerting and maintenance paths."""
