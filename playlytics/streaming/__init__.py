"""Continuously running versions of the play-log jobs (Structured Streaming)."""
