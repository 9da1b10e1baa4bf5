"""Structured Streaming counterparts of the scheduled jobs."""
