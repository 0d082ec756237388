"""Structured Streaming versions of the upsert and dedup jobs."""
