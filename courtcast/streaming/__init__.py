"""Structured Streaming ingest jobs that converge to the batch tables."""
