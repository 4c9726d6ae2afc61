"""Structured Streaming jobs: continuous ingest and continuous retrieval."""
