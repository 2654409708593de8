"""Structured Streaming jobs: message ingestion, fact streams, live volume, change feeds."""
