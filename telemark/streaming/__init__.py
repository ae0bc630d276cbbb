"""Structured Streaming jobs: the ingest stream and line-stream utilities."""
