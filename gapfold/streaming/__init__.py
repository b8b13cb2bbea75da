"""Structured Streaming jobs that ingest files from input directories."""
