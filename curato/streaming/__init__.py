"""Structured Streaming jobs: incremental ingest of complete runs and the
landing monitor."""
