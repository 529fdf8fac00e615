"""Structured Streaming jobs: incremental counts, metrics, ingest and scoring."""
