"""Structured Streaming jobs: incremental ingestion and running totals."""
