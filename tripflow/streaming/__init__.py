"""Structured Streaming jobs: continuous ingestion and incrementally maintained aggregates."""
