"""Structured Streaming jobs: incremental ingest of tracking weeks and feed linking."""
