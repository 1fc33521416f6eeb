"""Structured Streaming jobs: feed ingest, replication and continuous marts."""
