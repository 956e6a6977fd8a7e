"""Structured Streaming jobs: continuous daily ingest, live monthly mart, rejects monitor."""
