"""Structured Streaming jobs: exactly-once ingest, live monthly changes, anomaly alerts."""
