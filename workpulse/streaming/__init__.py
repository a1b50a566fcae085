"""Structured Streaming jobs: landing, ingest, continuous aggregates, alerts."""
