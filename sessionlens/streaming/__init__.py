"""Structured Streaming jobs: continuous event ingest and session catalog."""
