"""Structured Streaming jobs: record ingest into current state, live risk-tier
counts, and daily delivery counts from the delivery log."""
