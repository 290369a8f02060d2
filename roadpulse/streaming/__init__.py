"""Structured Streaming jobs over the speed feed: ingest, dedup, live counts, episodes and alerts."""
