"""Structured Streaming jobs: topic ingestion, windowed counts, live pod state, flow labels."""
