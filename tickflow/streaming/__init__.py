"""Structured Streaming jobs: ingest, analyses in update or append mode, upserts and replays."""
