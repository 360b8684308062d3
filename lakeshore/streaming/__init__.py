"""Structured Streaming jobs over landing folders: ingestion, upserts and rollups."""
