"""Structured Streaming versions of the usage ingest and the tracking state."""
