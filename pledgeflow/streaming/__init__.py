"""Structured Streaming jobs: export ingest, constraint gate and current campaign state."""
