"""Structured Streaming jobs over landed files: ingest, refresh, windowed counts and per-user state."""
