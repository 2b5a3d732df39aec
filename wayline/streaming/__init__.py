"""Streaming jobs: continuous ingest and continuously maintained daily counts."""
