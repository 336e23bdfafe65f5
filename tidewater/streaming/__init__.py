"""Structured Streaming jobs: windowed and running counts, stream joins, checkpointed ingest."""
