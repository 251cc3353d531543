"""Incremental ingest of feed payloads and the per-viewer event store."""
