"""Reading the source tables and the feed payloads, and writing feeds out."""
