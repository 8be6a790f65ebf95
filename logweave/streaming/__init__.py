"""Structured Streaming ingest of request files into the log store."""
