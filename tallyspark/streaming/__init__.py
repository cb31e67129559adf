"""Incremental ingest of landed export files with Structured Streaming."""
