"""Structured Streaming versions of the ingest and rollup jobs."""
