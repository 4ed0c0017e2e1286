"""Structured Streaming versions of the ingest and unify jobs."""
