"""Structured Streaming forms of the ingest and of the readings-feed operators."""
