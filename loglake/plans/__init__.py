"""Whole jobs (read a batch, ingest it) and named queries over the input tables."""
