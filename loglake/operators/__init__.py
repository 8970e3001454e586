"""DataFrame-to-DataFrame steps of the ingest and the reports built on the store."""
