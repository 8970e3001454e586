"""loglake: wide time-series CSV exports to one long, partitioned store of readings, on Spark.

Export files from data loggers carry three header rows (channel id, name, unit) and one
line per time.  The library reads them (loose or inside ZIP archives, in UTF-8,
Shift-JIS or CP932), reshapes them to one reading per (Time, Item), removes
duplicates deterministically and upserts the result into a Parquet store
partitioned by year and month, where the newest ingestion wins per key.

Subpackages:

- ``functions``: column expressions (time parsing, numeric detection, header keys, CSV cells).
- ``sources``: file listings, archive members, encoding detection, table and store readers.
- ``operators``: DataFrame-to-DataFrame steps (reshape, dedup, upsert, reports).
- ``plans``: whole jobs and named queries over the input tables.
- ``streaming``: Structured Streaming versions of the ingest and feed operators.
"""

__version__ = "0.1.0"
