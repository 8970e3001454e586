"""Command-line entry for the ingest job, for ``spark-submit`` or ``python -m loglake.cli``.

Example::

    python -m loglake.cli --input /landing/inbox/ --store /warehouse/readings
    spark-submit --py-files loglake.zip loglake/cli.py --input /landing/inbox/ --store /warehouse/readings

Prints one JSON line with the run stamp, the month folders rewritten and the run summary.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from loglake.plans.ingest import LoadOptions, ingest
from loglake.schema import DEFAULT_PATTERNS


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(description="Load wide CSV exports into the partitioned readings store.")
    p.add_argument("--input", required=True, help="folder the export files land in")
    p.add_argument("--store", required=True, help="folder of the readings store")
    p.add_argument("--pattern", action="append", help="name pattern a file must contain (repeatable)")
    p.add_argument("--recursive", action="store_true", help="also select CSV files in subfolders")
    p.add_argument("--drop-last", choices=["always", "if_unnamed"], default="always")
    p.add_argument("--keep", choices=["first", "last"], default="first")
    p.add_argument("--run-at", help="run stamp (ISO-8601); defaults to now, in UTC")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> dict:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("loglake-ingest").getOrCreate()
    options = LoadOptions(
        folder=args.input,
        patterns=tuple(args.pattern or DEFAULT_PATTERNS),
        recursive=args.recursive,
        drop_last=args.drop_last,
        keep=args.keep,
    )
    result = ingest(spark, args.input, args.store, args.run_at, options)
    summary = {r["metric"]: r["count"] for r in result["summary"].collect()}
    out = {"run_at": result["run_at"], "months": result["months"], "summary": summary}
    print(json.dumps(out))
    return out


if __name__ == "__main__":
    main()
