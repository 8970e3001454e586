"""Readers for the input tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder, e.g. ``export_files``, ``batch_readings`` or ``store_readings``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
