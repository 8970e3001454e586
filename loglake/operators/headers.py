"""Channel keys from the three header rows of each export text.

Row 1 holds channel ids, row 2 names, row 3 units; field 0 is the time column.
Each row is stripped of Unicode white space at both ends and split at every
comma (quotes ignored, empty fields kept).  Rows are cut to the shortest, and a
repeated ``id<|>name<|>unit`` gets ``_1``, ``_2`` ... from left to right.
All of it is array arithmetic on the file's own row, so no shuffle is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.functions.keys import header_bases, numbered_keys
from loglake.functions.text import split_lines, strip_ws


def clean_text(text: Column) -> Column:
    """Text without a leading byte-order mark."""
    return F.regexp_replace(text, r"^\uFEFF", "")


def header_row(lines: Column, i: int) -> Column:
    return F.split(strip_ws(F.get(lines, i)), ",", -1)


def with_header_columns(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``lines``, ``hdr_ids``, ``hdr_names``, ``hdr_units``, ``n_header``, ``bases`` and ``keys``.

    Texts with fewer than three lines get empty key arrays and ``n_header`` 0.
    """
    lines = split_lines(clean_text(F.col(text)))
    df = df.withColumn("lines", lines)
    enough = F.size("lines") >= 3
    df = df.withColumns(
        {
            "hdr_ids": F.when(enough, header_row(F.col("lines"), 0)),
            "hdr_names": F.when(enough, header_row(F.col("lines"), 1)),
            "hdr_units": F.when(enough, header_row(F.col("lines"), 2)),
        }
    )
    df = df.withColumn(
        "n_header",
        F.when(enough, F.least(F.size("hdr_ids"), F.size("hdr_names"), F.size("hdr_units"))).otherwise(0),
    )
    df = df.withColumn(
        "bases",
        F.when(enough, header_bases(F.col("hdr_ids"), F.col("hdr_names"), F.col("hdr_units"))).otherwise(
            F.array().cast("array<string>")
        ),
    )
    return df.withColumn("keys", numbered_keys(F.col("bases")))


def header_keys(sources: DataFrame) -> DataFrame:
    """One row per decoded file and header position p >= 1: path, member, position, base, key."""
    df = with_header_columns(sources.where(F.col("text").isNotNull()))
    return df.select(
        "path",
        "member",
        F.posexplode(F.arrays_zip(F.col("bases").alias("base"), F.col("keys").alias("key"))).alias("i", "bk"),
    ).select(
        "path",
        "member",
        (F.col("i") + 1).cast("int").alias("position"),
        F.col("bk.base").alias("base"),
        F.col("bk.key").alias("key"),
    )


def key_collisions(keys: DataFrame) -> DataFrame:
    """Files whose numbered keys still collide, e.g. units 'a', 'a', 'a_1' under one id and name.

    One row per file and key carried by more than one position, with the sorted positions.
    Keys of one file are few, so the grouping is cheap; files never split across groups.
    """
    return (
        keys.groupBy("path", "member", "key")
        .agg(F.array_sort(F.collect_list("position")).alias("positions"))
        .where(F.size("positions") > 1)
    )
