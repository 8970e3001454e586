"""Batch normalisation: parse time, keep one row per (Time, Item), derive partitions, order.

Dedup uses ``row_number() = 1`` over (Time, Item) ordered by arrival, which
Spark plans as a WindowGroupLimit before and after the shuffle, so duplicates
are already reduced map-side.  The arrival order makes the winner deterministic,
unlike ``dropDuplicates``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.functions.times import parse_time, require_time
from loglake.functions.values import number_value
from loglake.schema import STORE_COLUMNS

KEY = ("Time", "Item")


def parse_times(df: DataFrame, strict: bool = True, column: str = "Time", context: str | None = "source_file") -> DataFrame:
    """Time text to a naive timestamp; with ``strict`` a malformed non-empty text fails the job. Parsed times stay."""
    if isinstance(df.schema[column].dataType, T.TimestampNTZType):
        return df
    if strict:
        ctx = F.col(context) if context and context in df.columns else None
        return df.withColumn(column, require_time(F.col(column), ctx))
    return df.withColumn(column, parse_time(F.col(column)))


def with_partitions(df: DataFrame, time: str = "Time") -> DataFrame:
    """Adds integer ``year`` and ``month`` of Time, null with it."""
    return df.withColumns({"year": F.year(time).cast("int"), "month": F.month(time).cast("int")})


def keep_one(df: DataFrame, order: Sequence[Column], keys: Sequence[str] = KEY) -> DataFrame:
    """The first row per key under ``order`` (nulls in keys form their own key value)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def normalize_batch(batch: DataFrame, keep: str = "first", value_type: str = "string") -> DataFrame:
    """A delivered long batch (arrival, Time text, Item, Value, source_file, created_at) to store rows.

    The lowest arrival wins per (parsed Time, Item) with ``keep='first'``; the
    highest with ``keep='last'``.  Rows with equal arrival are exact repeats.
    """
    order = [F.col("arrival").asc()] if keep == "first" else [F.col("arrival").desc()]
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    df = keep_one(parse_times(batch), order)
    df = with_partitions(df)
    if value_type == "double":
        df = df.withColumn("Value", number_value("Value"))
    elif value_type != "string":
        raise ValueError("value_type must be 'string' or 'double'")
    return df.select(*STORE_COLUMNS)


def batch_with_turns(batch: DataFrame) -> DataFrame:
    """All rows of a delivered batch as store rows, with their ``turn`` among those of one key by arrival, from 1."""
    turn = F.row_number().over(Window.partitionBy(*KEY).orderBy("arrival"))
    return with_partitions(parse_times(batch).withColumn("turn", turn)).select(*STORE_COLUMNS, "turn")


def dedup_with_arrival(batch: DataFrame, keep: str = "first") -> DataFrame:
    """As normalize_batch's dedup, keeping the winner's arrival and no partitions."""
    order = [F.col("arrival").asc()] if keep == "first" else [F.col("arrival").desc()]
    df = keep_one(parse_times(batch), order)
    return df.select("Time", "Item", "arrival", "Value", "source_file", "created_at")


def sorted_with_position(df: DataFrame) -> DataFrame:
    """Batch rows in their defined order (Time nulls first, Item, created_at) with a 1-based position.

    The global sort is range-partitioned.  Each row's position is its partition's
    offset (a running sum over per-partition counts, one small row per partition)
    plus its index inside the partition, taken from ``monotonically_increasing_id``.
    The sorted rows are checkpointed first so that both uses see the same
    partitioning; no task ever holds more than its own partition.
    """
    ordered = df.orderBy(
        F.col("Time").asc_nulls_first(), F.col("Item").asc_nulls_first(), F.col("created_at").asc_nulls_first()
    ).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.withColumns(
        {"_pid": F.shiftright("_mid", 33), "_idx": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))}
    ).checkpoint()
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    # One row per partition of the sorted batch: small and bounded by the partition count.
    return ordered.join(F.broadcast(offsets), "_pid").select(
        (F.col("_off") + F.col("_idx") + 1).alias("position"), *df.columns
    )
