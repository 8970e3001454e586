"""Queries over a delivered long batch (``batch_readings``): dedup, parsing, ordering, conflicts.

A batch row is (arrival, Time text, Item, Value, source_file, created_at);
rows with equal arrival are exact repeats of one delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions.times import parse_time
from loglake.operators.normalize import dedup_with_arrival, normalize_batch as _normalize, parse_times, sorted_with_position
from loglake.sources.tables import read_table


def _batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "batch_readings")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (parsed Time, Item): the lowest arrival, with its arrival."""
    return dedup_with_arrival(_batch(spark, data_dir), keep="first")


DEDUP_KEEP_FIRST_SQL = """
SELECT Time, Item, arrival, Value, source_file, created_at FROM (
  SELECT strptime(Time, '%Y/%m/%d %H:%M:%S') AS Time, Item, arrival, Value, source_file, created_at,
         row_number() OVER (PARTITION BY strptime(Time, '%Y/%m/%d %H:%M:%S'), Item ORDER BY arrival) AS rn
  FROM batch_readings) WHERE rn = 1
"""


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (parsed Time, Item): the highest arrival."""
    return dedup_with_arrival(_batch(spark, data_dir), keep="last")


DEDUP_KEEP_LAST_SQL = DEDUP_KEEP_FIRST_SQL.replace("ORDER BY arrival)", "ORDER BY arrival DESC)")


def remove_exact_repeats(batch: DataFrame) -> DataFrame:
    return batch.distinct()


def exact_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole rows delivered twice collapse to one; nothing is parsed or re-rendered."""
    return remove_exact_repeats(_batch(spark, data_dir)).select("arrival", "Time", "Item", "Value", "source_file", "created_at")


EXACT_REPEAT_REMOVAL_SQL = "SELECT DISTINCT arrival, Time, Item, Value, source_file, created_at FROM batch_readings"


def time_texts(batch: DataFrame) -> DataFrame:
    """Every distinct non-null time text with its parse, validity and partition."""
    counts = batch.where(F.col("Time").isNotNull()).groupBy(F.col("Time").alias("time_text")).agg(F.count(F.lit(1)).alias("rows"))
    ts = parse_time(F.col("time_text"))
    return counts.select(
        "time_text",
        ts.isNotNull().alias("valid"),
        ts.alias("Time"),
        F.year(ts).cast("int").alias("year"),
        F.month(ts).cast("int").alias("month"),
        "rows",
    )


def parse_batch_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw time text parsed to a naive timestamp with its year and month."""
    return time_texts(_batch(spark, data_dir))


PARSE_BATCH_TIMES_SQL = """
SELECT Time AS time_text, try_strptime(Time, '%Y/%m/%d %H:%M:%S') IS NOT NULL AS valid,
       try_strptime(Time, '%Y/%m/%d %H:%M:%S') AS Time,
       CAST(year(try_strptime(Time, '%Y/%m/%d %H:%M:%S')) AS INTEGER) AS year,
       CAST(month(try_strptime(Time, '%Y/%m/%d %H:%M:%S')) AS INTEGER) AS month, count(*) AS rows
FROM batch_readings WHERE Time IS NOT NULL GROUP BY Time
"""


def normalize_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse time, keep the first arrival per (Time, Item), derive year and month."""
    return _normalize(_batch(spark, data_dir))


NORMALIZE_BATCH_SQL = """
SELECT Time, Item, Value, source_file, created_at, CAST(year(Time) AS INTEGER) AS year,
       CAST(month(Time) AS INTEGER) AS month FROM (
  SELECT strptime(Time, '%Y/%m/%d %H:%M:%S') AS Time, Item, Value, source_file, created_at,
         row_number() OVER (PARTITION BY strptime(Time, '%Y/%m/%d %H:%M:%S'), Item ORDER BY arrival) AS rn
  FROM batch_readings) WHERE rn = 1
"""


def sorted_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised batch in its defined order, with each row's 1-based position."""
    return sorted_with_position(_normalize(_batch(spark, data_dir)))


SORTED_BATCH_SQL = f"""
SELECT row_number() OVER (ORDER BY Time ASC NULLS FIRST, Item, created_at) AS position, *
FROM ({NORMALIZE_BATCH_SQL})
"""


def months_touched(normalized: DataFrame) -> DataFrame:
    return normalized.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


def touched_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store partitions a batch touches (the null pair included), with its rows in each."""
    return months_touched(_normalize(_batch(spark, data_dir)))


TOUCHED_MONTHS_SQL = f"SELECT year, month, count(*) AS rows FROM ({NORMALIZE_BATCH_SQL}) GROUP BY year, month"


def value_conflicts(batch: DataFrame) -> DataFrame:
    """Keys delivered more than once with disagreeing values (null is a value of its own)."""
    once = parse_times(batch.dropDuplicates(["arrival"]))
    agg = once.groupBy("Time", "Item").agg(
        F.count_distinct("arrival").alias("versions"),
        F.array_sort(F.collect_set("Value")).alias("values"),
        F.bool_or(F.col("Value").isNull()).alias("has_null"),
        F.min_by("Value", "arrival").alias("first_value"),
    )
    return agg.where(F.size("values") + F.col("has_null").cast("int") > 1)


def batch_value_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys delivered more than once in a batch with disagreeing values."""
    return value_conflicts(_batch(spark, data_dir))


BATCH_VALUE_CONFLICTS_SQL = """
WITH b AS (SELECT DISTINCT ON (arrival) strptime(Time, '%Y/%m/%d %H:%M:%S') AS Time, Item, Value, arrival FROM batch_readings)
SELECT Time, Item, count(DISTINCT arrival) AS versions,
       list_sort(list_distinct(list(Value) FILTER (WHERE Value IS NOT NULL))) AS "values",
       bool_or(Value IS NULL) AS has_null, list(Value ORDER BY arrival)[1] AS first_value
FROM b GROUP BY Time, Item
HAVING count(DISTINCT Value) + CAST(bool_or(Value IS NULL) AS INTEGER) > 1
"""


def heavy_channels(batch: DataFrame, share: float = 0.0095) -> DataFrame:
    """Channels carrying more than ``share`` of the batch's rows, with their row counts.

    Counts are exact: a grouped count with map-side partial aggregation is as cheap
    as a sketch here and never errs.  The threshold sits between the 0.9% floor and
    the 1% ceiling of the report's definition.
    """
    per_item = batch.groupBy("Item").agg(F.count(F.lit(1)).alias("est_rows"))
    # The total is a single row, so broadcasting it is bounded.
    total = batch.agg(F.count(F.lit(1)).alias("n")).withColumn("_k", F.lit(1))
    joined = per_item.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return joined.where(F.col("est_rows") > F.col("n") * F.lit(share)).select("Item", "est_rows")


def approx_heavy_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channels that carry the most readings in a delivered batch."""
    return heavy_channels(_batch(spark, data_dir))
