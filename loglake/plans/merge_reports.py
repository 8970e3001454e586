"""Queries that confront a delivered batch with the store: the merge and what it changes.

The batch is normalised first (time parsed, first arrival per key), except for
``latest_version_per_key``, which ranks every raw batch row.  Keys are
(Time, Item) with null Time as a key value, so joins use null-safe equality on
Time; Spark still plans them as hash or sort-merge equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions.keys import item_parts
from loglake.operators.normalize import normalize_batch, parse_times, with_partitions
from loglake.operators.upsert import newest_wins, upsert
from loglake.schema import STORE_COLUMNS
from loglake.sources.tables import read_table


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_readings")


def _batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "batch_readings")


def _pair(store: DataFrame, batch: DataFrame, how: str = "inner") -> DataFrame:
    """Store and normalised batch rows side by side on (Time, Item)."""
    s = store.select(*[F.col(c).alias(f"s_{c}") for c in STORE_COLUMNS])
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in STORE_COLUMNS])
    cond = F.col("b_Time").eqNullSafe(F.col("s_Time")) & (F.col("b_Item") == F.col("s_Item"))
    return b.join(s, cond, how)


# ------------------------------------------------------------------ upsert


def upsert_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store after merging the normalised batch: newest stamp wins, batch wins ties."""
    return upsert(_store(spark, data_dir), normalize_batch(_batch(spark, data_dir)))


_NORMALIZED = """
SELECT Time, Item, Value, source_file, created_at, CAST(year(Time) AS INTEGER) AS year,
       CAST(month(Time) AS INTEGER) AS month FROM (
  SELECT strptime(Time, '%Y/%m/%d %H:%M:%S') AS Time, Item, Value, source_file, created_at,
         row_number() OVER (PARTITION BY strptime(Time, '%Y/%m/%d %H:%M:%S'), Item ORDER BY arrival) AS rn
  FROM batch_readings) WHERE rn = 1
"""

UPSERT_STORE_SQL = f"""
SELECT Time, Item, Value, source_file, created_at, year, month FROM (
  SELECT *, row_number() OVER (PARTITION BY Time, Item ORDER BY created_at DESC, is_new DESC) AS rn FROM (
    SELECT *, 0 AS is_new FROM store_readings UNION ALL SELECT *, 1 AS is_new FROM ({_NORMALIZED})))
WHERE rn = 1
"""


def all_versions_newest(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Every store row and every raw batch row as versions; greatest stamp, then batch, then lowest arrival."""
    raw = with_partitions(parse_times(batch)).select(*STORE_COLUMNS, "arrival")
    old = store.select(*STORE_COLUMNS).withColumn("arrival", F.lit(None).cast("long")).withColumn("is_new", F.lit(0))
    versions = old.unionByName(raw.withColumn("is_new", F.lit(1)))
    return newest_wins(versions, [F.col("arrival").asc_nulls_last()]).select(*STORE_COLUMNS)


def latest_version_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest-wins over the store and all raw batch rows together, with no dedup first."""
    return all_versions_newest(_store(spark, data_dir), _batch(spark, data_dir))


LATEST_VERSION_PER_KEY_SQL = """
SELECT Time, Item, Value, source_file, created_at, year, month FROM (
  SELECT *, row_number() OVER (PARTITION BY Time, Item ORDER BY created_at DESC, is_new DESC, arrival ASC NULLS LAST) AS rn
  FROM (SELECT Time, Item, Value, source_file, created_at, year, month, NULL::BIGINT AS arrival, 0 AS is_new FROM store_readings
        UNION ALL
        SELECT t, Item, Value, source_file, created_at, CAST(year(t) AS INTEGER), CAST(month(t) AS INTEGER), arrival, 1
        FROM (SELECT *, strptime(Time, '%Y/%m/%d %H:%M:%S') AS t FROM batch_readings)))
WHERE rn = 1
"""


# ------------------------------------------------------------------ what a merge changes


def corrections(store: DataFrame, batch: DataFrame) -> DataFrame:
    p = _pair(store, batch)
    return p.where(~F.col("b_Value").eqNullSafe(F.col("s_Value"))).select(
        F.col("b_Time").alias("Time"),
        F.col("b_Item").alias("Item"),
        F.col("s_Value").alias("old_value"),
        F.col("s_created_at").alias("old_created_at"),
        F.col("b_Value").alias("new_value"),
        F.col("b_created_at").alias("new_created_at"),
        (F.col("b_created_at") >= F.col("s_created_at")).alias("applied"),
    )


def late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch readings that change a stored value, with old and new versions."""
    return corrections(_store(spark, data_dir), normalize_batch(_batch(spark, data_dir)))


LATE_CORRECTIONS_SQL = f"""
SELECT b.Time, b.Item, s.Value AS old_value, s.created_at AS old_created_at, b.Value AS new_value,
       b.created_at AS new_created_at, b.created_at >= s.created_at AS applied
FROM ({_NORMALIZED}) b JOIN store_readings s ON b.Time IS NOT DISTINCT FROM s.Time AND b.Item = s.Item
WHERE b.Value IS DISTINCT FROM s.Value
"""


def null_replacements(store: DataFrame, batch: DataFrame) -> DataFrame:
    p = _pair(store, batch)
    return p.where(
        F.col("s_Value").isNotNull() & F.col("b_Value").isNull() & (F.col("b_created_at") >= F.col("s_created_at"))
    ).select(
        F.col("b_Time").alias("Time"),
        F.col("b_Item").alias("Item"),
        F.col("s_Value").alias("old_value"),
        F.col("s_source_file").alias("old_source_file"),
        F.col("b_source_file").alias("new_source_file"),
    )


def null_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored values that an upsert replaces with null (nulls are data; a newer empty cell wins)."""
    return null_replacements(_store(spark, data_dir), normalize_batch(_batch(spark, data_dir)))


NULL_OVERWRITES_SQL = f"""
SELECT b.Time, b.Item, s.Value AS old_value, s.source_file AS old_source_file, b.source_file AS new_source_file
FROM ({_NORMALIZED}) b JOIN store_readings s ON b.Time IS NOT DISTINCT FROM s.Time AND b.Item = s.Item
WHERE s.Value IS NOT NULL AND b.Value IS NULL AND b.created_at >= s.created_at
"""


def change_summary(store: DataFrame, batch: DataFrame) -> DataFrame:
    p = _pair(store, batch, "left")
    in_store = F.col("s_Item").isNotNull()
    wins = F.col("b_created_at") >= F.col("s_created_at")
    same = F.col("b_Value").eqNullSafe(F.col("s_Value"))
    return p.groupBy(F.col("b_year").alias("year"), F.col("b_month").alias("month")).agg(
        F.count_if(~in_store).alias("inserted"),
        F.count_if(in_store & wins & ~same).alias("updated"),
        F.count_if(in_store & wins & same).alias("restamped"),
        F.count_if(in_store & ~wins).alias("store_kept"),
    )


def upsert_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of the batch: keys inserted, values updated, values restamped and store versions kept."""
    return change_summary(_store(spark, data_dir), normalize_batch(_batch(spark, data_dir)))


UPSERT_CHANGE_SUMMARY_SQL = f"""
SELECT b.year, b.month,
       count(*) FILTER (WHERE s.Item IS NULL) AS inserted,
       count(*) FILTER (WHERE s.Item IS NOT NULL AND b.created_at >= s.created_at AND b.Value IS DISTINCT FROM s.Value) AS updated,
       count(*) FILTER (WHERE s.Item IS NOT NULL AND b.created_at >= s.created_at AND b.Value IS NOT DISTINCT FROM s.Value) AS restamped,
       count(*) FILTER (WHERE s.Item IS NOT NULL AND b.created_at < s.created_at) AS store_kept
FROM ({_NORMALIZED}) b LEFT JOIN store_readings s ON b.Time IS NOT DISTINCT FROM s.Time AND b.Item = s.Item
GROUP BY b.year, b.month
"""


# ------------------------------------------------------------------ channel checks over both inputs


def unit_conflicts(store: DataFrame, batch: DataFrame) -> DataFrame:
    items = store.select("Item").unionByName(batch.select("Item")).distinct()
    cid, name, unit = item_parts("Item")
    parts = items.select("Item", cid.alias("channel_id"), name.alias("name"), unit.alias("unit")).where(F.col("channel_id") != "")
    return (
        parts.groupBy("channel_id")
        .agg(
            F.array_sort(F.collect_set("name")).alias("names"),
            F.array_sort(F.collect_set("unit")).alias("units"),
            F.count_distinct("Item").cast("int").alias("items"),
            F.count_distinct("name", "unit").alias("_pairs"),
        )
        .where(F.col("_pairs") > 1)
        .drop("_pairs")
    )


def channel_unit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel ids that appear under more than one name or unit across the store and the batch."""
    return unit_conflicts(_store(spark, data_dir), _batch(spark, data_dir))


def future_readings(store: DataFrame, batch: DataFrame, cutoff: str = "2026-01-01 00:00:00") -> DataFrame:
    cut = F.lit(cutoff).cast("timestamp_ntz")
    cols = ["Time", "Item", "Value", "source_file"]
    s = store.where(F.col("Time") >= cut).select(F.lit("store").alias("origin"), *cols)
    b = batch.where(F.col("Time") >= cut).select(F.lit("batch").alias("origin"), *cols)
    return s.unionByName(b)


def future_time_readings(spark: SparkSession, data_dir: str, cutoff: str = "2026-01-01 00:00:00") -> DataFrame:
    """Readings dated at or after a cut-off, as loggers with a wrong clock write them; reported only."""
    return future_readings(_store(spark, data_dir), normalize_batch(_batch(spark, data_dir)), cutoff)


FUTURE_TIME_READINGS_SQL = f"""
SELECT 'store' AS origin, Time, Item, Value, source_file FROM store_readings WHERE Time >= TIMESTAMP '2026-01-01 00:00:00'
UNION ALL
SELECT 'batch', Time, Item, Value, source_file FROM ({_NORMALIZED}) WHERE Time >= TIMESTAMP '2026-01-01 00:00:00'
"""


def empty_times(store: DataFrame, batch: DataFrame) -> DataFrame:
    cols = ["Item", "Value", "source_file", "created_at"]
    s = store.where(F.col("Time").isNull()).select(F.lit("store").alias("origin"), F.lit(None).cast("long").alias("arrival"), *cols)
    b = batch.where(F.col("Time").isNull()).select(F.lit("batch").alias("origin"), "arrival", *cols).distinct()
    return s.unionByName(b)


def empty_time_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose time cell was empty, which land in the null partition."""
    return empty_times(_store(spark, data_dir), _batch(spark, data_dir))


EMPTY_TIME_READINGS_SQL = """
SELECT 'store' AS origin, NULL::BIGINT AS arrival, Item, Value, source_file, created_at FROM store_readings WHERE Time IS NULL
UNION ALL
SELECT DISTINCT 'batch', arrival, Item, Value, source_file, created_at FROM batch_readings WHERE Time IS NULL
"""


def spacers(store: DataFrame, batch: DataFrame) -> DataFrame:
    def prof(df: DataFrame, origin: str) -> DataFrame:
        return (
            df.where(F.col("Item").startswith("<|><|>"))
            .groupBy("Item")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("Value").alias("non_null"))
            .select(F.lit(origin).alias("origin"), "Item", "rows", "non_null")
        )

    return prof(store, "store").unionByName(prof(batch, "batch"))


def spacer_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels with no id and no name (blank spacer columns) and whether they ever hold data."""
    return spacers(_store(spark, data_dir), _batch(spark, data_dir))


SPACER_CHANNELS_SQL = """
SELECT 'store' AS origin, Item, count(*) AS rows, count(Value) AS non_null FROM store_readings
WHERE starts_with(Item, '<|><|>') GROUP BY Item
UNION ALL
SELECT 'batch', Item, count(*), count(Value) FROM batch_readings WHERE starts_with(Item, '<|><|>') GROUP BY Item
"""
