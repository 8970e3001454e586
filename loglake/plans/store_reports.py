"""Reports over the readings store (``store_readings``: one row per (Time, Item)).

Each report has a DataFrame form taking store rows and a named query form taking
``(spark, data_dir)``.  Where a report's result is exact, a DuckDB statement of
the same result sits beside it (``*_SQL``); tests compare the two.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.functions.keys import item_parts
from loglake.functions.times import epoch_seconds, trunc_hour
from loglake.functions.values import number_value
from loglake.operators import store as st
from loglake.operators.series import forward_fill, previous_row, run_ids
from loglake.sources.tables import read_table

# DuckDB form of a plain decimal number test, used by the reference statements below.
_NUM = r"""CASE WHEN regexp_full_match(Value, '[+-]?([0-9]+([.][0-9]+)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(Value AS DOUBLE) END"""


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_readings")


# ------------------------------------------------------------------ monthly_item_stats


def item_month_stats(store: DataFrame) -> DataFrame:
    num = number_value("Value")
    return store.groupBy("Item", "year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("Value").isNull()).alias("nulls"),
        F.count(num).alias("numeric"),
        F.min(num).alias("min_value"),
        F.max(num).alias("max_value"),
        F.avg(num).alias("mean_value"),
    )


def monthly_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and month: rows, nulls, numeric values and their min, max and mean."""
    return item_month_stats(_store(spark, data_dir))


STATS_SCHEMA = "Item string, year int, month int, rows bigint, nulls bigint, numeric bigint, min_value double, max_value double, mean_value double"


def read_monthly_stats(spark: SparkSession, table: str) -> DataFrame:
    """The statistics saved by :func:`refresh_monthly_stats`."""
    return st.read_state(spark, table, st.state_of(spark, table), T.StructType.fromDDL(STATS_SCHEMA))


def refresh_monthly_stats(spark: SparkSession, store: str, table: str) -> list[str]:
    """Bring saved monthly statistics up to date with a store. Returns the months recomputed.

    The table knows which state of the store it shows. Only months that later runs changed are read; all others stay as
    they are. A table that doesn't exist yet is filled from the whole store.
    """
    shown, now = st.state_of(spark, table), st.state_of(spark, store)
    if shown.number:
        months = sorted({part for n in range(shown.source + 1, now.number + 1) for part in st.state_of(spark, store, n).changed})
    else:
        months = list(now.months)
    if not months:
        return []
    run = st.new_run(spark, table)
    stats = item_month_stats(st.read_state(spark, store, st.some_months(now, months)))
    names = T.StructType.fromDDL(STATS_SCHEMA).names
    st.write_months(stats.repartition("year", "month").sortWithinPartitions("year", "month", "Item"), table, run, names)
    return st.commit(spark, table, run, now.run_at, months, source=now.number)


MONTHLY_ITEM_STATS_SQL = f"""
SELECT Item, year, month, count(*) AS rows, count(*) FILTER (WHERE Value IS NULL) AS nulls,
       count(num) AS numeric, min(num) AS min_value, max(num) AS max_value, avg(num) AS mean_value
FROM (SELECT *, {_NUM} AS num FROM store_readings) GROUP BY Item, year, month
"""


# ------------------------------------------------------------------ channel_history


def history_of(store: DataFrame, items: Sequence[str]) -> DataFrame:
    """All readings of some channels, compared as exact text.

    The comparison reaches the Parquet scan, which skips every part of a file whose dictionary of channels lacks them all.
    """
    return store.where(reduce(or_, (F.col("Item") == item for item in dict.fromkeys(items)), F.lit(False)))


# ------------------------------------------------------------------ hourly_resample


def hourly(store: DataFrame) -> DataFrame:
    num = number_value("Value")
    df = store.where(F.col("Time").isNotNull()).select(
        "Item", trunc_hour("Time").alias("hour"), "Time", num.alias("x")
    ).where(F.col("x").isNotNull())
    return df.groupBy("Item", "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mean_value"),
        F.min("x").alias("min_value"),
        F.max("x").alias("max_value"),
        F.min_by("x", "Time").alias("first_value"),
        F.max_by("x", "Time").alias("last_value"),
    )


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every channel resampled to hours: count, mean, extremes, first and last numeric value."""
    return hourly(_store(spark, data_dir))


HOURLY_RESAMPLE_SQL = f"""
SELECT Item, date_trunc('hour', Time) AS hour, count(*) AS n, avg(x) AS mean_value, min(x) AS min_value,
       max(x) AS max_value, arg_min(x, Time) AS first_value, arg_max(x, Time) AS last_value
FROM (SELECT Item, Time, {_NUM} AS x FROM store_readings WHERE Time IS NOT NULL)
WHERE x IS NOT NULL GROUP BY Item, date_trunc('hour', Time)
"""


# ------------------------------------------------------------------ latest_reading_per_item


def latest_per_item(store: DataFrame) -> DataFrame:
    """Map-side partial aggregation keeps a hot channel from landing whole in one task."""
    top = F.max(F.struct("Time", "Value", "source_file", "created_at"))
    return (
        store.where(F.col("Time").isNotNull() & F.col("Value").isNotNull())
        .groupBy("Item")
        .agg(top.alias("t"))
        .select("Item", "t.Time", "t.Value", "t.source_file", "t.created_at")
    )


def latest_reading_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every channel: its most recent non-null reading."""
    return latest_per_item(_store(spark, data_dir))


LATEST_READING_PER_ITEM_SQL = """
SELECT Item, Time, Value, source_file, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY Item ORDER BY Time DESC) AS rn
  FROM store_readings WHERE Time IS NOT NULL AND Value IS NOT NULL) WHERE rn = 1
"""


# ------------------------------------------------------------------ forward_fill_readings


def fill_forward(store: DataFrame) -> DataFrame:
    df = store.where(F.col("Time").isNotNull()).select("Time", "Item", "Value")
    return forward_fill(df, "Item", "Time", "Value", "filled_value").select("Time", "Item", "Value", "filled_value")


def forward_fill_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty readings filled with the channel's previous non-null value."""
    return fill_forward(_store(spark, data_dir))


FORWARD_FILL_READINGS_SQL = """
SELECT Time, Item, Value,
       last_value(Value IGNORE NULLS) OVER (PARTITION BY Item ORDER BY Time
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled_value
FROM store_readings WHERE Time IS NOT NULL
"""


# ------------------------------------------------------------------ reading_gaps


def gaps(store: DataFrame, gap_seconds: int = 86400) -> DataFrame:
    df = store.where(F.col("Time").isNotNull()).select("Item", "Time")
    p = previous_row(df, "Item", "Time", ["Time"])
    secs = epoch_seconds("Time") - epoch_seconds("prev_Time")
    return p.where(F.col("prev_Time").isNotNull()).select(
        "Item", F.col("prev_Time").alias("gap_start"), F.col("Time").alias("gap_end"), secs.alias("gap_seconds_found")
    ).where(F.col("gap_seconds_found") > gap_seconds)


def reading_gaps(spark: SparkSession, data_dir: str, gap_seconds: int = 86400) -> DataFrame:
    """Outages: consecutive readings of a channel more than ``gap_seconds`` apart."""
    return gaps(_store(spark, data_dir), gap_seconds)


READING_GAPS_SQL = """
SELECT Item, gap_start, gap_end, gap_seconds_found FROM (
  SELECT Item, lag(Time) OVER (PARTITION BY Item ORDER BY Time) AS gap_start, Time AS gap_end,
         CAST(epoch(Time) - epoch(lag(Time) OVER (PARTITION BY Item ORDER BY Time)) AS BIGINT) AS gap_seconds_found
  FROM store_readings WHERE Time IS NOT NULL)
WHERE gap_start IS NOT NULL AND gap_seconds_found > 86400
"""


# ------------------------------------------------------------------ pivot_to_wide


def to_wide(store: DataFrame) -> DataFrame:
    """One row per Time with an Item -> Value map; a Time holds at most one entry per channel."""
    return (
        store.where(F.col("Time").isNotNull())
        .groupBy("Time")
        .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("Item", "Value")))).alias("readings"))
    )


def pivot_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long store back as a wide table: one row per time, every channel's value in a map."""
    return to_wide(_store(spark, data_dir))


# ------------------------------------------------------------------ stuck_value_runs


def stuck_runs(store: DataFrame, min_length: int = 5) -> DataFrame:
    df = store.where(F.col("Time").isNotNull()).select("Item", "Time", "Value")
    p = previous_row(df, "Item", "Time", ["Value"])
    starts = F.col("Value").isNull() | F.col("prev_Value").isNull() | (F.col("Value") != F.col("prev_Value"))
    r = run_ids(p, "Item", "Time", starts)
    return (
        r.where(F.col("Value").isNotNull())
        .groupBy("Item", "run_id")
        .agg(
            F.min("Time").alias("run_start"),
            F.max("Time").alias("run_end"),
            F.first("Value").alias("value"),
            F.count(F.lit(1)).alias("length"),
        )
        .where(F.col("length") >= min_length)
        .select("Item", "run_start", "run_end", "value", "length")
    )


def stuck_value_runs(spark: SparkSession, data_dir: str, min_length: int = 5) -> DataFrame:
    """Stuck sensors: runs of at least ``min_length`` identical successive values in a channel."""
    return stuck_runs(_store(spark, data_dir), min_length)


STUCK_VALUE_RUNS_SQL = """
WITH o AS (
  SELECT Item, Time, Value, lag(Value) OVER (PARTITION BY Item ORDER BY Time) AS pv,
         row_number() OVER (PARTITION BY Item ORDER BY Time) AS rn
  FROM store_readings WHERE Time IS NOT NULL),
s AS (
  SELECT *, sum(CASE WHEN Value IS NULL OR pv IS NULL OR Value <> pv THEN 1 ELSE 0 END)
            OVER (PARTITION BY Item ORDER BY Time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM o)
SELECT Item, min(Time) AS run_start, max(Time) AS run_end, first(Value) AS value, count(*) AS length
FROM s WHERE Value IS NOT NULL GROUP BY Item, run_id HAVING count(*) >= 5
"""


# ------------------------------------------------------------------ item_drift_trend


def drift(store: DataFrame) -> DataFrame:
    num = number_value("Value")
    days = epoch_seconds("Time") / F.lit(86400.0)
    df = store.where(F.col("Time").isNotNull()).select("Item", F.year("Time").alias("year"), "Time", num.alias("y"), days.alias("x"))
    df = df.where(F.col("y").isNotNull())
    return (
        df.groupBy("Item", "year")
        .agg(
            F.count(F.lit(1)).alias("n"),
            (F.min("Time") < F.max("Time")).alias("_spread"),
            F.regr_slope("y", "x").alias("slope_per_day"),
            F.avg("y").alias("mean_value"),
        )
        .where("_spread")
        .select("Item", F.col("year").cast("int").alias("year"), "n", "slope_per_day", "mean_value")
    )


def item_drift_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slow sensor drift: least-squares slope of each channel's values per day, per year."""
    return drift(_store(spark, data_dir))


ITEM_DRIFT_TREND_SQL = f"""
SELECT Item, CAST(year(Time) AS INTEGER) AS year, count(*) AS n,
       regr_slope(y, epoch(Time) / 86400.0) AS slope_per_day, avg(y) AS mean_value
FROM (SELECT Item, Time, {_NUM} AS y FROM store_readings WHERE Time IS NOT NULL)
WHERE y IS NOT NULL GROUP BY Item, year(Time) HAVING count(DISTINCT Time) >= 2
"""


# ------------------------------------------------------------------ daily_completeness


def completeness(store: DataFrame) -> DataFrame:
    return (
        store.where(F.col("Time").isNotNull())
        .groupBy("Item", F.to_date("Time").alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count("Value").alias("non_null"))
        .withColumn("filled_share", F.col("non_null") / F.col("rows"))
    )


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and day: readings delivered and the share that carry a value."""
    return completeness(_store(spark, data_dir))


DAILY_COMPLETENESS_SQL = """
SELECT Item, CAST(Time AS DATE) AS day, count(*) AS rows, count(Value) AS non_null,
       count(Value) / count(*) AS filled_share
FROM store_readings WHERE Time IS NOT NULL GROUP BY Item, CAST(Time AS DATE)
"""


# ------------------------------------------------------------------ approximate reports


def value_quantiles(store: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 of each channel's numbers; rank error at most n / accuracy."""
    num = number_value("Value")
    q = F.percentile_approx("x", [0.5, 0.9, 0.99], accuracy)
    return (
        store.select("Item", num.alias("x"))
        .where(F.col("x").isNotNull())
        .groupBy("Item")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("Item", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and upper percentiles of each channel's numeric values."""
    return value_quantiles(_store(spark, data_dir))


def distinct_per_month(store: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per month: exact rows and HLL estimates of distinct Items and source files.

    The sketch keeps exact coupon lists for small cardinalities, so counts up to
    a few hundred come out exact; larger ones are within about 1%.
    """
    return store.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("Item", lg_k)).alias("items"),
        F.hll_sketch_estimate(F.hll_sketch_agg("source_file", lg_k)).alias("files"),
    )


def approx_distinct_items_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct channels and source files per month."""
    return distinct_per_month(_store(spark, data_dir))


#: Rows of one channel are dealt over this many tasks when a model of its channel is joined to them.
SALTS = 32
#: Independent draws of a sample; that one Item misses its bound in all has a chance of about 1e-12.
DRAWS = 3


def join_model(readings: DataFrame, model: DataFrame) -> DataFrame:
    """Readings with their channel's row of ``model``; null Items meet theirs.

    A hot channel is spread over several tasks, and an aggregation by Item that follows
    has to exchange again, so it is partial first.
    """
    salted = model.withColumnRenamed("Item", "_item").withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = readings.withColumn("_deal", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int"))
    return dealt.join(salted, (F.col("_deal") == F.col("_salt")) & F.col("Item").eqNullSafe(F.col("_item"))).drop("_deal", "_salt", "_item")


def sample_per_item(store: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Stratified sample: each row kept with probability ``fraction``, at least one row per Item.

    A row's draw is a hash of (seed, Time, Item), so the same seed gives the same
    rows and no shuffle is needed for the draw.  An Item whose first draw
    misses the expected number by over four standard deviations and one takes the next of
    ``DRAWS`` draws; one that keeps nothing contributes its lowest-draw row instead.
    """
    draws = [F.pmod(F.xxhash64(F.lit(seed + i), "Time", "Item"), F.lit(1 << 53)) / float(1 << 53) for i in range(DRAWS)]
    n = F.count("*")
    room = 4 * F.sqrt(n * fraction * (1 - fraction)) + 1
    counts = store.groupBy("Item").agg(
        F.coalesce(
            *(F.when(F.abs(F.count_if(draw < fraction) - n * fraction) <= room, i) for i, draw in enumerate(draws)), F.lit(0)
        ).alias("_draw"),
        F.array(*(F.min(draw) for draw in draws)).alias("_lowest"),
    )
    drawn = join_model(store.withColumn("_draws", F.array(*draws)), counts)
    own, lowest = (F.get(c, F.col("_draw")) for c in ("_draws", "_lowest"))
    return drawn.where((own < fraction) | (own == lowest)).select(*store.columns)


def sample_readings_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """About one reading in a hundred from every channel, for quick inspection."""
    return sample_per_item(_store(spark, data_dir))


# ------------------------------------------------------------------ catalogues and lineage


def partition_counts(store: DataFrame) -> DataFrame:
    return store.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("Value").alias("values"),
        F.count_distinct("Item").alias("items"),
        F.min("Time").alias("first_time"),
        F.max("Time").alias("last_time"),
        F.max("created_at").alias("last_stamp"),
    )


def store_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of each year and month partition of the store."""
    return partition_counts(_store(spark, data_dir))


STORE_PARTITION_COUNTS_SQL = """
SELECT year, month, count(*) AS rows, count(Value) AS "values", count(DISTINCT Item) AS items,
       min(Time) AS first_time, max(Time) AS last_time, max(created_at) AS last_stamp
FROM store_readings GROUP BY year, month
"""


def catalog(store: DataFrame) -> DataFrame:
    cid, name, unit = item_parts("Item")
    return (
        store.groupBy("Item")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("Value").alias("non_null"),
            F.min("Time").alias("first_time"),
            F.max("Time").alias("last_time"),
        )
        .select("Item", cid.alias("channel_id"), name.alias("name"), unit.alias("unit"), "rows", "non_null", "first_time", "last_time")
    )


def channel_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue of channels: key parts, volume, null share and time coverage per Item."""
    return catalog(_store(spark, data_dir))


CHANNEL_CATALOG_SQL = """
SELECT Item,
       coalesce(string_split(Item, '<|>')[1], '') AS channel_id,
       coalesce(string_split(Item, '<|>')[2], '') AS name,
       CASE WHEN len(string_split(Item, '<|>')) >= 3
            THEN array_to_string(string_split(Item, '<|>')[3:], '<|>') ELSE '' END AS unit,
       count(*) AS rows, count(Value) AS non_null, min(Time) AS first_time, max(Time) AS last_time
FROM store_readings GROUP BY Item
"""


def stamp_history(store: DataFrame) -> DataFrame:
    return store.groupBy("created_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("year", "month").alias("months"),
        F.count_distinct("source_file").alias("files"),
        F.min("Time").alias("first_time"),
        F.max("Time").alias("last_time"),
    )


def run_stamp_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past ingestion runs reconstructed from the store: what each run stamp still holds."""
    return stamp_history(_store(spark, data_dir))


RUN_STAMP_HISTORY_SQL = """
SELECT created_at, count(*) AS rows,
       count(DISTINCT CASE WHEN year IS NOT NULL AND month IS NOT NULL THEN (year, month) END) AS months,
       count(DISTINCT source_file) AS files, min(Time) AS first_time, max(Time) AS last_time
FROM store_readings GROUP BY created_at
"""


def lineage(store: DataFrame) -> DataFrame:
    return store.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("Item").alias("items"),
        F.min("Time").alias("first_time"),
        F.max("Time").alias("last_time"),
        F.count_distinct("created_at").alias("runs"),
        F.max("created_at").alias("last_stamp"),
    )


def source_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: store readings it still provides, over which times and runs."""
    return lineage(_store(spark, data_dir))


SOURCE_FILE_LINEAGE_SQL = """
SELECT source_file, count(*) AS rows, count(DISTINCT Item) AS items, min(Time) AS first_time,
       max(Time) AS last_time, count(DISTINCT created_at) AS runs, max(created_at) AS last_stamp
FROM store_readings GROUP BY source_file
"""


def non_numeric(store: DataFrame) -> DataFrame:
    v = F.col("Value")
    return (
        store.where(v.isNotNull() & ~number_value(v).isNotNull())
        .groupBy("Item", v.alias("text"))
        .agg(F.count(F.lit(1)).alias("rows"), F.min("Time").alias("first_time"))
    )


def non_numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value texts that are not plain decimal numbers, per channel."""
    return non_numeric(_store(spark, data_dir))


NON_NUMERIC_VALUES_SQL = f"""
SELECT Item, Value AS text, count(*) AS rows, min(Time) AS first_time
FROM (SELECT *, {_NUM} AS num FROM store_readings) WHERE Value IS NOT NULL AND num IS NULL
GROUP BY Item, Value
"""


# ------------------------------------------------------------------ store_consistency_check

STAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def consistency(store: DataFrame) -> DataFrame:
    """One row per violating row and rule; empty when the store is consistent."""
    dup = F.count(F.lit(1)).over(Window.partitionBy("Time", "Item")) > 1
    mismatch = ~(F.col("year").eqNullSafe(F.year("Time"))) | ~(F.col("month").eqNullSafe(F.month("Time")))
    missing = F.col("Item").isNull() | F.col("source_file").isNull() | F.col("created_at").isNull()
    bad = F.col("created_at").isNotNull() & ~F.col("created_at").rlike(STAMP_PATTERN)
    flagged = store.select(
        "Time",
        "Item",
        "created_at",
        F.array_compact(
            F.array(
                F.when(dup, F.lit("duplicate_key")),
                F.when(mismatch, F.lit("partition_mismatch")),
                F.when(missing, F.lit("missing_field")),
                F.when(bad, F.lit("bad_stamp")),
            )
        ).alias("rules"),
    )
    return flagged.select(F.explode("rules").alias("rule"), "Time", "Item", "created_at")


def store_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique keys, partitions that match Time, required fields and well-formed stamps."""
    return consistency(_store(spark, data_dir))


STORE_CONSISTENCY_CHECK_SQL = r"""
WITH s AS (SELECT *, count(*) OVER (PARTITION BY Time, Item) AS c FROM store_readings)
SELECT 'duplicate_key' AS rule, Time, Item, created_at FROM s WHERE c > 1
UNION ALL
SELECT 'partition_mismatch', Time, Item, created_at FROM s
 WHERE year IS DISTINCT FROM CAST(year(Time) AS INTEGER) OR month IS DISTINCT FROM CAST(month(Time) AS INTEGER)
UNION ALL
SELECT 'missing_field', Time, Item, created_at FROM s WHERE Item IS NULL OR source_file IS NULL OR created_at IS NULL
UNION ALL
SELECT 'bad_stamp', Time, Item, created_at FROM s
 WHERE created_at IS NOT NULL AND NOT regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
"""


# ------------------------------------------------------------------ sigma_clip_outliers


def sigma_clip(store: DataFrame, k: float = 3.0) -> DataFrame:
    """Iterative k-sigma clipping per channel until a pass removes nothing.

    The kept set of a channel is always an interval of its values, so the state
    is one small row per channel (bounds and statistics).  Each pass is one
    distributed aggregation over the persisted numeric values joined with the
    active channels' bounds; only the number of still-active channels returns to
    the driver.  Channels that converged drop out of later passes.
    """
    from pyspark import StorageLevel

    x = number_value("Value")
    vals = store.select("Item", x.alias("x")).where(F.col("x").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    stats = vals.groupBy("Item").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("m"), F.stddev_pop("x").alias("s")
    )
    state = stats.select(
        "Item",
        F.col("n").alias("n_total"),
        "n",
        "m",
        "s",
        F.lit(1).alias("iterations"),
        F.lit(False).alias("done"),
        F.lit(None).cast("double").alias("lo"),
        F.lit(None).cast("double").alias("hi"),
    ).checkpoint()
    while not state.where(~F.col("done")).isEmpty():
        active = state.where(~F.col("done"))
        bounds = active.select(
            "Item",
            F.greatest("lo", F.col("m") - k * F.col("s")).alias("lo2"),
            F.least("hi", F.col("m") + k * F.col("s")).alias("hi2"),
        )
        kept = join_model(vals, bounds).where((F.col("x") >= F.col("lo2")) & (F.col("x") <= F.col("hi2")))
        nxt = kept.groupBy("Item").agg(
            F.count(F.lit(1)).alias("n2"), F.avg("x").alias("m2"), F.stddev_pop("x").alias("s2")
        )
        upd = active.join(bounds, "Item").join(nxt, "Item", "left")
        # Nothing kept only happens with non-finite bounds (infinite values); the channel then stops.
        same = F.col("n2").isNull() | (F.col("n2") == F.col("n"))
        upd = upd.select(
            "Item",
            "n_total",
            F.when(same, F.col("n")).otherwise(F.col("n2")).alias("n"),
            F.when(same, F.col("m")).otherwise(F.col("m2")).alias("m"),
            F.when(same, F.col("s")).otherwise(F.col("s2")).alias("s"),
            F.when(same, F.col("iterations")).otherwise(F.col("iterations") + 1).alias("iterations"),
            same.alias("done"),
            F.col("lo2").alias("lo"),
            F.col("hi2").alias("hi"),
        )
        state = state.where(F.col("done")).unionByName(upd).checkpoint()
    vals.unpersist()
    return state.select(
        "Item",
        "n_total",
        F.col("n").alias("n_kept"),
        (F.col("n_total") - F.col("n")).alias("n_removed"),
        F.col("iterations").cast("int").alias("iterations"),
        F.col("m").alias("mean_value"),
        F.col("s").alias("sd_value"),
    )


def sigma_clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, three-sigma clipping repeated until no value is removed, with the clean statistics."""
    return sigma_clip(_store(spark, data_dir))


# ------------------------------------------------------------------ models fitted per channel


def before_wrong_clocks(store: DataFrame) -> DataFrame:
    """Readings without those dated over a day after the run that stored them, as loggers with a wrong clock write them."""
    stored = F.col("created_at").try_cast("timestamp_ntz")
    return store.where(stored.isNull() | (F.col("Time") <= stored + F.expr("INTERVAL 1 DAY")))


def anomaly_scores(store: DataFrame, threshold: float = 3.5, accuracy: int = 10000) -> DataFrame:
    """Robust z-score of every numeric reading against its channel's median and MAD.

    The model per channel is (median, MAD) from approximate percentiles (partial
    aggregation, so a hot channel is no problem); readings are scored by a join
    with that one-row-per-channel model.  ``score`` is |x - median| / (1.4826 * MAD);
    a channel with MAD 0 scores 0 at its median and null elsewhere.
    """
    x = number_value("Value")
    vals = store.select("Time", "Item", "Value", x.alias("x")).where(F.col("x").isNotNull())
    med = vals.groupBy("Item").agg(F.percentile_approx("x", 0.5, accuracy).alias("median"))
    dev = join_model(vals, med).withColumn("d", F.abs(F.col("x") - F.col("median")))
    mad = dev.groupBy("Item").agg(F.percentile_approx("d", 0.5, accuracy).alias("mad"))
    scale = F.col("mad") * F.lit(1.4826)
    scored = join_model(dev, mad).withColumn(
        "score", F.when(scale > 0, F.col("d") / scale).when(F.col("d") == 0, F.lit(0.0))
    )
    return scored.select(
        "Time", "Item", "Value", F.col("x").alias("numeric_value"), "median", "mad", "score",
        F.coalesce(F.col("score") > threshold, F.col("d") > 0).alias("is_anomaly"),
    )


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each numeric reading's anomaly score against a robust model of its channel's history."""
    return anomaly_scores(_store(spark, data_dir))


def hourly_forecast(store: DataFrame, history_days: int = 28) -> DataFrame:
    """Next-day hourly mean per numeric channel from an hour-of-day profile.

    Readings from wrong clocks are left out.  All others are reduced to hourly means,
    and the last ``history_days`` days before a channel's latest hour are its history; the forecast for each hour of the following day is
    the mean of that hour of day over the history (seasonal average), falling back
    to the channel's mean over the history for hours never seen.
    """
    x = number_value("Value")
    vals = before_wrong_clocks(store.where(F.col("Time").isNotNull())).select("Item", "Time", x.alias("x"))
    hourly = vals.where(F.col("x").isNotNull()).groupBy("Item", trunc_hour("Time").alias("h")).agg(F.avg("x").alias("hm"))
    last = hourly.groupBy("Item").agg(F.max("h").alias("last_time"))
    hourly_means = hourly.join(last, "Item").where(
        F.col("h") > F.col("last_time") - F.expr(f"INTERVAL {history_days} DAYS")
    )
    profile = hourly_means.groupBy("Item", F.hour("h").alias("hod")).agg(
        F.avg("hm").alias("profile"), F.count(F.lit(1)).alias("days_seen")
    )
    overall = hourly_means.groupBy("Item").agg(F.avg("hm").alias("level"), F.count(F.lit(1)).alias("n_hours"))
    next_day = last.select(
        "Item",
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hod"),
        F.date_add(F.to_date("last_time"), 1).alias("day"),
    )
    out = next_day.join(profile, ["Item", "hod"], "left").join(overall, "Item")
    return out.select(
        "Item",
        F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"), F.col("hod"), F.lit(0), F.lit(0)).alias("hour"),
        F.coalesce("profile", "level").alias("forecast"),
        F.coalesce("days_seen", F.lit(0)).alias("days_seen"),
        "n_hours",
    )


def value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of each numeric channel's hourly mean for the day after its latest reading."""
    return hourly_forecast(_store(spark, data_dir))


def profile_clusters(store: DataFrame, k: int | None = None, seed: int = 7) -> DataFrame:
    """Channels grouped by the shape of their daily profile with k-means.

    A channel's profile is its mean numeric value per hour of day, standardised
    across the 24 hours (hours without data take the channel mean), so channels
    with the same daily shape cluster together whatever their unit or level.
    The clustering runs in Spark ML on one row per channel.  Without ``k`` there is a
    cluster for every three channels, up to 1,000, so that clusters stay small.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array

    x = number_value("Value")
    vals = store.where(F.col("Time").isNotNull()).select("Item", F.hour("Time").alias("hod"), x.alias("x"))
    by_hour = vals.where(F.col("x").isNotNull()).groupBy("Item", "hod").agg(F.avg("x").alias("hm"))
    per_item = by_hour.groupBy("Item").agg(
        F.map_from_entries(F.collect_list(F.struct("hod", "hm"))).alias("hm"),
        F.avg("hm").alias("mu"),
        F.stddev_pop("hm").alias("sd"),
        F.count(F.lit(1)).alias("hours_seen"),
    )
    vec = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda h: F.when(
            F.col("sd") > 0, (F.coalesce(F.element_at(F.col("hm"), h), F.col("mu")) - F.col("mu")) / F.col("sd")
        ).otherwise(F.lit(0.0)),
    )
    feats = per_item.select("Item", "hours_seen", array_to_vector(vec).alias("features"))
    n_items = feats.count()
    if n_items == 0:
        return feats.select("Item", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"), "hours_seen")
    model = KMeans(k=max(1, min(k or min(1000, -(-n_items // 3)), n_items)), seed=seed, featuresCol="features", predictionCol="cluster").fit(feats)
    centers = model.clusterCenters()
    pred = model.transform(feats)
    center_col = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(vector_to_array("features"), F.element_at(center_col, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, v: acc + v,
        )
    )
    return pred.select("Item", F.col("cluster").cast("int").alias("cluster"), dist.alias("distance"), "hours_seen")


def channel_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels with similar daily value profiles, to find duplicated or mislabelled sensors."""
    return profile_clusters(_store(spark, data_dir))


def level_shifts(
    store: DataFrame, span_days: int = 14, min_t: float = 6.0, min_ratio: float = 3.0, min_points: int = 10
) -> DataFrame:
    """Days where a channel's level or spread shifts between the spans before and after.

    Readings are first reduced to one row per channel and day (count, sum, sum of
    squares); the before/after comparison runs over that small table with row
    windows per channel (``span_days`` days with data on each side).
    ``level_t`` is the mean shift over its standard error (Welch), ``spread_ratio``
    the ratio of standard deviations after/before.  ``score`` scales both so that 1
    is the reporting threshold (``min_t`` or ``min_ratio``); a day is reported when
    its score is at least 1, both sides hold ``min_points`` readings, and the score is
    the largest within ``span_days`` rows either side.
    """
    x = number_value("Value")
    vals = store.where(F.col("Time").isNotNull()).select("Item", F.to_date("Time").alias("day"), x.alias("x"))
    daily = vals.where(F.col("x").isNotNull()).groupBy("Item", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum(F.col("x") * F.col("x")).alias("sxx")
    )
    order = Window.partitionBy("Item").orderBy("day")
    before = order.rowsBetween(-span_days, -1)
    after = order.rowsBetween(0, span_days - 1)

    def moments(w):
        n = F.sum("n").over(w)
        mean = F.sum("sx").over(w) / n
        var = F.greatest(F.sum("sxx").over(w) / n - mean * mean, F.lit(0.0))
        return n, mean, var

    nb, mb, vb = moments(before)
    na, ma, va = moments(after)
    stats = daily.select(
        "Item",
        "day",
        nb.alias("n_before"),
        na.alias("n_after"),
        mb.alias("mean_before"),
        ma.alias("mean_after"),
        F.sqrt(vb).alias("sd_before"),
        F.sqrt(va).alias("sd_after"),
    ).where((F.col("n_before") >= min_points) & (F.col("n_after") >= min_points))
    # A constant side has a tiny spread instead of none, so that a change from or to it scores highest on its own day.
    level = F.greatest(F.abs("mean_before"), F.abs("mean_after"), F.lit(1.0)) * 1e-6
    before_sd, after_sd = F.greatest("sd_before", level), F.greatest("sd_after", level)
    se = F.sqrt(before_sd**2 / F.col("n_before") + after_sd**2 / F.col("n_after"))
    ratio = after_sd / before_sd
    scored = stats.withColumns(
        {
            "level_t": F.when(se > 0, F.abs(F.col("mean_after") - F.col("mean_before")) / se),
            "spread_ratio": ratio,
        }
    ).withColumn(
        "score",
        F.greatest(
            F.coalesce(F.col("level_t") / F.lit(min_t), F.lit(0.0)),
            F.coalesce(F.abs(F.log(F.col("spread_ratio"))) / F.lit(math.log(min_ratio)), F.lit(0.0)),
        ),
    )
    peak = F.max("score").over(Window.partitionBy("Item").orderBy("day").rowsBetween(-span_days, span_days))
    return scored.withColumn("_peak", peak).where((F.col("score") >= 1.0) & (F.col("score") == F.col("_peak"))).drop("_peak")


def changepoint_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days where a channel's level or spread shifts, such as a sensor replacement or recalibration."""
    return level_shifts(_store(spark, data_dir))
