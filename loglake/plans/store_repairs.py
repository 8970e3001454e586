"""Jobs that change readings already in the store: thinning of old months, and repair of wrong clocks.

Each job finds the readings to change first, from the few columns that this takes, and then rewrites only the months that
hold them. The months go live in one step, so a run that fails leaves the store as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions.times import date8
from loglake.operators import store as st
from loglake.operators.normalize import with_partitions
from loglake.operators.series import with_neighbours
from loglake.schema import STORE_COLUMNS
from loglake.session import scratch_dir


def repeated_readings(readings: DataFrame, keep_from: dt.datetime) -> DataFrame:
    """Readings before a time whose channel reads the same just before and just after: Time, Item, year, month.

    Values are compared as text, and two nulls are equal. Without these readings a channel's latest reading still has the
    right value at any time, as the first and the last reading of each run of one value stay.
    """
    timed = readings.where(F.col("Time").isNotNull()).select("Time", "Item", "Value", "year", "month")
    near = with_neighbours(timed, "Item", "Time", ["Value"])
    same = [F.col(side).isNotNull() & F.col(f"{side}.Value").eqNullSafe(F.col("Value")) for side in ("before", "after")]
    return near.where((F.col("Time") < F.lit(keep_from).cast("timestamp_ntz")) & same[0] & same[1]).select("Time", "Item", "year", "month")


def thin_old_months(spark: SparkSession, store: str, keep_from: dt.datetime, run_at: str = "") -> list[str]:
    """Drop the repeated readings before ``keep_from`` from the store. Returns the months rewritten; a second run has none."""
    state, found = st.state_of(spark, store), scratch_dir(spark, "repeated_readings")
    repeated_readings(st.read_state(spark, store, state), keep_from).write.parquet(found)
    try:
        repeated = spark.read.parquet(found)
        months = [st.month_part(*row) for row in repeated.select("year", "month").distinct().collect()]
        if not months:
            return []
        rows = st.read_state(spark, store, st.some_months(state, months)).join(repeated.select("Time", "Item"), ["Time", "Item"], "left_anti")
        run = st.new_run(spark, store)
        st.write_months(st.layout_for_write(rows.select(*STORE_COLUMNS)), store, run)
        return st.commit(spark, store, run, run_at, months)
    finally:
        st.delete_tree(spark, found)  # made above


def misdated_readings(readings: DataFrame, max_days: int = 30) -> DataFrame:
    """Readings dated too far from the day in their file's name: Item, Time, new_time, source_file, year, month.

    A file's name starts with its day, as in 20250609_A_USER.csv. The new time is that day with the time of day kept.
    Left out are readings whose new time another reading of the channel has, or would get as well.
    """
    day = date8(F.regexp_extract("source_file", "^([0-9]{8})_", 1))
    off = F.datediff(day, F.to_date("Time"))
    wrong = readings.where(F.abs(off) > max_days).withColumn("new_time", F.col("Time") + F.make_dt_interval(off))
    reading = F.struct("Time", "source_file", "year", "month")
    alone = wrong.groupBy("Item", "new_time").agg(F.count("*").alias("n"), F.min(reading).alias("reading")).where("n = 1")
    taken = readings.select("Item", F.col("Time").alias("new_time"))
    return alone.join(taken, ["Item", "new_time"], "left_anti").select("Item", "reading.Time", "new_time", "reading.source_file", "reading.year", "reading.month")


def repair_clock_errors(spark: SparkSession, store: str, moved: str, max_days: int = 30, run_at: str = "") -> list[str]:
    """Move misdated readings to the day of their file, and every reading into the month of its time.

    The readings moved are listed, with old and new time, in a new Parquet table at ``moved``. Returns the months rewritten.
    """
    state = st.state_of(spark, store)
    readings = st.read_state(spark, store, state)
    misdated_readings(readings, max_days).write.parquet(moved)
    moves = spark.read.parquet(moved)
    filed = readings.select("Time", F.col("year").alias("y"), F.col("month").alias("m"))
    misfiled = with_partitions(filed).where(~(F.col("year").eqNullSafe(F.col("y")) & F.col("month").eqNullSafe(F.col("m"))))
    pairs = [moves.select("year", "month"), with_partitions(moves, "new_time").select("year", "month"), misfiled.select("year", "month"), misfiled.select("y", "m")]
    months = sorted({st.month_part(*row) for table in pairs for row in table.distinct().collect()})
    if not months:
        return []
    rows = st.read_state(spark, store, st.some_months(state, months)).join(moves.select("Item", "Time", "new_time"), ["Item", "Time"], "left")
    rows = with_partitions(rows.withColumn("Time", F.coalesce("new_time", "Time"))).select(*STORE_COLUMNS)
    run = st.new_run(spark, store)
    st.write_months(st.layout_for_write(rows), store, run)
    return st.commit(spark, store, run, run_at, months)
