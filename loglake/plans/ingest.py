"""The ingest job: export files to a clean batch, merged into the partitioned store.

``read_export_batch`` turns a file listing into one row per (Time, Item) in one
Spark plan; ``ingest`` merges that batch into the store with newest-wins and
rewrites only the months the batch touches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.functions.values import number_value
from loglake.operators import store as st
from loglake.operators.normalize import KEY, keep_one, parse_times, with_partitions
from loglake.operators.reshape import dated_readings, to_readings
from loglake.operators.upsert import newest_wins, tag_versions
from loglake.schema import DEFAULT_FOLDER, DEFAULT_PATTERNS, ENCODINGS, FILES_SCHEMA, STORE_COLUMNS
from loglake.sources.exports import export_sources, tasks_for
from loglake.sources.files import ListedFile, list_files, listed_files, read_files, select_loose_csv, selection_glob
from loglake.sources.large import large_readings


def now_stamp() -> str:
    """One ISO-8601 UTC stamp for a run, with microseconds."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")


@dataclass(frozen=True)
class LoadOptions:
    """Options of a load; the defaults reproduce the established behaviour."""

    folder: str = DEFAULT_FOLDER
    patterns: Sequence[str] = DEFAULT_PATTERNS
    encodings: Sequence[str] = ENCODINGS
    recursive: bool = False
    drop_last: str = "always"
    keep: str = "first"
    value_type: str = "string"
    large_bytes: int = 256 * 1024 * 1024  # loose files of a folder over this size are read in parts


def arrival_order(descending: bool = False) -> list:
    """Arrival order: loose files before archive members, then path, member position, line."""
    cols = [
        F.when(F.col("origin") == "loose", 0).otherwise(1),
        F.col("path"),
        F.col("member_no"),
        F.col("line_no"),
    ]
    return [c.desc_nulls_last() if descending else c.asc_nulls_first() for c in cols]


def export_readings(files: DataFrame, run_at: str, options: LoadOptions = LoadOptions()) -> DataFrame:
    """Long readings of all selected, decodable export files, before any dedup."""
    sources = export_sources(files, options.folder, options.patterns, options.encodings, options.recursive)
    return to_readings(sources, run_at, options.drop_last)


def keyed_readings(files: DataFrame, sources: DataFrame, run_at: str, options: LoadOptions = LoadOptions()) -> DataFrame:
    """Long readings of a listing's decoded sources with parsed times, those of one time and channel in one task."""
    return dated_readings(sources, run_at, tasks_for(files), options.drop_last)


def with_turns(readings: DataFrame, keep: str = "first") -> DataFrame:
    """All readings as store rows with their ``turn`` among those of one (Time, Item), by arrival; 1 is the one to keep."""
    order = Window.partitionBy(*KEY).orderBy(*arrival_order(descending=(keep == "last")))
    return with_partitions(parse_times(readings, strict=True).withColumn("turn", F.row_number().over(order))).select(*STORE_COLUMNS, "turn")


def dedup_readings(readings: DataFrame, keep: str = "first", value_type: str = "string") -> DataFrame:
    """Parse time strictly, keep one row per (Time, Item) by arrival, derive year and month."""
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    df = parse_times(readings, strict=True)
    df = keep_one(df, arrival_order(descending=(keep == "last")))
    df = with_partitions(df)
    if value_type == "double":
        df = df.withColumn("Value", number_value("Value"))
    elif value_type != "string":
        raise ValueError("value_type must be 'string' or 'double'")
    return df.select(*STORE_COLUMNS)


def read_export_batch(files: DataFrame, run_at: str | None = None, options: LoadOptions = LoadOptions()) -> DataFrame:
    """Directory (file listing) to clean batch: one row per (Time, Item), first arrival winning.

    A malformed time text fails the job; undecodable files are skipped (see
    :func:`loglake.plans.exports.rejected_files` for the report).
    """
    stamp = run_at or now_stamp()
    sources = export_sources(files, options.folder, options.patterns, options.encodings, options.recursive)
    return dedup_readings(keyed_readings(files, sources, stamp, options), options.keep, options.value_type)


def read_export_batch_from_folder(
    spark: SparkSession, folder: str, run_at: str | None = None, options: LoadOptions | None = None
) -> DataFrame:
    """As :func:`read_export_batch`, listing the files of a real folder."""
    opts = options or LoadOptions(folder=folder)
    return read_export_batch(list_files(spark, folder, selection_glob(opts.patterns)), run_at, opts)


def merge_into_store(spark: SparkSession, batch: DataFrame, store: str, run_at: str) -> list[str]:
    """Merge a batch into the store, rewriting only its months.  Returns the months written.

    A normalised batch has one row for each key. A batch with a column ``turn`` may have more: only those of turn 1 are
    merged, the others are kept for :func:`withdraw_source_file`.
    """
    run = stage_merge(spark, batch, store)
    return st.commit(spark, store, run, run_at, months_brought(spark, store, run), brought=True) if run else []


def months_brought(spark: SparkSession, store: str, run: str) -> list[str]:
    # Distinct calendar months of the batch: bounded by the calendar, not by the data.
    return [st.month_part(*row) for row in st.read_versions(spark, store, [run]).select("year", "month").distinct().collect()]


def stage_merge(spark: SparkSession, batch: DataFrame, store: str) -> str | None:
    """Write a batch, and the merged months, into the folders of a new run that isn't live yet.

    The batch is written first, so that its months and the merge see the same rows. Returns the run's name, or None for
    an empty batch.
    """
    run = st.new_run(spark, store)
    turn = F.col("turn").cast("int") if "turn" in batch.columns else F.lit(1)
    versions = f"{store.rstrip('/')}/{st.VERSIONS}/run={run}"
    batch.select(*STORE_COLUMNS, turn.alias("turn")).write.mode("errorifexists").parquet(versions)
    months = months_brought(spark, store, run)
    if not months:
        st.delete_tree(spark, versions)  # made above
        return None
    existing = st.read_state(spark, store, st.some_months(st.state_of(spark, store), months))
    versions = tag_versions(existing, st.read_versions(spark, store, [run]).where("turn = 1"))
    merged = st.sort_for_write(newest_wins(st.range_by_key(versions)).select(*STORE_COLUMNS))
    st.write_months(merged, store, run)
    return run


def withdraw_source_file(spark: SparkSession, store: str, source_file: str, run: int, run_at: str | None = None) -> list[str]:
    """Take back what a run got from one source file, as if its batch had never held that file's rows.

    ``run`` is the run's number. Its keys fall back to the next row of the same batch, to the version before, or vanish;
    versions of later runs stay. Only months that hold readings of the file are rewritten. Returns these months.
    """
    runs = [st.state_of(spark, store, number) for number in range(run, st.last_number(spark, store) + 1)]
    if not runs or not runs[0].brought:
        return []
    taken = st.read_versions(spark, store, [runs[0].run]).where(F.col("source_file") == source_file)
    months = [st.month_part(*row) for row in taken.select("year", "month").distinct().collect()]
    if not months:
        return []
    withdrawn = [*runs[-1].withdrawn, [runs[0].run, source_file]]
    before = st.read_state(spark, store, st.some_months(st.state_of(spark, store, run - 1), months))
    versions = st.read_versions(spark, store, [state.run for state in runs if state.brought]).where(
        st.month_filter([st.month_of(month) for month in months])
    )
    for own, name in withdrawn:
        versions = versions.where(~((F.col("run") == own) & F.col("source_file").eqNullSafe(F.lit(name))))
    # What is left of each run's batch wins within it as before; then the newest version wins, later runs before earlier ones.
    # All are dealt out by key once, which serves both choices and the write.
    columns = [*STORE_COLUMNS, "turn", "run"]
    both = before.withColumns({"turn": F.lit(1), "run": F.lit("")}).select(*columns).unionByName(versions.select(*columns))
    left = keep_one(st.range_by_key(both), [F.col("turn")], ["Time", "Item", "run"])
    merged = keep_one(left, [F.desc("created_at"), F.desc("run")])
    own = st.new_run(spark, store)
    st.write_months(st.sort_for_write(merged.select(*STORE_COLUMNS)), store, own)
    return st.commit(spark, store, own, run_at or now_stamp(), months, withdrawn=withdrawn)


def ingest(
    spark: SparkSession,
    files: DataFrame | str,
    store: str,
    run_at: str | None = None,
    options: LoadOptions | None = None,
) -> dict:
    """The whole job: load the selected export files into the store, newest ingestion winning.

    ``files`` is a file listing or a folder path.  Returns the run stamp, the month
    folders rewritten and the run summary (files and archives found, members
    matched, files loaded and skipped, rows read and kept) as a small DataFrame
    that is computed only when used.  An empty batch leaves the store untouched; a
    malformed time fails the run before the store is touched; undecodable files are
    skipped and counted in the summary.
    """
    if isinstance(files, str):
        opts = options or LoadOptions(folder=files)
        found = listed_files(spark, files, selection_glob(opts.patterns))
        return _load(spark, found, store, run_at or now_stamp(), opts)
    return _merge(spark, files, store, run_at or now_stamp(), options or LoadOptions())


def ingest_new_files(
    spark: SparkSession, folder: str, store: str, run_at: str | None = None, options: LoadOptions | None = None
) -> dict:
    """As :func:`ingest` on a folder, but loading only the files that no earlier run of this kind has met.

    The store keeps count of them by path, in the same step that makes their readings live. Files met before aren't opened,
    whatever their names; one that no encoding decodes counts as met.
    """
    opts = options or LoadOptions(folder=folder)
    found = {file.path: file for file in listed_files(spark, folder, selection_glob(opts.patterns))}
    # Spark's own file listings are held by the driver too.
    names = spark.createDataFrame(pa.table({"path": pa.array(found, pa.string())}))
    new = [found[row["path"]] for row in names.join(st.loaded_files(spark, store), "path", "left_anti").collect()]
    return _load(spark, new, store, run_at or now_stamp(), opts, count=True)


def _load(
    spark: SparkSession, found: Sequence[ListedFile], store: str, stamp: str, opts: LoadOptions, count: bool = False
) -> dict:
    """Load listed files: archives and small files whole, each in one task, and large files in parts."""
    small = [file.length <= opts.large_bytes or file.path.endswith(".zip") for file in found]
    whole = [file for file, is_small in zip(found, small, strict=True) if is_small]
    names = spark.createDataFrame([(file.path,) for file, is_small in zip(found, small, strict=True) if not is_small], "path string")
    large = [row["path"] for row in select_loose_csv(names, opts.folder, opts.patterns, opts.recursive).collect()]
    parts = {path: large_readings(spark, path, stamp, opts.encodings, opts.drop_last) for path in large}
    return _merge(spark, read_files(spark, whole), store, stamp, opts, parts, [file.path for file in found] if count else None)


def _merge(
    spark: SparkSession, files: DataFrame, store: str, stamp: str, opts: LoadOptions,
    parts: Mapping[str, DataFrame | None] | None = None, met: Sequence[str] | None = None,
) -> dict:
    """Merge what a listing holds, and the readings of large files (None for one that no encoding decodes)."""
    if opts.value_type != "string":
        raise ValueError("the store keeps values as source text; read typed values with read_export_batch")
    sources = export_sources(files, opts.folder, opts.patterns, opts.encodings, opts.recursive)
    parts = parts or {}
    decoded = [readings for readings in parts.values() if readings is not None]
    readings = reduce(DataFrame.unionByName, map(parse_times, decoded), keyed_readings(files, sources, stamp, opts))
    run = stage_merge(spark, with_turns(readings, opts.keep), store)
    more = {"brought": run is not None}
    if met:
        run = run or st.new_run(spark, store)
        spark.createDataFrame(pa.table({"path": pa.array(met, pa.string())})).write.parquet(f"{store.rstrip('/')}/{st.FILES}/run={run}")
        more["files"] = [*st.state_of(spark, store).files, run]
    months = []
    if run:
        months = st.commit(spark, store, run, stamp, months_brought(spark, store, run) if more["brought"] else [], **more)
    from loglake.plans.exports import summary_of

    # Rows are counted where they were written, so that no file is decoded for them again.
    brought = st.read_versions(spark, store, [run]) if more["brought"] else spark.createDataFrame([], "turn int")
    keys = brought.select(F.lit(1).alias("read"), (F.col("turn") == 1).cast("int").alias("kept"))
    if parts:
        files = files.unionByName(spark.createDataFrame([(path, None, None, None) for path in parts], FILES_SCHEMA))
        large = [("loose", None if part is None else "in parts") for part in parts.values()]
        sources = sources.select("origin", "encoding").unionByName(spark.createDataFrame(large, "origin string, encoding string"))
    return {"run_at": stamp, "months": months, "summary": summary_of(files, sources, keys, opts)}
