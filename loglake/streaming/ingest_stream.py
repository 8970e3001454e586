"""Continuous ingest: export files arrive as a stream and each micro-batch is merged into the store.

The stream is a file listing (Spark's ``binaryFile`` stream over the landing
folder, or any stream with the listing columns) in arrival order.  Each
micro-batch is read exactly as a batch load reads files, then:

- files with a malformed time, an over-long line, colliding keys or no fitting
  encoding, and archives that can't be opened, are listed in a quarantine table
  with their first fault and not applied;
- per (Time, Item) the row from the last file in stream order wins (the first
  line inside that file), and it beats the store;
- the batch is merged with the staged, month-scoped store commit.

The micro-batch stamp is derived from a base stamp kept in the checkpoint
folder plus the batch id, so a micro-batch that is redone after a failure uses
the same stamp and the same run folder: a half-applied batch is finished, an
applied one is re-applied to the same result.  The streaming checkpoint records
which files were applied, so restarts never apply a file twice or skip one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglake.operators import store as st
from loglake.operators.normalize import keep_one, with_partitions
from loglake.operators.reshape import dated_readings
from loglake.plans.exports import archive_faults, file_faults
from loglake.plans.ingest import LoadOptions, merge_into_store, now_stamp
from loglake.schema import FILES_SCHEMA, STORE_COLUMNS
from loglake.sources.exports import export_sources, tasks_for

STAMP_FORMAT = "%Y-%m-%dT%H:%M:%S.%f"


def binary_file_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files landing below ``root`` as a stream of listing rows, oldest first."""
    r = spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = r.load(root)
    return df.select(
        F.regexp_replace("path", r"^file:(?=/)", "").alias("path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def listing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files holding listing rows (path, modification_time, length, content), as a stream."""
    r = spark.readStream.schema(FILES_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(folder)


def base_stamp(spark: SparkSession, checkpoint: str, run_at: str | None = None) -> str:
    """The stream's base stamp: read from the checkpoint folder, or fixed there on first start."""
    path = f"{checkpoint.rstrip('/')}/loglake_base_stamp"
    if st.path_exists(spark, path):
        return st.read_text(spark, path).strip()
    stamp = run_at or now_stamp()
    st.make_dirs(spark, checkpoint)
    st.write_text(spark, path, stamp)
    return stamp


def batch_stamp(base: str, batch_id: int) -> str:
    """Base stamp plus ``batch_id`` microseconds: increasing, and the same when a batch is redone."""
    t = dt.datetime.strptime(base, STAMP_FORMAT) if "." in base else dt.datetime.strptime(base, "%Y-%m-%dT%H:%M:%S")
    return (t + dt.timedelta(microseconds=batch_id)).strftime(STAMP_FORMAT)


def file_batch(
    files: DataFrame, stamp: str, options: LoadOptions = LoadOptions(), keep: list | None = None
) -> tuple[DataFrame, DataFrame]:
    """(store rows to apply, files set aside with their first fault) for one micro-batch of listing rows.

    The decoded texts and the faults are persisted (memory, then disk) because both
    results read them; they are appended to ``keep`` so the caller can release them.
    """
    sources = export_sources(files, options.folder, options.patterns, options.encodings, options.recursive, with_mtime=True)
    sources = sources.persist(StorageLevel.MEMORY_AND_DISK)
    faults = file_faults(sources).persist(StorageLevel.MEMORY_AND_DISK)
    if keep is not None:
        keep += [sources, faults]
    refused = faults.select(F.col("path").alias("_path"), F.col("member").alias("_member"))
    # At most one short row per file, so that no text has to move for the join.
    sound = sources.join(F.broadcast(refused), (F.col("path") == F.col("_path")) & F.col("member").eqNullSafe(F.col("_member")), "left_anti")
    readings = dated_readings(sound, stamp, tasks_for(files), options.drop_last, carry=["modification_time"])
    order = [
        F.col("modification_time").desc_nulls_last(),
        F.col("path").desc(),
        F.col("member_no").desc_nulls_last(),
        F.col("line_no").asc(),
    ]
    rows = with_partitions(keep_one(readings, order)).select(*STORE_COLUMNS)
    return rows, faults.unionByName(archive_faults(files, options)).select("path", "member", "reason", "line_no")


def apply_batch_fn(
    spark: SparkSession, store: str, quarantine: str, base: str, options: LoadOptions
) -> Callable[[DataFrame, int], None]:
    def apply(files: DataFrame, batch_id: int) -> None:
        stamp = batch_stamp(base, batch_id)
        cached: list[DataFrame] = []
        try:
            rows, quarantined = file_batch(files, stamp, options, cached)
            # A micro-batch that is redone writes its own folder anew, so each file is listed once.
            quarantined.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
            merge_into_store(spark, rows, store, stamp)
        finally:
            for df in cached:
                df.unpersist()

    return apply


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """The files that an ingest stream set aside: path, member, reason, line_no, and the micro-batch that met them."""
    schema = "path string, member string, reason string, line_no int, batch bigint"
    return spark.read.schema(schema).parquet(quarantine)


def start_ingest_stream(
    spark: SparkSession,
    files: DataFrame,
    store: str,
    checkpoint: str,
    quarantine: str,
    options: LoadOptions = LoadOptions(),
    run_at: str | None = None,
    available_now: bool = True,
    batch_fn: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start the continuous ingest of a file-listing stream into the store."""
    base = base_stamp(spark, checkpoint, run_at)
    fn = batch_fn or apply_batch_fn(spark, store, quarantine, base, options)
    w = files.writeStream.option("checkpointLocation", f"{checkpoint.rstrip('/')}/query").foreachBatch(fn)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()
