"""Decoded export texts: one row per selected loose file or archive member."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.schema import DEFAULT_FOLDER, DEFAULT_PATTERNS, ENCODINGS
from loglake.sources.archives import archive_members
from loglake.sources.decode import decode_content
from loglake.sources.files import in_folder, matches_any, select_archives, select_loose_csv
from loglake.functions.text import base_name

def candidates(files: DataFrame, folder: str, patterns: Sequence[str], recursive: bool) -> DataFrame:
    """Listing rows that can be selected at all: matching CSV files and archives in the folder."""
    name = base_name(F.col("path"))
    return files.where(
        in_folder(F.col("path"), folder, recursive)
        & ((name.endswith(".csv") & matches_any(name, patterns)) | name.endswith(".zip"))
    )


# Bytes of export files that one task takes at a time.
BYTES_PER_TASK = 8 * 1024 * 1024


def tasks_for(files: DataFrame) -> int:
    """Number of tasks for the work on a listing's files: some per core, and more for more bytes, so that none takes many."""
    try:
        least = 2 * files.sparkSession.sparkContext.defaultParallelism
    except Exception:
        # Sessions without a context (Spark Connect) have the number of shuffle partitions.
        least = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = files.agg(F.sum("length")).first()[0] or 0
    return max(least, -(-size // BYTES_PER_TASK))


def spread(files: DataFrame) -> DataFrame:
    """Deal the files of a listing over many tasks, see :func:`tasks_for`.

    A table holds thousands of files in one Parquet row group. One task reads that group, whatever number of parts the scan
    has, and would decode and explode every file. So the files are always dealt out anew, by path. Python workers get a
    task's files in one batch, so their memory is bounded too.
    """
    return files.repartition(tasks_for(files), "path")


SOURCE_COLUMNS = ["origin", "path", "member", "member_no", "source_file", "encoding", "has_bom", "text"]


def export_sources(
    files: DataFrame,
    folder: str = DEFAULT_FOLDER,
    patterns: Sequence[str] = DEFAULT_PATTERNS,
    encodings: Sequence[str] = ENCODINGS,
    recursive: bool = False,
    with_mtime: bool = False,
) -> DataFrame:
    """Selected loose CSV files and archive members with their encoding and text.

    ``origin`` is 'loose' or 'member'; ``path`` is the file's or the archive's
    path; ``member`` and ``member_no`` are null for loose files.  Files that no
    encoding decodes keep a row with null ``encoding`` and ``text``.  With
    ``with_mtime`` the file's (or archive's) ``modification_time`` is added.
    """
    files = spread(candidates(files, folder, patterns, recursive))
    mtime = ["modification_time"] if with_mtime else []
    loose = decode_content(select_loose_csv(files, folder, patterns, recursive), encodings).select(
        F.lit("loose").alias("origin"),
        "path",
        F.lit(None).cast("string").alias("member"),
        F.lit(None).cast("int").alias("member_no"),
        "source_file",
        "encoding",
        "has_bom",
        "text",
        *mtime,
    )
    members = archive_members(select_archives(files, folder, recursive), patterns, encodings).select(
        F.lit("member").alias("origin"),
        F.col("archive").alias("path"),
        "member",
        "member_no",
        "source_file",
        "encoding",
        "has_bom",
        "text",
    )
    if with_mtime:
        # One listing row per path: the join adds a column, never rows.
        members = members.join(select_archives(files, folder, recursive).select("path", *mtime), "path", "left")
    return loose.unionByName(members)
