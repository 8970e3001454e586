"""File listings and the selection of loose export files and archives.

A file listing has the columns of Spark's ``binaryFile`` source (``path``,
``modification_time``, ``length``, ``content``), one row per file.  It can come
from a real folder (:func:`list_files`) or from any table with those columns.
Selection is by folder and case-sensitive name pattern; it only filters rows, so
file contents are never read for files that are not selected.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions.text import base_name
from loglake.schema import DEFAULT_FOLDER, DEFAULT_PATTERNS, FILES_SCHEMA
from loglake.session import scratch_dir


@dataclass(frozen=True)
class ListedFile:
    path: str
    length: int
    modified: int  # milliseconds since 1970


def is_hidden(path: str) -> bool:
    """Whether Spark's file sources skip a file for its name."""
    return path.rsplit("/", 1)[-1].startswith(("_", "."))


def plain_path(path: str) -> str:
    """Local paths lose their ``file:`` scheme, so that folder tests compare plain paths."""
    return re.sub("^file:/+", "/", path)


def listed_files(spark: SparkSession, root: str, glob: str | None = None) -> list[ListedFile]:
    """Every file below root at any depth whose name fits, also those whose names start with '_' or '.'. None is opened."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    visible = reader.load(root).select("path", "length", F.unix_millis("modificationTime").alias("modified")).collect()
    found = [ListedFile(plain_path(row["path"]), row["length"], row["modified"]) for row in visible]
    return found + _hidden_files(spark, root, glob)


def _hidden_files(spark: SparkSession, root: str, glob: str | None) -> list[ListedFile]:
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fits = hadoop.GlobFilter(glob or "*")
    found, level = [], escaped(root.rstrip("/"))
    while fs.globStatus(hadoop.Path(f"{level}/*")):
        for status in fs.globStatus(hadoop.Path(f"{level}/[_.]*")):
            files = fs.listFiles(status.getPath(), True)
            while files.hasNext():
                file = files.next()
                if fits.accept(file.getPath()):
                    found.append(ListedFile(plain_path(file.getPath().toString()), file.getLen(), file.getModificationTime()))
        level += "/[!_.]*"
    return found


def read_files(spark: SparkSession, files: Sequence[ListedFile]) -> DataFrame:
    """Some files as a file listing with their contents; no other file is opened.

    Spark's file source refuses names that start with '_' or '.'. These files, few as a rule, are copied to the session's
    checkpoint folder under other names and read there.
    """
    tables = [spark.createDataFrame([], FILES_SCHEMA)]
    listing = [F.regexp_replace("path", "^file:/+", "/").alias("path"), F.col("modificationTime").alias("modification_time"), "length", "content"]
    binary = spark.read.format("binaryFile")
    if visible := [escaped(file.path) for file in files if not is_hidden(file.path)]:
        tables.append(binary.load(visible).select(*listing))
    if hidden := [file for file in files if is_hidden(file.path)]:
        hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
        folder, names = scratch_dir(spark, "hidden_files"), []
        for i, file in enumerate(hidden):
            source, copy = hadoop.Path(file.path), hadoop.Path(f"{folder}/{i}")
            hadoop.FileUtil.copy(source.getFileSystem(conf), source, copy.getFileSystem(conf), copy, False, conf)
            names.append((str(i), file.path, file.modified))
        own = spark.createDataFrame(names, "name string, path string, modified bigint")
        copies = binary.load(folder).select(base_name(F.col("path")).alias("name"), "length", "content")
        tables.append(copies.join(own, "name").select("path", F.timestamp_millis("modified").alias("modification_time"), "length", "content"))
    return reduce(DataFrame.unionAll, tables[1:] or tables)


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file below ``root`` at any depth, as a file listing with contents."""
    return read_files(spark, listed_files(spark, root, glob))


_GLOB_SPECIAL = set("\\*?[]{},")


def escaped(path: str) -> str:
    """A path in which no character has a meaning in globs."""
    return "".join("\\" + ch if ch in _GLOB_SPECIAL else ch for ch in path)


def selection_glob(patterns: Sequence[str]) -> str:
    """A file-name glob that keeps CSV names holding a pattern, and archives.

    Given to the folder scan as ``pathGlobFilter``, it stops Spark from reading the
    bytes of files the name filter would drop; the exact selection still runs
    afterwards.  Glob metacharacters in patterns are escaped.
    """
    esc = [escaped(p) for p in patterns]
    return "{" + ",".join([f"*{p}*.csv" for p in esc] + ["*.zip"]) + "}"


def normalize_folder(folder: str) -> str:
    """A folder as the paths of listed files begin with it: local ones without a scheme."""
    folder = plain_path(folder)
    return folder if folder.endswith("/") else folder + "/"


def in_folder(path: Column, folder: str, recursive: bool = False) -> Column:
    """The path lies in the folder: directly, or at any depth when ``recursive``."""
    folder = normalize_folder(folder)
    rest = F.substr(path, F.lit(len(folder) + 1))
    inside = path.startswith(folder) & (F.length(path) > len(folder))
    return inside if recursive else inside & (F.instr(rest, "/") == 0)


def matches_any(text: Column, patterns: Sequence[str]) -> Column:
    """Case-sensitive substring test against any of the patterns."""
    cond = F.lit(False)
    for p in patterns:
        cond = cond | text.contains(F.lit(p))
    return cond


def depth_below(path: Column, folder: str) -> Column:
    """Number of '/' in the path after the folder (0 for files directly in it)."""
    folder = normalize_folder(folder)
    rest = F.substr(path, F.lit(len(folder) + 1))
    return (F.length(rest) - F.length(F.replace(rest, F.lit("/"), F.lit("")))).cast("int")


def select_loose_csv(
    files: DataFrame,
    folder: str = DEFAULT_FOLDER,
    patterns: Sequence[str] = DEFAULT_PATTERNS,
    recursive: bool = False,
) -> DataFrame:
    """Loose CSV files selected by folder and base-name pattern.

    The base name must end with '.csv' exactly and contain a pattern; both tests
    are case-sensitive.  Adds ``source_file`` (the base name) and ``depth``.
    """
    name = base_name(F.col("path"))
    return files.where(
        in_folder(F.col("path"), folder, recursive) & name.endswith(".csv") & matches_any(name, patterns)
    ).select(
        "*",
        name.alias("source_file"),
        depth_below(F.col("path"), folder).alias("depth"),
    )


def select_archives(files: DataFrame, folder: str = DEFAULT_FOLDER, recursive: bool = False) -> DataFrame:
    """ZIP archives in the folder: base name ends with '.zip' (case-sensitive), any name otherwise."""
    name = base_name(F.col("path"))
    return files.where(in_folder(F.col("path"), folder, recursive) & name.endswith(".zip"))
