"""ZIP archives: entry listings and the decoded CSV members a load reads.

Each archive is one row of a file listing; executors open it in memory with
``zipfile`` inside ``mapInArrow`` (no local extraction), so archives are read in
parallel and no archive passes through the driver.  Nested archives are listed
as entries and never opened.
"""

from __future__ import annotations

import sys

import io
import zipfile
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.schema import DEFAULT_PATTERNS, ENCODINGS
from loglake.sources.decode import decode_bytes

# Functions of this module run inside Python workers; shipping them by value means
# executors need only pyspark, pandas and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("member_no", T.IntegerType()),
        T.StructField("size", T.LongType()),
        T.StructField("is_dir", T.BooleanType()),
    ]
)

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("member_no", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("encoding", T.StringType()),
        T.StructField("has_bom", T.BooleanType()),
        T.StructField("text", T.StringType()),
    ]
)


def _open(data) -> zipfile.ZipFile | None:
    try:
        return zipfile.ZipFile(io.BytesIO(data))
    except (zipfile.BadZipFile, ValueError, OSError, EOFError):
        return None


def is_selected_member(name: str, patterns: Sequence[str]) -> bool:
    """Full member path ends with '.csv' and contains a pattern (both case-sensitive)."""
    return name.endswith(".csv") and any(p in name for p in patterns)


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            zf = _open(contents[i].as_py())
            if zf is None:
                continue
            rows = {"archive": [], "member": [], "member_no": [], "size": [], "is_dir": []}
            for no, info in enumerate(zf.infolist(), start=1):
                rows["archive"].append(path)
                rows["member"].append(info.filename)
                rows["member_no"].append(no)
                rows["size"].append(info.file_size)
                rows["is_dir"].append(info.is_dir())
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([
                ("archive", pa.string()), ("member", pa.string()), ("member_no", pa.int32()),
                ("size", pa.int64()), ("is_dir", pa.bool_()),
            ]))


def archive_entries(archives: DataFrame) -> DataFrame:
    """One row per entry of every archive, in the order the archive lists them.

    ``member_no`` is the 1-based position among all entries.  Archives that cannot
    be opened give no rows.  Only the central directory is read; nothing is inflated.
    """
    return archives.select("path", "content").mapInArrow(_entries, ENTRY_SCHEMA)


COUNT_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("entries", T.IntegerType()),
        T.StructField("csv_members", T.IntegerType()),
    ]
)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("archive", pa.string()), ("entries", pa.int32()), ("csv_members", pa.int32())])
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        out = {"archive": [], "entries": [], "csv_members": []}
        for i, path in enumerate(paths):
            zf = _open(contents[i].as_py())
            names = zf.namelist() if zf is not None else []
            out["archive"].append(path)
            out["entries"].append(len(names))
            out["csv_members"].append(sum(1 for n in names if n.endswith(".csv")))
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def archive_counts(archives: DataFrame) -> DataFrame:
    """Per archive: all entries it lists and those whose name ends with '.csv', before any name filter.

    An archive that cannot be opened counts 0 entries.
    """
    return archives.select("path", "content").mapInArrow(_counts, COUNT_SCHEMA)


def _unreadable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.select(["path"]).filter(pa.array([_open(content.as_py()) is None for content in batch.column("content")], pa.bool_()))


def unreadable_archives(archives: DataFrame) -> DataFrame:
    """The paths of archives that can't be opened."""
    return archives.select("path", "content").mapInArrow(_unreadable, "path string")


def _members_fn(patterns: Sequence[str], encodings: Sequence[str]):
    pats, encs = tuple(patterns), tuple(encodings)
    out_schema = pa.schema([
        ("archive", pa.string()), ("member", pa.string()), ("member_no", pa.int32()),
        ("source_file", pa.string()), ("size", pa.int64()), ("encoding", pa.string()),
        ("has_bom", pa.bool_()), ("text", pa.string()),
    ])

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                zf = _open(contents[i].as_py())
                if zf is None:
                    continue
                for no, info in enumerate(zf.infolist(), start=1):
                    if info.is_dir() or not is_selected_member(info.filename, pats):
                        continue
                    try:
                        data = zf.read(info)
                    except (zipfile.BadZipFile, OSError, NotImplementedError, RuntimeError, EOFError):
                        data = None
                    enc, text = decode_bytes(data, encs) if data is not None else (None, None)
                    row = {
                        "archive": [path], "member": [info.filename], "member_no": [no],
                        "source_file": [info.filename.rsplit("/", 1)[-1]], "size": [info.file_size],
                        "encoding": [enc], "has_bom": [bool(data) and data[:3] == b"\xef\xbb\xbf"],
                        "text": [text],
                    }
                    # One member per batch keeps worker memory bounded by the largest member.
                    yield pa.RecordBatch.from_pydict(row, schema=out_schema)

    return members


def archive_members(
    archives: DataFrame,
    patterns: Sequence[str] = DEFAULT_PATTERNS,
    encodings: Sequence[str] = ENCODINGS,
) -> DataFrame:
    """Selected CSV members of every archive, inflated and decoded on the executors.

    A member is selected when its full path ends with '.csv' and contains a
    pattern, so 'USER/a.csv' is read with source_file 'a.csv'.  ``encoding`` and
    ``text`` are null when no encoding decodes the member.
    """
    return archives.select("path", "content").mapInArrow(_members_fn(patterns, encodings), MEMBER_SCHEMA)


def member_listing(archives: DataFrame, patterns: Sequence[str] = DEFAULT_PATTERNS) -> DataFrame:
    """Selected CSV members without inflating them (from the central directory only)."""
    name = F.col("member")
    cond = name.endswith(".csv") & ~F.col("is_dir")
    pc = F.lit(False)
    for p in patterns:
        pc = pc | name.contains(F.lit(p))
    return (
        archive_entries(archives)
        .where(cond & pc)
        .select(
            "archive",
            "member",
            "member_no",
            F.substring_index("member", "/", -1).alias("source_file"),
            "size",
        )
    )
