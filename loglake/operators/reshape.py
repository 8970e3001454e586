"""Wide export texts to long readings, and the unpivot of ordinary wide tables.

Every export text becomes one row per body line and kept field, with provenance
(path, member, line number, source file) and the run stamp.  The header keys,
the body width and the checks are computed once per file, before its lines are
exploded, so the plan does not grow with the number of files or channels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.functions.text import csv_cells, first_cell
from loglake.functions.times import require_time
from loglake.operators.headers import with_header_columns

READING_COLUMNS = ["path", "member", "line_no", "Time", "Item", "Value", "source_file", "created_at"]

DROP_LAST_MODES = ("always", "if_unnamed")


def _file_label(path: Column, member: Column) -> Column:
    """'path' for a loose file, 'path!member' for an archive member, as error messages name them."""
    return F.concat(path, F.when(member.isNotNull(), F.concat(F.lit("!"), member)).otherwise(F.lit("")))


def with_layout(
    sources: DataFrame, drop_last: str = "always", strict: bool = True, keep_undecoded: bool = False
) -> DataFrame:
    """Per decoded file: header columns plus ``width`` (fields of the first body line),
    ``last_kept`` (last kept field position), ``data_lines`` (non-empty lines after line 3)
    and ``keys`` checked for collisions.  Computed on the file's own row, no shuffle.
    Undecoded rows are dropped unless ``keep_undecoded``.
    """
    if drop_last not in DROP_LAST_MODES:
        raise ValueError(f"drop_last must be one of {DROP_LAST_MODES}")
    decoded = sources if keep_undecoded else sources.where(F.col("text").isNotNull())
    df = with_header_columns(decoded)
    label = _file_label(F.col("path"), F.col("member"))
    body = F.filter(F.slice(F.col("lines"), 4, F.greatest(F.size("lines"), F.lit(1))), lambda ln: ln != "")
    df = df.withColumns(
        {
            "width": F.when(F.size("lines") >= 4, F.size(csv_cells(F.get(body, 0)))),
            "data_lines": F.when(F.size("lines") >= 4, F.size(body)).otherwise(0).cast("long"),
        }
    )
    last_field = F.col("width") - 1
    if drop_last == "always":
        last_kept = F.col("width") - 2
    else:
        named = (last_field < F.col("n_header")) & ~(
            (F.get(F.col("hdr_ids"), last_field) == "") & (F.get(F.col("hdr_names"), last_field) == "")
        )
        last_kept = F.when(named, last_field).otherwise(F.col("width") - 2)
    collide = F.size(F.array_distinct("keys")) < F.size("keys")
    if strict:
        checked_keys = F.when(
            collide, F.raise_error(F.concat(F.lit("header keys collide after numbering in "), label))
        ).otherwise(F.col("keys"))
        return df.withColumns({"keys": checked_keys, "last_kept": F.coalesce(last_kept, F.lit(0))})
    return df.withColumns(
        {
            "file_error": F.when(collide, F.lit("header keys collide")),
            "last_kept": F.coalesce(last_kept, F.lit(0)),
        }
    )


def to_readings(
    sources: DataFrame, run_at: str, drop_last: str = "always", strict: bool = True, carry: Sequence[str] = ()
) -> DataFrame:
    """Long readings of decoded export texts, null cells included, before any dedup.

    ``sources`` has the columns of :func:`loglake.sources.exports.export_sources`;
    undecoded rows (null text) are skipped.  Body lines are the non-empty lines
    after line 3; W is the field count of the first one.  Shorter lines are padded
    with nulls, a longer line fails the job, field 0 is the time and field W-1 is
    dropped (with ``drop_last='if_unnamed'`` only when it has no header name).
    Fields beyond the header keys are named ``column_N`` (N = position + 1).
    A file whose numbered keys still collide fails the job with its name.

    Adds ``origin`` and ``member_no`` to :data:`READING_COLUMNS` so that callers can
    order rows by arrival.  With ``strict=False`` nothing fails: an ``error`` column
    names a key collision or an over-long line instead, for callers that quarantine.
    ``carry`` names further per-file columns of ``sources`` to keep on every reading.
    """
    return line_readings(body_lines(sources, drop_last, strict, carry), run_at, strict, carry)


def body_lines(sources: DataFrame, drop_last: str = "always", strict: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """The non-empty lines after line 3 of decoded export texts, each with its place ``pos`` (from 0) and its file's layout."""
    extra = [] if strict else ["file_error"]
    df = with_layout(sources, drop_last, strict).select(
        "origin",
        "path",
        "member",
        "member_no",
        "source_file",
        "width",
        "n_header",
        "keys",
        "last_kept",
        *extra,
        *carry,
        F.posexplode("lines").alias("pos", "line"),
    )
    return df.where((F.col("pos") >= 3) & (F.col("line") != ""))


def dated_readings(
    sources: DataFrame, run_at: str, tasks: int, drop_last: str = "always", carry: Sequence[str] = ()
) -> DataFrame:
    """As :func:`to_readings`, with parsed times; a malformed one fails the job.

    Lines, not readings, are dealt out by their time, over ``tasks`` tasks. All readings of a time and channel then lie in
    one task, so that a choice among them moves no readings. Lines without a time go to one task.
    """
    time = require_time(F.nullif(first_cell("line"), F.lit("")), F.col("source_file"))
    dealt = body_lines(sources, drop_last, carry=carry).withColumn("_time", time).repartition(tasks, "_time")
    return line_readings(dealt, run_at, carry=["_time", *carry]).withColumn("Time", F.col("_time")).drop("_time")


def line_readings(lines: DataFrame, run_at: str, strict: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """Long readings of lines, each with its place ``pos`` (from 0) and its file's layout; see :func:`to_readings`."""
    carry = list(carry)
    df = lines.where((F.col("pos") >= 3) & (F.col("line") != "")).withColumn("cells", csv_cells(F.col("line")))
    too_long = F.size("cells") > F.col("width")
    error = (
        F.coalesce(F.col("file_error"), F.when(too_long, F.lit("line longer than the first body line")))
        if not strict
        else None
    )
    fields = F.when(
        F.col("last_kept") >= 1,
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.col("last_kept"), F.lit(1))),
            lambda p: F.struct(
                F.when(p < F.col("n_header"), F.get(F.col("keys"), p - 1))
                .otherwise(F.concat(F.lit("column_"), (p + 1).cast("string")))
                .alias("Item"),
                F.nullif(F.get(F.col("cells"), p), F.lit("")).alias("Value"),
            ),
        ),
    ).otherwise(F.array().cast("array<struct<Item:string,Value:string>>"))
    cell0 = F.nullif(F.get(F.col("cells"), 0), F.lit(""))
    if strict:  # part of what every reading is made from, so that no choice of columns skips the check
        message = F.concat(
            F.lit("body line "),
            (F.col("pos") + 1).cast("string"),
            F.lit(" is longer than the first body line in "),
            _file_label(F.col("path"), F.col("member")),
        )
        fields = F.when(too_long, F.raise_error(message)).otherwise(fields)
    df = df.select(
        "origin",
        "path",
        "member",
        "member_no",
        "source_file",
        (F.col("pos") + 1).alias("line_no"),
        cell0.alias("Time"),
        *([error.alias("error")] if error is not None else []),
        *carry,
        F.inline(fields),
    )
    return df.select(
        "origin",
        "path",
        "member",
        "member_no",
        "line_no",
        "Time",
        "Item",
        "Value",
        "source_file",
        F.lit(run_at).alias("created_at"),
        *([] if strict else ["error"]),
        *carry,
    )


def body_time_texts(sources: DataFrame) -> DataFrame:
    """Field 0 of every non-empty body line of every decoded text, with no field-count check."""
    df = with_header_columns(sources.where(F.col("text").isNotNull())).select(
        "path", "member", F.posexplode("lines").alias("pos", "line")
    ).where((F.col("pos") >= 3) & (F.col("line") != ""))
    return df.select(
        "path",
        "member",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        first_cell("line").alias("time_text"),
    )


def unpivot(df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str = "Item", value: str = "Value") -> DataFrame:
    """Wide to long for an ordinary table: one row per input row and value column, nulls kept."""
    return df.unpivot(list(ids), list(values), name, value)
