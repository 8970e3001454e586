"""Channel keys: building them from header rows and splitting them into parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglake.schema import SEP

# SEP as a regular expression.
SEP_PATTERN = r"<\|>"
# The time column's base key: it gets no channel, but a channel headed like it is a repeat.
TIME_BASE = f"{SEP}Time{SEP}"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def numbered_keys(bases: Column) -> Column:
    """Repeat numbering of an array of base keys, left to right.

    The first use of a base stays bare; its k-th repeat becomes ``base_k``.  The
    count of earlier equal entries is taken per position, so no shuffle is needed.
    """

    def numbered(base: Column, i: Column) -> Column:
        earlier = F.size(F.filter(F.slice(bases, 1, i), lambda x: x == base)) + (base == TIME_BASE).cast("int")
        return F.when(earlier == 0, base).otherwise(F.concat(base, F.lit("_"), earlier.cast("string")))

    return F.transform(bases, numbered)


def header_bases(ids: Column, names: Column, units: Column) -> Column:
    """``id<|>name<|>unit`` for header positions 1 .. n-1, n the shortest header row.

    Position 0 is the time column and gets no key.
    """
    n = F.least(F.size(ids), F.size(names), F.size(units))
    return F.when(
        n >= 2,
        F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda p: F.concat_ws(SEP, F.get(ids, p), F.get(names, p), F.get(units, p)),
        ),
    ).otherwise(F.array().cast("array<string>"))


def header_keys_expr(ids: Column, names: Column, units: Column) -> Column:
    """Unique channel keys for header positions 1 .. n-1 (array index 0 is position 1)."""
    return numbered_keys(header_bases(ids, names, units))


def item_parts(item: Column | str) -> tuple[Column, Column, Column]:
    """(channel id, name, unit) of an Item split at the first and second separator.

    The unit keeps any ``_k`` repeat suffix; missing parts are ''.
    """
    it = _c(item)
    parts = F.split(it, SEP_PATTERN, 3)
    return (
        F.coalesce(F.get(parts, 0), F.lit("")),
        F.coalesce(F.get(parts, 1), F.lit("")),
        F.coalesce(F.get(parts, 2), F.lit("")),
    )
