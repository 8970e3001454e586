"""Parsing of export time texts ('yyyy/M/d H:m:s', zero padding optional, no time zone).

The parse is built from a pattern match and ``try_make_timestamp_ntz`` so that it
never depends on the session time zone (no daylight-saving shift) and rejects
impossible dates such as 2025/02/30 instead of rolling them over.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds above 59 are refused by the pattern: make_timestamp would roll 60 into the next minute.
TIME_PATTERN = r"^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2}):([0-5]?\d)$"


def parse_time(text: Column | str) -> Column:
    """Naive timestamp of a time text; null when the text is null or not a valid time.

    One pattern match validates the layout and one split yields the six fields;
    a text that does not match gets a null year, so the timestamp is null.  The
    match sits inside one argument rather than around the whole expression, which
    lets code generation compute the split once per row.
    """
    t = F.col(text) if isinstance(text, str) else text
    parts = F.split(t, "[/ :]", 6)
    year = F.when(t.rlike(TIME_PATTERN), F.get(parts, 0).try_cast("int"))
    return F.try_make_timestamp_ntz(year, *[F.get(parts, i).try_cast("int") for i in range(1, 6)])


def time_is_valid(text: Column | str) -> Column:
    """True when the text names a real wall-clock time; null for a null text."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.isNotNull(), parse_time(t).isNotNull())


def require_time(text: Column | str, context: Column | None = None) -> Column:
    """Parsed time that fails the job on a non-null text that is not a valid time.

    ``context`` (for example the source file name) is added to the error message.
    """
    t = F.col(text) if isinstance(text, str) else text
    parsed = parse_time(t)
    msg = F.concat(F.lit("malformed time text '"), t, F.lit("'"))
    if context is not None:
        msg = F.concat(msg, F.lit(" in "), F.coalesce(context, F.lit("?")))
    # Named once, so that a sound text is parsed once.
    return F.coalesce(parsed, F.when(t.isNotNull(), F.raise_error(msg).cast("timestamp_ntz")))


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def trunc_hour(ts: Column | str) -> Column:
    """A wall-clock time cut to the hour, without passing through any time zone.

    ``date_trunc`` would return a zone-aware timestamp, so in a daylight-saving
    session a reading at 02:30 on the spring-forward day would land at 03:00.
    """
    t = _c(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def trunc_minute(ts: Column | str) -> Column:
    """A wall-clock time cut to the minute, without passing through any time zone."""
    t = _c(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.lit(0))


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a wall-clock time, counting every day as 86,400 seconds."""
    t = _c(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def date8(text: Column) -> Column:
    """A valid calendar date from 8 digits 'yyyyMMdd', else null."""
    ts = F.try_make_timestamp_ntz(
        F.substr(text, F.lit(1), F.lit(4)).cast("int"),
        F.substr(text, F.lit(5), F.lit(2)).cast("int"),
        F.substr(text, F.lit(7), F.lit(2)).cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    )
    return F.when(text.rlike(r"^\d{8}$"), F.to_date(ts))
