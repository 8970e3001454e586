"""Text encoding detection by ordered fallback over the whole content.

The order is UTF-8 (a BOM allowed), then Shift-JIS (JIS X 0208 without vendor
extensions), then CP932.  Order matters: bytes 81 60 are U+301C in Shift-JIS
but U+FF5E in CP932, which changes channel names.

UTF-8 is validated on the JVM; only files that are not valid UTF-8 travel to a
Python worker (in Arrow batches) for the fallback codecs.
"""

from __future__ import annotations

import sys

from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.schema import ENCODINGS

# Functions of this module run inside Python workers; shipping them by value means
# executors need only pyspark, pandas and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Names used in reports, mapped to Python codec names.
PYTHON_CODECS = {"utf8": "utf-8", "shift-jis": "shift_jis", "cp932": "cp932"}

DECODED = T.StructType([T.StructField("encoding", T.StringType()), T.StructField("text", T.StringType())])


def decode_bytes(data: bytes | None, encodings: Sequence[str] = ENCODINGS) -> tuple[str | None, str | None]:
    """(encoding, text) for the first encoding that decodes all of ``data``; (None, None) if none does."""
    if data is None:
        return None, None
    for name in encodings:
        try:
            return name, bytes(data).decode(PYTHON_CODECS.get(name, name))
        except (UnicodeDecodeError, LookupError):
            continue
    return None, None


def _fallback_udf(encodings: Sequence[str]):
    encs = tuple(encodings)

    @F.pandas_udf(DECODED)
    def fallback(content: pd.Series) -> pd.DataFrame:
        pairs = [decode_bytes(b, encs) if b is not None else (None, None) for b in content]
        return pd.DataFrame({"encoding": [p[0] for p in pairs], "text": [p[1] for p in pairs]})

    # Marked nondeterministic so that Catalyst evaluates it exactly once per row and
    # never duplicates it below filters inferred from later steps.
    return fallback.asNondeterministic()


def has_bom(content: Column) -> Column:
    return F.hex(F.substring(content, 1, 3)) == F.lit("EFBBBF")


def decode_content(df: DataFrame, encodings: Sequence[str] = ENCODINGS, content: str = "content") -> DataFrame:
    """Adds ``encoding``, ``has_bom`` and ``text`` columns and drops the raw bytes.

    ``encoding`` and ``text`` are null for content that no encoding decodes.
    """
    raw = F.col(content)
    as_text = raw.cast("string")
    utf8_first = len(encodings) > 0 and encodings[0] == "utf8"
    if utf8_first:
        valid = F.is_valid_utf8(as_text)
        rest = [e for e in encodings[1:]]
        fb = _fallback_udf(rest)(F.when(~valid, raw)) if rest else None
        enc = F.when(valid, F.lit("utf8"))
        txt = F.when(valid, as_text)
        if fb is not None:
            enc = enc.otherwise(fb["encoding"])
            txt = txt.otherwise(fb["text"])
    else:
        fb = _fallback_udf(list(encodings))(raw)
        enc, txt = fb["encoding"], fb["text"]
    return df.withColumns({"has_bom": has_bom(raw), "_decoded": F.struct(enc.alias("encoding"), txt.alias("text"))}).select(
        *[c for c in df.columns if c != content], "has_bom", "_decoded.encoding", "_decoded.text"
    )
