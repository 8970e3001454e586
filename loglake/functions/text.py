"""Text helpers: lines, white space, CSV cells and base names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end, as Python's str.strip removes it (tabs and U+3000 included).
_EDGE_WS = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# A field after its comma: quoted from its first character, or plain text in which quotes mean nothing.  No part gives
# back what it has taken, so lines with thousands of quoted fields need no deep stack.
_FIELD = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
_QUOTED = r'^"((?:[^"]++|"")*+)"([^,]*+)$'


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def split_lines(text: Column | str) -> Column:
    """Lines of a text; lines end at LF or CRLF."""
    return F.split(_c(text), r"\r?\n", -1)


def strip_ws(line: Column | str) -> Column:
    return F.regexp_replace(_c(line), _EDGE_WS, "")


def base_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_c(path), "/", -1)


def csv_cells(line: Column | str) -> Column:
    """Fields of one CSV line.

    A field that starts with a double quote may hold commas, and doubled quotes inside it
    stand for one.  Quotes elsewhere are plain text, as is one that is never closed.
    Lines without a quote take the plain split, which is the common case.
    """
    ln = _c(line)
    quoted = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), ln), F.lit(_FIELD), F.lit(1)),
        lambda c: F.when(
            c.rlike(_QUOTED),
            F.concat(F.replace(F.regexp_extract(c, _QUOTED, 1), F.lit('""'), F.lit('"')), F.regexp_extract(c, _QUOTED, 2)),
        ).otherwise(c),
    )
    return F.when(F.instr(ln, '"') > 0, quoted).otherwise(F.split(ln, ",", -1))


def first_cell(line: Column | str) -> Column:
    """The first field that :func:`csv_cells` finds, without splitting the rest of the line unless it is quoted."""
    ln = _c(line)
    return F.when(ln.startswith('"'), F.get(csv_cells(ln), F.lit(0))).otherwise(F.substring_index(ln, ",", 1))
