"""Detection of plain decimal numbers in value texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional point and fraction (or a point and fraction),
# optional exponent; no white space anywhere.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d+)?|\.\d+)([eE][+-]?\d+)?$"

# Optional minus sign and digits only.
INTEGER_PATTERN = r"^-?\d+$"


def is_number(value: Column | str) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return v.rlike(NUMBER_PATTERN)


def number_value(value: Column | str) -> Column:
    """The value as a double when it is a plain decimal number, else null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v.rlike(NUMBER_PATTERN), v.cast("double"))
