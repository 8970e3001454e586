"""Column expressions used across the library; all are built-in Spark expressions (JVM-side)."""

from loglake.functions.keys import item_parts, header_keys_expr, numbered_keys
from loglake.functions.text import csv_cells, strip_ws, split_lines, base_name
from loglake.functions.times import parse_time, require_time, time_is_valid
from loglake.functions.values import is_number, number_value, NUMBER_PATTERN

__all__ = [
    "item_parts",
    "header_keys_expr",
    "numbered_keys",
    "csv_cells",
    "strip_ws",
    "split_lines",
    "base_name",
    "parse_time",
    "require_time",
    "time_is_valid",
    "is_number",
    "number_value",
    "NUMBER_PATTERN",
]
