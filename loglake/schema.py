"""Fixed names and schemas shared by every step."""

from pyspark.sql import types as T

# Separator between the id, name and unit parts of a channel key (Item).
SEP = "<|>"

# Default loose-file and member name patterns, and the ordered encoding fallback.
DEFAULT_PATTERNS = ("USER",)
ENCODINGS = ("utf8", "shift-jis", "cp932")
DEFAULT_FOLDER = "/landing/inbox/"

# Time text layout of export files; zero padding is optional.
TIME_FORMAT = "yyyy/M/d H:m:s"

STORE_COLUMNS = ["Time", "Item", "Value", "source_file", "created_at", "year", "month"]

STORE_SCHEMA = T.StructType(
    [
        T.StructField("Time", T.TimestampNTZType()),
        T.StructField("Item", T.StringType()),
        T.StructField("Value", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)

# Columns of a file listing, as Spark's binaryFile source gives them (renamed to snake case).
FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)
