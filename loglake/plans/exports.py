"""Reports and loads over a file listing of export files (the ``export_files`` table).

Every function has a DataFrame form (taking a file listing) and a named query
form taking ``(spark, data_dir)`` that reads ``export_files`` from the folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.functions.text import base_name, csv_cells
from loglake.functions.times import date8, time_is_valid
from loglake.functions.values import INTEGER_PATTERN, NUMBER_PATTERN
from loglake.operators.headers import header_keys as _header_keys
from loglake.operators.headers import key_collisions
from loglake.operators.normalize import parse_times
from loglake.operators.reshape import READING_COLUMNS, body_time_texts, to_readings, with_layout
from loglake.plans.ingest import LoadOptions, export_readings, keyed_readings, read_export_batch
from loglake.schema import DEFAULT_FOLDER, DEFAULT_PATTERNS, ENCODINGS
from loglake.sources.archives import archive_counts, archive_entries, member_listing, unreadable_archives
from loglake.sources.exports import export_sources
from loglake.sources.files import in_folder, matches_any, select_archives, select_loose_csv
from loglake.sources.tables import read_table

# Fixed run stamp of the named queries, later than every stamp in a stored history.
RUN_AT = "2026-01-01T00:00:00.000000"

# A day export: yyyyMMdd_LOGGER_USER.csv, LOGGER without '_'.
DAY_FILE_PATTERN = r"^(\d{8})_([^_/]+)_USER\.csv$"


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")


# ------------------------------------------------------------------ discovery


def discover_csv(files: DataFrame, folder: str = DEFAULT_FOLDER, patterns: Sequence[str] = DEFAULT_PATTERNS) -> DataFrame:
    return select_loose_csv(files, folder, patterns).select("path", "source_file", "length")


def discover_csv_recursive(
    files: DataFrame, folder: str = DEFAULT_FOLDER, patterns: Sequence[str] = DEFAULT_PATTERNS
) -> DataFrame:
    return select_loose_csv(files, folder, patterns, recursive=True).select("path", "source_file", "depth", "length")


def csv_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loose export files the job selects: directly in the folder, '.csv', name holds a pattern."""
    return discover_csv(_files(spark, data_dir))


def recursive_csv_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loose export files selected at any depth below the input folder."""
    return discover_csv_recursive(_files(spark, data_dir))


def archive_member_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV members that a load reads from the folder's archives, in archive order."""
    return member_listing(select_archives(_files(spark, data_dir)), DEFAULT_PATTERNS)


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and CSV entries per archive directly in the input folder, before any name filter."""
    return archive_counts(select_archives(_files(spark, data_dir)))


def recursive_archive_inventory(spark: SparkSession, data_dir: str, root: str = "/landing/") -> DataFrame:
    """Entries and CSV entries of every archive at any depth below the landing root."""
    return archive_counts(select_archives(_files(spark, data_dir), root, recursive=True))


# ------------------------------------------------------------------ decoding


def detect_encodings(files: DataFrame, options: LoadOptions = LoadOptions()) -> DataFrame:
    return export_sources(files, options.folder, options.patterns, options.encodings, options.recursive).select(
        "path", "member", "encoding", "has_bom"
    )


def encoding_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoding of each selected file or member by ordered fallback, or null when none decodes."""
    return detect_encodings(_files(spark, data_dir))


def find_rejected(files: DataFrame, options: LoadOptions = LoadOptions()) -> DataFrame:
    return (
        export_sources(files, options.folder, options.patterns, options.encodings, options.recursive)
        .where(F.col("encoding").isNull())
        .select("path", "member", "source_file", F.lit("encoding").alias("reason"))
    )


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected files and members a load skips because no encoding decodes them."""
    return find_rejected(_files(spark, data_dir))


# ------------------------------------------------------------------ headers


def build_header_keys(files: DataFrame, options: LoadOptions = LoadOptions()) -> DataFrame:
    return _header_keys(export_sources(files, options.folder, options.patterns, options.encodings, options.recursive))


def header_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unique channel key per header position of every selected, decodable file."""
    return build_header_keys(_files(spark, data_dir))


def header_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose numbered keys still collide (a load meeting one fails)."""
    return key_collisions(build_header_keys(_files(spark, data_dir)))


def layout_changes(files: DataFrame, folder: str = DEFAULT_FOLDER, patterns: Sequence[str] = DEFAULT_PATTERNS) -> DataFrame:
    """Per logger, day files whose key set differs from the logger's previous day file."""
    loose = select_loose_csv(files, folder, patterns).where(F.col("source_file").rlike(DAY_FILE_PATTERN))
    sources = export_sources(loose.drop("source_file", "depth"), folder, patterns, ENCODINGS)
    keys = _header_keys(sources)
    decoded = sources.where(F.col("encoding").isNotNull() & F.col("member").isNull())
    per_file = decoded.select("path").join(
        keys.groupBy("path").agg(F.array_distinct(F.collect_list("key")).alias("keyset")), "path", "left"
    ).select(
        "path",
        F.coalesce("keyset", F.array().cast("array<string>")).alias("keyset"),
        F.regexp_extract(base_name(F.col("path")), DAY_FILE_PATTERN, 1).alias("day"),
        F.regexp_extract(base_name(F.col("path")), DAY_FILE_PATTERN, 2).alias("logger"),
    )
    w = Window.partitionBy("logger").orderBy("day", "path")
    prev = per_file.withColumns({"prev_path": F.lag("path").over(w), "prev_keys": F.lag("keyset").over(w)})
    return prev.where(F.col("prev_path").isNotNull()).select(
        "logger",
        "path",
        "prev_path",
        F.array_sort(F.array_except("keyset", "prev_keys")).alias("added"),
        F.array_sort(F.array_except("prev_keys", "keyset")).alias("removed"),
    ).where((F.size("added") > 0) | (F.size("removed") > 0))


def header_layout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When a logger's export layout changes: channels added or removed between successive day files."""
    return layout_changes(_files(spark, data_dir))


# ------------------------------------------------------------------ readings and batches


def export_to_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide export files to long readings with provenance and line numbers, before any dedup."""
    return export_readings(_files(spark, data_dir), RUN_AT).select(*READING_COLUMNS)


def read_export_batch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory to clean batch: parsed, keyed and deduplicated readings of all selected files."""
    return read_export_batch(_files(spark, data_dir), RUN_AT)


def ingest_drop_last_if_unnamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch keeping a last body column that has a header."""
    return read_export_batch(_files(spark, data_dir), RUN_AT, LoadOptions(drop_last="if_unnamed"))


def ingest_double_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch with Value typed as a double (non-numbers become null)."""
    return read_export_batch(_files(spark, data_dir), RUN_AT, LoadOptions(value_type="double"))


def ingest_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch with the last row in arrival order winning per (Time, Item)."""
    return read_export_batch(_files(spark, data_dir), RUN_AT, LoadOptions(keep="last"))


def infer_value_types(readings: DataFrame) -> DataFrame:
    """Narrowest type per file and channel: empty, integer (64-bit), double or string."""
    v = F.col("Value")
    is_int = v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull()
    is_num = v.rlike(NUMBER_PATTERN)
    agg = readings.groupBy("path", "member", "Item").agg(
        F.count(v).alias("non_null"),
        F.count_if(v.isNotNull() & ~is_int).alias("_not_int"),
        F.count_if(v.isNotNull() & ~is_num).alias("_not_num"),
    )
    vt = (
        F.when(F.col("non_null") == 0, "empty")
        .when(F.col("_not_int") == 0, "integer")
        .when(F.col("_not_num") == 0, "double")
        .otherwise("string")
    )
    return agg.select("path", "member", "Item", vt.alias("value_type"), "non_null")


def value_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and channel, the narrowest type all its values parse as; the store is never changed."""
    return infer_value_types(export_readings(_files(spark, data_dir), RUN_AT))


def file_manifest(files: DataFrame, options: LoadOptions = LoadOptions()) -> DataFrame:
    """One line per selected file or member: origin, decoding, status and what it contributes.

    Line and reading counts come from each file's own row in one pass (no explode,
    no join): readings = data lines x kept fields.
    """
    sources = export_sources(files, options.folder, options.patterns, options.encodings, options.recursive)
    layout = with_layout(sources, options.drop_last, keep_undecoded=True)
    loaded = F.col("encoding").isNotNull()
    channels = F.when(F.col("data_lines") > 0, F.greatest("last_kept", F.lit(0))).otherwise(0)
    return layout.select(
        "origin",
        "path",
        "member",
        "member_no",
        "encoding",
        F.when(loaded, "loaded").otherwise("skipped").alias("status"),
        F.when(loaded, F.col("data_lines")).alias("data_lines"),
        F.when(loaded, channels.cast("int")).alias("channels"),
        F.when(loaded, F.col("data_lines") * channels).cast("long").alias("readings"),
    )


def export_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of the selected files and members of a load."""
    return file_manifest(_files(spark, data_dir))


SUMMARY_METRICS = [
    "csv_files_matched",
    "archives_found",
    "archive_csv_members",
    "members_matched",
    "files_loaded",
    "members_loaded",
    "files_skipped",
    "rows_read",
    "rows_kept",
]


def summary_of(
    files: DataFrame,
    sources: DataFrame,
    keys: DataFrame,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Counts of one load, one row per metric, from its listing, its decoded sources and its readings.

    keys holds numbers of readings, ``read`` and ``kept``, that add up to those of the load.
    """
    spark = files.sparkSession
    archives = select_archives(files, options.folder, options.recursive)
    parts = [
        select_loose_csv(files, options.folder, options.patterns, options.recursive).select(
            F.lit("csv_files_matched").alias("metric"), F.lit(1).alias("n")
        ),
        archives.select(F.lit("archives_found").alias("metric"), F.lit(1).alias("n")),
        # One pass over the archives' entry lists gives both member counts.
        archive_entries(archives).select(
            F.explode(
                F.array(
                    F.when(F.col("member").endswith(".csv"), F.lit("archive_csv_members")),
                    F.when(
                        F.col("member").endswith(".csv") & ~F.col("is_dir") & matches_any(F.col("member"), options.patterns),
                        F.lit("members_matched"),
                    ),
                )
            ).alias("metric"),
            F.lit(1).alias("n"),
        ).where(F.col("metric").isNotNull()),
        sources.select(
            F.when(F.col("encoding").isNull(), "files_skipped")
            .when(F.col("origin") == "loose", "files_loaded")
            .otherwise("members_loaded")
            .alias("metric"),
            F.lit(1).alias("n"),
        ),
        keys.agg(F.sum("read").alias("rows_read"), F.sum("kept").alias("rows_kept")).unpivot(
            [], ["rows_read", "rows_kept"], "metric", "n"
        ),
    ]
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    # The metric names are a fixed list of nine rows.
    all_metrics = spark.createDataFrame([(n,) for n in SUMMARY_METRICS], "metric string")
    agg = df.groupBy("metric").agg(F.sum("n").cast("long").alias("count"))
    return all_metrics.join(agg, "metric", "left").select("metric", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def summarize_run(files: DataFrame, run_at: str = RUN_AT, options: LoadOptions = LoadOptions()) -> DataFrame:
    """Counts of one load, one row per metric, zeros included."""
    sources = export_sources(files, options.folder, options.patterns, options.encodings, options.recursive)
    readings = to_readings(sources, run_at, options.drop_last)
    # One reading is kept for each time and channel, so one pass counts both those read and those kept.
    keys = parse_times(readings, strict=True).groupBy("Time", "Item").agg(F.count("*").alias("read"), F.lit(1).alias("kept"))
    return summary_of(files, sources, keys, options)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and archives found, members matched, files loaded and skipped, rows read and kept."""
    return summarize_run(_files(spark, data_dir))


def cross_file_report(files: DataFrame, run_at: str = RUN_AT, options: LoadOptions = LoadOptions()) -> DataFrame:
    """Readings carried by several files or members, with the file the load keeps."""
    sources = export_sources(files, options.folder, options.patterns, options.encodings, options.recursive)
    r = keyed_readings(files, sources, run_at, options)
    arrival = F.struct(
        F.when(F.col("origin") == "loose", 0).otherwise(1).alias("o"),
        F.col("path").alias("p"),
        F.coalesce("member_no", F.lit(0)).alias("m"),
        F.col("line_no").alias("l"),
    )
    return (
        r.groupBy("Time", "Item")
        .agg(
            F.size(F.collect_set(F.struct("path", "member"))).cast("long").alias("files"),
            F.size(F.collect_set(F.struct("Value"))).cast("long").alias("distinct_values"),
            F.min_by("source_file", arrival).alias("winner"),
            (F.bool_or(F.col("origin") == "loose") & F.bool_or(F.col("origin") == "member")).alias("loose_and_member"),
        )
        .where(F.col("files") > 1)
    )


def cross_file_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that several export files or members carry, and which file wins the load."""
    return cross_file_report(_files(spark, data_dir))


def malformed_times(files: DataFrame, root: str = "/landing/") -> DataFrame:
    """Body lines of every CSV file or member below ``root`` whose time would fail a load."""
    sources = export_sources(files, root, [""], ENCODINGS, recursive=True)
    t = body_time_texts(sources)
    return t.where((F.col("time_text") != "") & ~time_is_valid(F.col("time_text"))).select(
        "path", "member", "line_no", "time_text"
    )


def malformed_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preflight check: every body line under the landing root whose time text would fail a load."""
    return malformed_times(_files(spark, data_dir))


def missing_days(files: DataFrame, folder: str = DEFAULT_FOLDER) -> DataFrame:
    """Days between a logger's first and last day file on which it delivered none."""
    name = base_name(F.col("path"))
    loose = files.where(in_folder(F.col("path"), folder) & name.rlike(DAY_FILE_PATTERN)).select(name.alias("name"))
    members = (
        archive_entries(select_archives(files, folder))
        .select(F.substring_index("member", "/", -1).alias("name"))
        .where(F.col("name").rlike(DAY_FILE_PATTERN))
    )
    days = loose.unionByName(members).select(
        F.regexp_extract("name", DAY_FILE_PATTERN, 2).alias("logger"),
        date8(F.regexp_extract("name", DAY_FILE_PATTERN, 1)).alias("day"),
    ).where(F.col("day").isNotNull()).distinct()
    span = days.groupBy("logger").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    # One row per logger and calendar day of its span: bounded by the calendar, not the data.
    every = span.where(F.datediff("hi", "lo") >= 2).select(
        "logger", F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1))).alias("day")
    )
    return every.join(days, ["logger", "day"], "left_anti")


def missing_export_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logger, days without a day file between its first and last delivery."""
    return missing_days(_files(spark, data_dir))


def late_files(files: DataFrame, folder: str = DEFAULT_FOLDER, min_lag_days: int = 7) -> DataFrame:
    """Loose day files that landed more than ``min_lag_days`` after the day they cover."""
    name = base_name(F.col("path"))
    day = date8(F.regexp_extract(name, r"^(\d{8})_", 1))
    landed = F.date_from_unix_date(F.floor(F.unix_micros("modification_time") / F.lit(86_400_000_000)).cast("int"))
    df = files.where(in_folder(F.col("path"), folder) & name.rlike(r"^\d{8}_")).select(
        "path", day.alias("file_day"), landed.alias("landed")
    ).where(F.col("file_day").isNotNull())
    return df.withColumn("lag_days", F.datediff("landed", "file_day").cast("int")).where(F.col("lag_days") > min_lag_days)


def late_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day files that landed long after the day they cover, the source of late corrections."""
    return late_files(_files(spark, data_dir))


# ------------------------------------------------------------------ preflight


def file_faults(sources: DataFrame) -> DataFrame:
    """The first fault of each file or archive member that a load would refuse: path, member, source_file, reason, line_no.

    ``reason`` is 'encoding' (no encoding fits), 'header' (keys that collide, even without body lines), or the fault of the
    first faulty body line: 'width' (more fields than the first one has), else 'time' (neither empty nor a valid time).
    """
    file = ["path", "member", "source_file"]
    whole = F.when(F.col("encoding").isNull(), "encoding").when(F.col("file_error").isNotNull(), "header")
    laid = with_layout(sources, strict=False, keep_undecoded=True).select(*file, "lines", "width", whole.alias("whole"))
    lines = laid.select(*file, "width", "whole", F.posexplode_outer("lines").alias("pos", "line"))
    lines = lines.withColumn("cells", F.when((F.col("pos") >= 3) & (F.col("line") != ""), csv_cells("line")))
    fault = F.when(F.size("cells") > F.col("width"), "width").when(~time_is_valid(F.nullif(F.get("cells", F.lit(0)), F.lit(""))), "time")
    fault, line_no = F.coalesce("whole", fault), F.when(F.col("whole").isNull(), F.col("pos") + 1)
    # Faults are chosen by the aggregation, not by a filter, which would work out the header's keys or a line's cells again.
    first = F.min(F.when(fault.isNotNull(), F.struct(line_no.alias("line_no"), fault.alias("reason"))))
    found = lines.groupBy(*file).agg(first.alias("first")).where(F.col("first").isNotNull())
    return found.select(*file, "first.reason", "first.line_no")


def archive_faults(files: DataFrame, options: LoadOptions = LoadOptions()) -> DataFrame:
    """Selected archives that can't be opened, with the columns of :func:`file_faults`."""
    unread = unreadable_archives(select_archives(files, options.folder, options.recursive))
    none = F.lit(None)
    return unread.select(
        "path", none.cast("string").alias("member"), base_name("path").alias("source_file"), F.lit("archive").alias("reason"),
        none.cast("int").alias("line_no"),
    )


def preflight(files: DataFrame, options: LoadOptions = LoadOptions()) -> DataFrame:
    """Every selected file, member or archive that a load would refuse or skip, with the reason and first offending line."""
    sources = export_sources(files, options.folder, options.patterns, options.encodings, options.recursive)
    return file_faults(sources).unionByName(archive_faults(files, options)).withColumnRenamed("line_no", "first_line")


def preflight_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected export files that would stop or be skipped by a load, and why, before running it."""
    return preflight(_files(spark, data_dir))
