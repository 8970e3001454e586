"""The readings store: months of readings in Parquet, and a record of where each month is.

::

    store/year=Y/month=M/               months of a store that began as a plain partitioned folder
    store/_months/run=R/year=Y/month=M/ months as later runs wrote them
    store/_versions/run=R/              all readings that a run brought, also those that another one beat
    store/_files/run=R/                 the files that a run loaded, if it keeps count of them
    store/_runs/00000001.json           the state after a run: where each month is

A run reads and writes only the months that it changes, into folders of its own. Then its record appears, by one rename;
that is the switch. Nothing that a record names is ever changed or removed, so a reader sees the store before or after a
run and never a mix, however long it reads, and the state after any earlier run can be read too. A run that stops before
its record appears never happened, and is started again.

The store assumes one writer at a time. Earlier states take room: :func:`unused_folders` lists what can be deleted once
they are no longer wanted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.schema import STORE_COLUMNS, STORE_SCHEMA

MONTHS, VERSIONS, FILES, RUNS = "_months", "_versions", "_files", "_runs"


# ---------------------------------------------------------------- file system helpers


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = hadoop_fs(spark, path)
    fs.mkdirs(p)


def move_path(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = hadoop_fs(spark, src)
    _, d = hadoop_fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def delete_tree(spark: SparkSession, path: str) -> None:
    fs, p = hadoop_fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = hadoop_fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = hadoop_fs(spark, path)
    stream = fs.open(p)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def partition_dirs(spark: SparkSession, root: str) -> list[str]:
    """Relative 'year=Y/month=M' folders below ``root``."""
    fs, p = hadoop_fs(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(root.rstrip("/") + "/year=*/month=*"))
    out = []
    for st in statuses or []:
        path = st.getPath()
        out.append(f"{path.getParent().getName()}/{path.getName()}")
    return sorted(out)


# ---------------------------------------------------------------- runs and what they left


@dataclass(frozen=True)
class State:
    """A store after a run; number 0 is the plain folder that it began as."""

    number: int = 0
    run: str = ""  # the name of the folders that the run wrote
    run_at: str = ""
    months: dict[str, str] = field(default_factory=dict)  # 'year=Y/month=M' and the run that wrote it, "" for the plain folder
    changed: list[str] = field(default_factory=list)  # months that differ from the state before
    brought: bool = False  # whether the run's versions are kept
    withdrawn: list[list] = field(default_factory=list)  # pairs of a run and a source file taken back so far
    files: list[str] = field(default_factory=list)  # runs that kept count of the files they met
    source: int = 0  # for a table derived from a store, the number of the store's state that it shows


def new_run(spark: SparkSession, store: str) -> str:
    """A name for the folders of the next run; names are ordered as runs are."""
    return f"{state_of(spark, store).number + 1:08d}-{uuid.uuid4().hex[:12]}"


def _record(store: str, number: int) -> str:
    return f"{store.rstrip('/')}/{RUNS}/{number:08d}.json"


def last_number(spark: SparkSession, store: str) -> int:
    fs, _ = hadoop_fs(spark, store)
    found = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store.rstrip('/')}/{RUNS}/*.json"))
    return max((int(f.getPath().getName().split(".")[0]) for f in found or []), default=0)


def state_of(spark: SparkSession, store: str, number: int | None = None) -> State:
    """The state after a run, by its number; the latest by default."""
    if number is None:
        number = last_number(spark, store)
    if number:
        return State(**json.loads(read_text(spark, _record(store, number))))
    return State(months={part: "" for part in partition_dirs(spark, store)})


def commit(spark: SparkSession, store: str, run: str, run_at: str, months: Sequence[str], **more) -> list[str]:
    """Make a run's months the live ones. months names all that it rewrote; those left without rows vanish."""
    before = state_of(spark, store)
    written = partition_dirs(spark, f"{store.rstrip('/')}/{MONTHS}/run={run}")
    changed = sorted({*months, *written})
    kept = {part: own for part, own in before.months.items() if part not in changed}
    values = {"withdrawn": before.withdrawn, "files": before.files, "source": before.source} | more
    state = State(before.number + 1, run, run_at, kept | {part: run for part in written}, changed, **values)
    record = _record(store, state.number)
    if path_exists(spark, record):
        raise OSError(f"another run has written {record}")
    draft = f"{store.rstrip('/')}/{RUNS}/.{run}"
    write_text(spark, draft, json.dumps(asdict(state)))
    move_path(spark, draft, record)
    return changed


def unused_folders(spark: SparkSession, store: str, keep: int = 1) -> list[str]:
    """Folders that none of the last ``keep`` states needs, nor a withdrawal from one of their runs. Nothing is deleted."""
    last = last_number(spark, store)
    kept = [state_of(spark, store, number) for number in range(max(0, last - keep + 1), last + 1)]
    live = {f"{MONTHS}/run={own}/{part}" if own else part for state in kept for part, own in state.months.items()}
    live |= {f"{VERSIONS}/run={state.run}" for state in kept}
    fs, _ = hadoop_fs(spark, store)
    path, root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, store.rstrip("/")
    found = []
    for pattern in ("year=*/month=*", f"{MONTHS}/run=*/year=*/month=*", f"{VERSIONS}/run=*"):
        depth = pattern.count("/") + 1
        for status in fs.globStatus(path(f"{root}/{pattern}")) or []:
            folder = "/".join(status.getPath().toString().split("/")[-depth:])
            found += [] if folder in live else [f"{root}/{folder}"]
    return sorted(found)


# ---------------------------------------------------------------- reading


def has_data(spark: SparkSession, store: str) -> bool:
    """True when the store holds at least one month."""
    return bool(state_of(spark, store).months)


def read_state(spark: SparkSession, store: str, state: State, schema: T.StructType = STORE_SCHEMA) -> DataFrame:
    """The rows of a state, or of some of its months, with the columns of schema; year and month are among them."""
    root = store.rstrip("/")
    plain = [f"{root}/{part}" for part, run in state.months.items() if not run]
    written = [f"{root}/{MONTHS}/run={run}/{part}" for part, run in state.months.items() if run]
    found = []
    if plain:
        found.append(spark.read.schema(schema).option("basePath", root).parquet(*plain))
    if written:
        found.append(spark.read.schema(T.StructType([*schema, T.StructField("run", T.StringType())])).option("basePath", f"{root}/{MONTHS}").parquet(*written))
    if not found:
        return spark.createDataFrame([], schema)
    rows = [table.select(*schema.names) for table in found]
    return rows[0] if len(rows) == 1 else rows[0].unionAll(rows[1])


def read_store(spark: SparkSession, store: str, run: int | None = None) -> DataFrame:
    """The store as a DataFrame with the fixed schema; empty when the folder holds no data.

    ``run`` is the number of a run after which to read it: 0 for the store as it began, by default the latest.
    """
    return read_state(spark, store, state_of(spark, store, run))


def some_months(state: State, months: Sequence[str]) -> State:
    """A state of which only some months are read."""
    return State(state.number, state.run, state.run_at, {part: run for part, run in state.months.items() if part in set(months)})


def read_versions(spark: SparkSession, store: str, runs: Sequence[str]) -> DataFrame:
    """All readings that some runs brought, with their ``run`` and their ``turn`` among those of one key, 1 being the winner."""
    root = f"{store.rstrip('/')}/{VERSIONS}"
    schema = T.StructType([*STORE_SCHEMA, T.StructField("turn", T.IntegerType()), T.StructField("run", T.StringType())])
    return spark.read.schema(schema).option("basePath", root).parquet(*(f"{root}/run={run}" for run in runs))


def month_filter(months: list[tuple[int | None, int | None]]) -> Column:
    """Partition filter for a list of (year, month) pairs; pairs with a null part match it exactly."""
    keys = sorted({y * 100 + m for y, m in months if y is not None and m is not None})
    cond = F.lit(False)
    if keys:
        cond = (F.col("year") * 100 + F.col("month")).isin(keys)
    for y, m in sorted({p for p in months if p[0] is None or p[1] is None}, key=repr):
        cond = cond | (F.col("year").eqNullSafe(F.lit(y).cast("int")) & F.col("month").eqNullSafe(F.lit(m).cast("int")))
    return cond


def month_key(year: Column, month: Column) -> Column:
    """Text key of a (year, month) pair in which either part may be null."""
    return F.concat_ws("/", F.coalesce(year.cast("string"), F.lit("-")), F.coalesce(month.cast("string"), F.lit("-")))


def month_key_text(year: int | None, month: int | None) -> str:
    return f"{'-' if year is None else year}/{'-' if month is None else month}"


# ---------------------------------------------------------------- writing


def range_by_key(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Range-partition on (Time, Item).

    Each task holds a contiguous stretch of time, so it writes few month folders,
    and a hot month is split over several tasks.  The partitioning also satisfies a
    window or grouping on (Time, Item), so a merge before the write adds no shuffle.
    """
    if partitions:
        return df.repartitionByRange(partitions, "Time", "Item")
    return df.repartitionByRange("Time", "Item")  # adaptive execution joins small ranges, so small merges write few files


def sort_for_write(df: DataFrame) -> DataFrame:
    """Local sort so that every written file is ordered by Time and Item within its month."""
    return df.sortWithinPartitions("year", "month", "Time", "Item")


def layout_for_write(df: DataFrame, partitions: int | None = None) -> DataFrame:
    return sort_for_write(range_by_key(df, partitions))


def write_partitioned(
    df: DataFrame, path: str, max_records_per_file: int | None = None, columns: Sequence[str] = STORE_COLUMNS
) -> None:
    """Write store rows to a new folder, one subfolder per year and month."""
    w = df.select(*columns).write.mode("errorifexists").partitionBy("year", "month")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", str(max_records_per_file))
    w.parquet(path)


def write_store(df: DataFrame, store: str) -> None:
    """Write store rows as a fresh partitioned store (the folder must not exist)."""
    write_partitioned(layout_for_write(df), store)


def month_of(part: str) -> tuple[int | None, int | None]:
    """(year, month) of a 'year=Y/month=M' folder; the default partition name stands for null."""
    y, m = (seg.split("=", 1)[1] for seg in part.split("/"))

    def as_int(v: str) -> int | None:
        return None if v.startswith("__HIVE_DEFAULT") else int(v)

    return as_int(y), as_int(m)


def month_part(year: int | None, month: int | None) -> str:
    """The 'year=Y/month=M' folder of a month; null parts have the default partition name."""
    return "/".join(f"{name}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for name, v in (("year", year), ("month", month)))


def write_months(rows: DataFrame, store: str, run: str, columns: Sequence[str] = STORE_COLUMNS) -> None:
    """Write rows, already laid out, as months of a run. They aren't live before the run is committed."""
    write_partitioned(rows, f"{store.rstrip('/')}/{MONTHS}/run={run}", columns=columns)


def loaded_files(spark: SparkSession, store: str) -> DataFrame:
    """The paths of all files that runs have met which keep count of them."""
    files = state_of(spark, store).files
    if not files:
        return spark.createDataFrame([], "path string")
    return spark.read.schema("path string").parquet(*(f"{store.rstrip('/')}/{FILES}/run={run}" for run in files))


def compact(spark: SparkSession, store: str, target_bytes: int = 128 * 1024 * 1024, run_at: str = "") -> list[str]:
    """Rewrite months held in too many files into files near ``target_bytes``, sorted by Time and Item.

    A month needs compaction when it has more data files than its size calls for
    (size / target, at least one).  Only those months are read and rewritten; rows
    never change.  Returns the months rewritten.
    """
    state = state_of(spark, store)
    root = store.rstrip("/")
    folders = [f"{root}/{MONTHS}/run={own}/{part}" if own else f"{root}/{part}" for part, own in state.months.items()]
    if not folders:
        return []
    # Spark lists the files, of which there may be very many; their contents aren't read. One row per month comes back.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(folders)
    part = F.regexp_extract("path", "(year=[^/]*/month=[^/]*)/[^/]*$", 1).alias("part")
    sizes = files.groupBy(part).agg(F.count("*").alias("files"), F.sum("length").alias("bytes")).collect()
    needed = {row["part"]: max(1, -(-row["bytes"] // target_bytes)) for row in sizes}
    todo = {row["part"]: needed[row["part"]] for row in sizes if row["files"] > needed[row["part"]]}
    if not todo:
        return []
    rows = read_state(spark, store, some_months(state, list(todo)))
    # Each month's rows are hashed into as many buckets as its size calls for; a bucket
    # lands in one task, so a month gets at most that many files.  One entry per month.
    key = month_key(F.col("year"), F.col("month"))
    per_month = F.create_map(*[F.lit(v) for part, n in todo.items() for v in (month_key_text(*month_of(part)), n)])
    bucket = F.pmod(F.xxhash64("Time", "Item"), F.element_at(per_month, key))
    laid = (
        rows.withColumn("_b", bucket)
        .repartition(sum(todo.values()), "year", "month", "_b")
        .drop("_b")
        .sortWithinPartitions("year", "month", "Time", "Item")
    )
    run = new_run(spark, store)
    write_months(laid, store, run)
    return commit(spark, store, run, run_at, list(todo))
