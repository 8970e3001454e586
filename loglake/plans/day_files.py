"""Write readings back as wide export files, one for each source file, as loggers deliver them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.functions.keys import item_parts
from loglake.operators import store as st
from loglake.session import scratch_dir
from loglake.sources.placed import place_files
from loglake.sources.tables import read_table


# The name of the file for readings whose source file has an empty name.
UNNAMED = "__HIVE_DEFAULT_PARTITION__"


def _field(value: Column) -> Column:
    """A value as a field of a line: empty if null, in quotes if it holds a comma, a quote or a line break."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(value.rlike('[,"\r\n]'), quoted).otherwise(value), F.lit(""))


def day_file_lines(readings: DataFrame) -> DataFrame:
    """The lines of each source file: source_file, line_no (from 1), line.

    Three lines name the channels, in the order of their keys: ids, names and units. Then each time has a line, in order,
    null first. Each line ends in a comma, as loggers write it. Readings without a source file have no line; of readings
    that repeat a file, time and channel the least value stays. A file with very many lines is numbered day by day, in
    many tasks.
    """
    rows = readings.where(F.col("source_file").isNotNull()).select("source_file", "Time", "Item", "Value")
    of_file = Window.partitionBy("source_file")
    channels = rows.select("source_file", "Item").distinct().withColumns(
        {"place": F.row_number().over(of_file.orderBy("Item")), "width": F.count("*").over(of_file)}
    )
    named = channels.groupBy("source_file").agg(F.array_sort(F.collect_list(F.struct("place", *(p.alias(n) for p, n in zip(item_parts("Item"), "abc", strict=True))))).alias("all"))
    heads = F.array(*(F.concat(F.lit(","), F.array_join(f"all.{part}", ","), F.lit(",")) for part in "abc"))
    header = named.select("source_file", F.posexplode(heads).alias("line_no", "line")).withColumn("line_no", F.col("line_no") + 1)

    cells = F.array_sort(F.collect_list(F.struct("place", _field(F.col("Value")).alias("text"))))
    lines = rows.join(channels, ["source_file", "Item"]).groupBy("source_file", "Time").agg(cells.alias("cells"), F.max("width").alias("width"))

    def cell(own: Column, i: Column) -> Column:
        """A field after as many commas as places lie between it and the one before."""
        gap = own["place"] - F.when(i > 0, F.get("cells", i - 1)["place"]).otherwise(0)
        return F.when(gap > 0, F.concat(F.repeat(F.lit(","), gap), own["text"])).otherwise("")

    rest = F.col("width") + 1 - F.element_at("cells", -1)["place"]
    time = F.coalesce(F.translate(F.substring(F.col("Time").cast("string"), 1, 19), "-", "/"), F.lit(""))
    day = F.coalesce(F.unix_date(F.to_date("Time")), F.lit(-(2**31)))  # lines without a time come first
    lines = lines.select("source_file", "Time", day.alias("day"), F.concat(time, F.array_join(F.transform("cells", cell), ""), F.repeat(F.lit(","), rest.cast("int"))).alias("line"))
    days = rows.select("source_file", "Time", day.alias("day")).distinct().groupBy("source_file", "day").agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(of_file.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("source_file", "day", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    number = F.row_number().over(Window.partitionBy("source_file", "day").orderBy("Time"))
    body = lines.withColumn("number", number).join(days, ["source_file", "day"])
    return header.unionByName(body.select("source_file", (F.col("number") + F.col("earlier") + 3).cast("int").alias("line_no"), "line"))


def write_day_files(readings: DataFrame, folder: str) -> DataFrame:
    """Write each source file of some readings as a UTF-8 file of that name in ``folder``. Returns their lines.

    Each file is written by one task, line by line, and under its own name. A file that is already there fails the run.
    """
    spark = readings.sparkSession
    lines = day_file_lines(readings).checkpoint()
    name = F.when(F.col("source_file") == "", UNNAMED).otherwise(F.replace("source_file", F.lit("/"), F.lit("%2F")))
    fs, path = st.hadoop_fs(spark, folder)
    if fs.exists(path) and (there := [status.getPath().getName() for status in fs.listStatus(path)]):
        found = spark.createDataFrame([(own,) for own in there], "name string")
        taken = lines.select(name.alias("name")).join(found, "name", "left_semi").first()
        if taken:
            raise OSError(f"{folder} already holds {taken['name']}")
    laid = lines.repartition("source_file").sortWithinPartitions("source_file", "line_no")
    place_files(laid.select(name.alias("name"), F.concat("line", F.lit("\n")).cast("binary").alias("content")), folder)
    return lines


def export_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sensor history as export files, to replace lost ones or to feed tools that read only those."""
    return write_day_files(read_table(spark, data_dir, "sensor_history"), scratch_dir(spark, "day_files"))


EXPORT_DAY_FILES_SQL = """
WITH h AS (SELECT *, CASE WHEN regexp_matches(Value, '[,"\r\n]') THEN '"' || replace(Value, '"', '""') || '"' ELSE coalesce(Value, '') END AS field FROM sensor_history),
channels AS (SELECT DISTINCT source_file, Item, string_split(Item, '<|>') AS parts FROM h),
times AS (SELECT DISTINCT source_file, Time FROM h),
header AS (
  SELECT source_file, k AS line_no, ',' || string_agg(
    CASE WHEN k < 3 THEN coalesce(parts[k], '') ELSE coalesce(array_to_string(parts[3:], '<|>'), '') END, ',' ORDER BY Item) || ',' AS line
  FROM channels, range(1, 4) AS lines(k) GROUP BY source_file, k),
body AS (
  SELECT t.source_file, t.Time, coalesce(strftime(t.Time, '%Y/%m/%d %H:%M:%S'), '') || ',' || string_agg(coalesce(field, ''), ',' ORDER BY c.Item) || ',' AS line
  FROM times t JOIN channels c ON c.source_file = t.source_file
  LEFT JOIN h ON h.source_file = t.source_file AND h.Item = c.Item AND h.Time IS NOT DISTINCT FROM t.Time GROUP BY t.source_file, t.Time)
SELECT source_file, CAST(line_no AS INTEGER) AS line_no, line FROM header
UNION ALL SELECT source_file, CAST(3 + row_number() OVER (PARTITION BY source_file ORDER BY Time NULLS FIRST) AS INTEGER), line FROM body
"""
