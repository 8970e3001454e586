"""Operators of the library applied to ordinary shared tables (lineitem, nation)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.operators.reshape import unpivot
from loglake.schema import SEP
from loglake.sources.tables import read_table

LINEITEM_MEASURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def unpivot_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """lineitem's four measures to one row per line and measure, nulls kept."""
    li = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_linenumber", *LINEITEM_MEASURES)
    return unpivot(li, ["l_orderkey", "l_linenumber"], LINEITEM_MEASURES, "measure", "value")


UNPIVOT_LINEITEM_SQL = """
SELECT l_orderkey, l_linenumber, measure, value FROM (
  UNPIVOT (SELECT l_orderkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax FROM lineitem)
  ON l_quantity, l_extendedprice, l_discount, l_tax INTO NAME measure VALUE value)
UNION ALL
SELECT l_orderkey, l_linenumber, 'l_quantity', NULL FROM lineitem WHERE l_quantity IS NULL
UNION ALL
SELECT l_orderkey, l_linenumber, 'l_extendedprice', NULL FROM lineitem WHERE l_extendedprice IS NULL
UNION ALL
SELECT l_orderkey, l_linenumber, 'l_discount', NULL FROM lineitem WHERE l_discount IS NULL
UNION ALL
SELECT l_orderkey, l_linenumber, 'l_tax', NULL FROM lineitem WHERE l_tax IS NULL
"""


def header_keys_from_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel keys with repeat numbering for a header rendered from nation.

    The id row holds each nation's region key, the name row is empty and the unit
    row is '-', one position per nation in key order.  The k-th repeat of a base
    key is its k-th nation in position order within the region, so the numbering
    is a rank per region rather than a scan over one header array.
    """
    nat = read_table(spark, data_dir, "nation")
    base = F.concat_ws(SEP, F.col("n_regionkey").cast("string"), F.lit(""), F.lit("-"))
    w = Window.partitionBy("n_regionkey").orderBy("n_nationkey", "n_name")
    k = F.row_number().over(w) - 1
    return nat.select(
        F.col("n_nationkey").cast("int").alias("n_nationkey"),
        F.when(k == 0, base).otherwise(F.concat(base, F.lit("_"), k.cast("string"))).alias("key"),
    )


HEADER_KEYS_FROM_NATION_SQL = """
SELECT CAST(n_nationkey AS INTEGER) AS n_nationkey,
       CASE WHEN k = 0 THEN base ELSE base || '_' || CAST(k AS VARCHAR) END AS key
FROM (SELECT n_nationkey, CAST(n_regionkey AS VARCHAR) || '<|><|>-' AS base,
             row_number() OVER (PARTITION BY n_regionkey ORDER BY n_nationkey, n_name) - 1 AS k FROM nation)
"""
