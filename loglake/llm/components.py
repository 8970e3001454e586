"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.llm.tables import saved


def lowest_reachable(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each node below size the lowest node that the links a[i]-b[i] lead to."""
    low = np.arange(size)
    while True:
        new = low.copy()
        least = np.minimum(low[a], low[b])
        np.minimum.at(new, low[a], least)
        np.minimum.at(new, low[b], least)
        while True:
            further = new[new]
            if np.array_equal(further, new):
                break
            new = further
        if np.array_equal(new, low):
            return low
        low = new


def as_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components with one link for each node but the lowest, which it leads to."""
    nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    low = lowest_reachable(len(nodes), at[: len(a)], at[len(a) :])
    rest = low != np.arange(len(nodes))
    return nodes[rest], nodes[low[rest]]


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if held := list(batches):
        links = pa.Table.from_batches(held)
        a, b = as_stars(links["id"].to_numpy(), links["low"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["id", "low"])


def connected_components(links: DataFrame) -> DataFrame:
    """For each node with a link to another: ``id`` and ``component``, the lowest id that links lead to.

    links has two bigint columns, a node on either side; null links nothing.  Every task first reduces the links it
    holds to stars.  Then stars are joined in rounds: each node is linked to the lowest neighbour of its own lower
    neighbours, until nothing changes; the number of rounds grows with the logarithm of the longest path.  A node
    with very many neighbours only meets joins against one row for each node, which Spark can split.
    """
    a, b = (F.col(c) for c in links.columns)
    pairs = links.where(a != b).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("low"))
    links = saved(pairs.mapInArrow(_stars, "id bigint, low bigint").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("id", "low") % 2**31)).first()
        if state == before or not state[0]:
            return links.withColumnRenamed("low", "component")
        before = state
        sides = links.unionAll(links.select("low", "id"))
        lowest = saved(sides.groupBy("id").agg(F.min("low").alias("low")), "lowest").select(
            F.col("id").alias("low"), F.least("id", "low").alias("lower")
        )
        closer = links.join(lowest, "low").groupBy("id").agg(
            F.min("lower").alias("low"), F.collect_set("lower").alias("others")
        )
        links = saved(
            closer.select(F.explode(F.array_union(F.array("id"), "others")).alias("id"), "low").where("id != low").distinct(),
            "links",
        )
