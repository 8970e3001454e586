"""Groups of texts that share most of their wording, by MinHash with tensored banding.

A text's set holds its distinct runs of ``width`` words. Two texts are linked when the Jaccard similarity of their
sets reaches a percentage; groups are the connected components.

Plain banding needs a separate batch of minhashes for every table. Here two small collections of ``side`` keys, each
key made of ``ROWS`` minhashes, are combined pairwise into ``side ** 2`` table keys, so that the number of minhashes
grows with the square root of the number of tables. A pair at the limit itself misses every table with a chance of at
most ``MISS``; more similar pairs, and pairs that also meet through a third text, are missed far more rarely.

The steps:

1. Each text is reduced to the size and a digest of its set, and its keys; texts with equal sets form one class.
2. Table entries are sorted by key over all tasks. Texts that share a key are chained, wherever a key's run is cut.
3. Chained classes are candidates. The full sets of each group of candidates come together and are compared exactly;
   a large group is dealt in blocks to several tasks, every pair of blocks meeting in one of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.llm.components import as_stars, connected_components
from loglake.llm.tables import blobs, lists, saved, signed
from loglake.llm.words import hash_words, mix, pieces, seeds, shingle_sets

ROWS = 3
MISS = 1e-3
#: Texts that one task compares with each other at a time.
BLOCK = 128


def side_length(percent: int) -> int:
    """Keys in each collection: a pair at the limit shares none of one or the other with a chance of at most MISS."""
    return math.ceil(math.log(MISS / 2) / math.log(1 - (percent / 100) ** ROWS))


def half_keys(sets: list[np.ndarray], side: int) -> np.ndarray:
    """For each set, none empty, both collections of keys side by side."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    members = np.concatenate(sets)
    keys = np.zeros((len(sets), 2 * side), np.uint64)
    for k, (turn, weight) in enumerate(zip(seeds(2 * side * ROWS, 3), seeds(2 * side * ROWS, 4), strict=True)):
        keys[:, k // ROWS] += np.minimum.reduceat(members * turn, starts) * weight
    return mix(keys)


def _describe(width: int, side: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in pieces(batch.column(1)):
                sets = list(shingle_sets(*hash_words(data, bounds), width))
                sizes = np.array([len(s) for s in sets])
                full = [s for s in sets if len(s)]
                digests = np.zeros((len(sets), 2), np.uint64)
                keys = np.zeros((len(sets), 2 * side), np.uint64)
                if full:
                    digests[sizes > 0] = [(mix(s + np.uint64(1)).sum(), mix(s ^ np.uint64(5)).sum()) for s in full]
                    keys[sizes > 0] = half_keys(full, side)
                columns = [pa.array(sizes), *(pa.array(signed(digests[:, i])) for i in (0, 1)), lists(signed(keys))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), *columns], ["id", "size", "digest", "digest2", "keys"]
                )

    return describe


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the entries of each key in sorted batches; the ends of what a task holds also leave with their keys."""
    last_key, last_id = None, None
    ends: list[tuple[int, int]] = []
    for batch in batches:
        if not len(batch):
            continue
        key, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if last_key is None:
            ends.append((key[0], ids[0]))
        else:
            key, ids = np.append(last_key, key), np.append(last_id, ids)
        last_key, last_id = key[-1], ids[-1]
        same = key[1:] == key[:-1]
        a, b = as_stars(ids[1:][same], ids[:-1][same])
        yield pa.RecordBatch.from_arrays([pa.nulls(len(a), pa.int64()), pa.array(a), pa.array(b)], ["key", "a", "b"])
    if ends:
        ends.append((last_key, last_id))
        key, ids = (pa.array([e[i] for e in ends], pa.int64()) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([key, ids, ids], ["key", "a", "b"])


def _sets(width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in pieces(batch.column(0)):
                members = blobs(s.tobytes() for s in shingle_sets(*hash_words(data, bounds), width))
                others = [c.slice(first, len(members)) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([members, *others], ["members", *batch.schema.names[1:]])

    return sets


def similar_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions whose sets have 100 * intersection >= percent * union, by exact counts."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) <= 4:
        pairs = [(i, j) for i in range(len(sets)) for j in range(i)]
        common = [len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for i, j in pairs]
        a, b = np.array(pairs, int).reshape(-1, 2).T
        common = np.array(common, int)
    else:
        members = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(members, kind="stable")
        members, owner = members[order], owner[order]
        fresh = np.concatenate(([True], members[1:] != members[:-1]))
        column = np.cumsum(fresh) - 1
        shared = np.bincount(column)[column] > 1
        column, owner = np.cumsum((fresh & shared)[shared]) - 1, owner[shared]
        counts = np.zeros((len(sets), len(sets)), np.float32)  # exact below 2**24 for each slice, summed as integers
        total = np.zeros(counts.shape, np.int64)
        cuts = np.searchsorted(column, np.arange(0, column[-1] + 4097, 4096)) if len(column) else [0]
        for x, y in zip(cuts[:-1], cuts[1:], strict=True):
            has = np.zeros((len(sets), 4096), np.float32)
            has[owner[x:y], column[x:y] % 4096] = 1
            np.matmul(has, has.T, out=counts)
            total += counts.astype(np.int64)
        a, b = np.tril_indices(len(sets), -1)
        common = total[a, b]
    close = 100 * common >= percent * (sizes[a] + sizes[b] - common)
    return a[close], b[close]


def _compare(percent: int):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in rows.groupby("group", sort=False):
            ids = group["id"].to_numpy()
            a, b = similar_pairs([np.frombuffer(m, np.uint64) for m in group["members"]], percent)
            found.append(as_stars(ids[a], ids[b]))
        a, b = (np.concatenate(side) for side in zip(*found, strict=True))
        return pd.DataFrame({"a": a, "b": b})

    return compare


def near_text_groups(
    documents: DataFrame, percent: int = 80, width: int = 5, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """One row for each document: its key, ``n_shingles`` (size of its set) and ``component_id``.

    component_id is the lowest key in the document's group, its own where nothing is near. Words are separated by
    ASCII white space and compared with A-Z lowered. A text of fewer than width words counts as one run; a text
    without words, or null, is near nothing. Rows with a null key are returned with a null component_id. Rows that
    repeat a key are one document with several texts: what is near any of them joins its group. Other columns are not
    looked at.
    """
    side = side_length(percent)
    source = documents.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    described = saved(
        source.mapInArrow(
            _describe(width, side), "id bigint, size bigint, digest bigint, digest2 bigint, keys array<bigint>"
        ),
        "texts",
    )
    same = ["size", "digest", "digest2"]
    classes = saved(
        described.where("size > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("lead"), F.first("keys").alias("keys")),
        "classes",
    )
    halves = classes.select("lead", F.posexplode(F.slice("keys", 1, side)).alias("i", "left"), F.slice("keys", side + 1, side).alias("keys"))
    entries = halves.select("lead", "i", "left", F.posexplode("keys").alias("j", "right")).select(
        F.xxhash64("i", "left", "j", "right").alias("key"), "lead"
    )
    chained = saved(
        entries.repartitionByRange("key", "lead").sortWithinPartitions("key", "lead").mapInArrow(_chain, "key bigint, a bigint, b bigint"),
        "chains",
    )
    cut = chained.where("key is not null").groupBy("key").agg(F.min("a").alias("b"), F.collect_set("a").alias("a"))
    candidates = connected_components(
        chained.where("key is null").select("a", "b").unionAll(cut.select(F.explode("a").alias("a"), "b"))
    )
    near = connected_components(_confirmed(source, candidates, percent, width))
    named = saved(described.select("id", *same), "sizes").join(classes.drop("keys"), same, "left")
    return named.join(near.withColumnRenamed("id", "lead"), "lead", "left").select(
        F.col("id").alias(key),
        F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "lead", "id")).alias("component_id"),
    )


def _confirmed(source: DataFrame, candidates: DataFrame, percent: int, width: int) -> DataFrame:
    """Links between candidates whose full sets are similar enough."""
    leads = candidates.select("component").distinct().select(F.col("component").alias("id"), "component")
    members = saved(candidates.unionAll(leads), "candidates")
    sizes = saved(members.groupBy("component").agg(F.count("*").alias("texts")), "candidate_groups")
    blocks = F.ceil(F.col("texts") / BLOCK).cast("int")
    placed = members.join(sizes, "component").select(
        "id", F.col("component").alias("group"), blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block")
    )
    # Small groups share a task's share of about BLOCK texts; a pair of blocks of a large group is a share of its own.
    shares = max(1, members.count() // BLOCK)
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block"))
    )
    share = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(shares))).otherwise(
        F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other"))
    )
    return (
        source.join(placed, "id")
        .select("text", "id", "group", "blocks", "block")
        .mapInArrow(_sets(width), "members binary, id bigint, group bigint, blocks int, block int")
        .select("members", "id", "group", "blocks", "block", F.explode(others).alias("other"))
        .select("members", "id", "group", share.alias("share"))
        .groupBy("share")
        .applyInPandas(_compare(percent), "a bigint, b bigint")
    )
