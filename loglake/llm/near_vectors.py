"""Groups of vectors that nearly coincide, by an index of pivot permutations.

Reference points (pivots) are spread over the data. A vector is described by its ``NEAREST`` pivots, nearest first,
and stands in the inverted list of each of them. Vectors that meet in a list and share at least two pivots are
candidates; their cosine is then computed exactly. A long list is dealt in blocks to several tasks, every pair of
blocks meeting in one of them. Each pair counts once, in the list of the lowest pivot that it shares.

Pivots are compared by direction from the centre of the data, as vectors often fill only a narrow cone. How many there
are depends on the data too: fewer pivots make longer lists, which miss fewer pairs. If even few pivots would miss some,
all vectors stand in one list and are compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.llm.components import as_stars, connected_components
from loglake.llm.tables import blobs, saved

#: Pivots that describe a vector.
NEAREST = 8
#: The part of the pairs just near enough that has to share two of them, and how many pairs are tried for it.
SHARING = 0.998
TRIED = 4096
#: Pivots are as many as twice the square root of the number of vectors, within these limits.
PIVOTS = (64, 16384)
#: Pivots keep at least the first angle's cosine from each other, so that a dense spot doesn't take them all; where these
#: are too few, the next angle holds.
APART = (0.7, 0.9, 0.99, 0.9999)
BLOCK = 512


def matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of the vectors that have width finite components, in double precision."""
    sizes = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    at = np.flatnonzero(sizes == width)
    flat = column.take(pa.array(at)).flatten().cast(pa.float64())
    values = pc.fill_null(flat, np.nan).to_numpy(zero_copy_only=False).reshape(-1, width)
    sound = np.isfinite(values).all(axis=1)
    return at[sound], values[sound]


def unit(values: np.ndarray) -> np.ndarray:
    """Rows at length 1, scaled first so that no square leaves the range of a double. Zero rows stay zero."""
    largest = np.abs(values).max(axis=1, keepdims=True, initial=0)
    values = values / np.where(largest > 0, largest, 1)
    length = np.sqrt((values * values).sum(axis=1, keepdims=True))
    return values / np.where(length > 0, length, 1)


def commonest_width(vectors: DataFrame, column: str) -> int:
    """The number of components that most vectors have; 0 without vectors."""
    widths = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("width")).count()
    top = widths.orderBy(F.desc("count"), "width").first()
    return top["width"] if top else 0


def nearest_pivots(values: np.ndarray, centre: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of the pivots in whose lists unit vectors stand, nearest first."""
    return np.argsort(-(unit(values - centre) @ pivots.T), axis=1, kind="stable")[:, :NEAREST].astype(np.int32)


def just_linked(points: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of unit vectors: points, and each of them turned towards another point until their cosine is least."""
    a, b = points[:TRIED], np.roll(points, 1, axis=0)[:TRIED]
    cosine = (a * b).sum(axis=1, keepdims=True)
    turned = least * a + math.sqrt(max(0.0, 1 - least * least)) * unit(b - cosine * a)
    return a, np.where(cosine >= least, b, turned)


def choose_pivots(vectors: DataFrame, width: int, count: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The centre of the vectors and up to count pivots, directions from there to some of them that keep apart.

    They are chosen from a bounded sample, in the order of a hash of the keys. A single pivot says that all vectors have
    to be compared, as no choice brings together enough of the pairs whose cosine is least.
    """
    sample = vectors.orderBy(F.xxhash64("id")).select("vector").limit(4 * count).toArrow().to_batches()
    points = unit(np.concatenate([np.zeros((1, width)), *(matrix(batch.column(0), width)[1] for batch in sample)]))
    points = points[(points != 0).any(axis=1)]
    centre = points.mean(axis=0) if len(points) else np.zeros(width)
    left = unit(points - centre)
    chosen = np.zeros((count, width))
    size = 0
    for apart in APART:
        passed = []
        for point in left:
            if size < count and not (chosen[:size] @ point > apart).any():
                chosen[size] = point
                size += 1
            else:
                passed.append(point)
        if size == count or not passed:
            break
        left = passed
    a, b = just_linked(points, least)
    while size > NEAREST:
        near, other = (nearest_pivots(v, centre, chosen[:size]) for v in (a, b))
        shared = sum((near == np.roll(other, k, axis=1)).sum(axis=1) for k in range(NEAREST))
        if (shared >= 2).mean() >= SHARING:
            return centre, chosen[:size]
        size //= 2
    return centre, np.zeros((1, width))


def _index(centre: np.ndarray, pivots: np.ndarray):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, values = matrix(batch.column(1), pivots.shape[1])
            values = unit(values)
            full = (values != 0).any(axis=1)
            at, values = at[full], values[full]
            near = nearest_pivots(values, centre, pivots)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(near) + 1, dtype=np.int32) * near.shape[1]), pa.array(near.reshape(-1))
            )
            ids = batch.column(0).take(pa.array(at))
            yield pa.RecordBatch.from_arrays([ids, blobs(v.tobytes() for v in values), lists], ["id", "vector", "pivots"])

    return index


def linked_in_list(pivot: int, near: np.ndarray, vectors: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions in one pivot's list, lower first, that share another pivot and reach the cosine.

    Pairs that share a pivot below this one are left to its list. If there is only one pivot, all pairs are compared.
    """
    if near.shape[1] == 1:
        return np.nonzero(np.triu(vectors @ vectors.T >= least, 1))
    found = np.zeros((len(near), len(near)), bool)
    owner = np.repeat(np.arange(len(near)), near.shape[1])
    other = near.reshape(-1)
    order = np.argsort(other, kind="stable")
    other, owner = other[order], owner[order]
    cuts = np.flatnonzero(np.concatenate(([True], other[1:] != other[:-1], [True])))
    for x, y in zip(cuts[:-1], cuts[1:], strict=True):
        if other[x] > pivot and y - x > 1:  # a pair whose lowest shared pivot is this one shares a higher one too
            both = owner[x:y]
            found[np.ix_(both, both)] |= vectors[both] @ vectors[both].T >= least
    a, b = np.nonzero(np.triu(found, 1))
    lower = np.zeros(len(a), bool)
    for k in range(near.shape[1]):
        mine = near[a, k]
        lower |= (mine < pivot) & (near[b] == mine[:, None]).any(axis=1)
    return a[~lower], b[~lower]


def _link(least: float):
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        ids, copies, block = (rows[c].to_numpy() for c in ("id", "copies", "block"))
        near = np.stack(rows["pivots"].to_numpy())
        vectors = np.frombuffer(b"".join(rows["vector"]), np.float64).reshape(len(rows), -1)
        a, b = linked_in_list(rows["pivot"].iloc[0], near, vectors, least)
        # Two blocks of a list meet once; pairs within a block count where it meets itself.
        counted = (block[a] != block[b]) | (rows["low"].iloc[0] == rows["high"].iloc[0])
        a, b = a[counted], b[counted]
        links = np.zeros(len(rows), np.int64)
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        low = ids.copy()
        member, lowest = as_stars(ids[a], ids[b])
        order = np.argsort(ids)
        low[order[np.searchsorted(ids[order], member)]] = lowest
        return pd.DataFrame({"id": ids, "links": links, "low": low})[links > 0]

    return link


def near_vector_groups(
    vectors: DataFrame, cosine: float = 0.95, column: str = "embedding", key: str = "vec_id"
) -> DataFrame:
    """One row for each vector: its key, ``n_links`` and ``component_id``.

    n_links counts the other vectors whose cosine with it is at least ``cosine``, in double precision; component_id is
    the lowest key that such links lead to, its own without any. Vectors that are null or zero, or have null or
    non-finite components, link with nothing, nor do those with another number of components than most. Equal vectors
    are compared once and counted as often as they occur; rows that repeat a key count as vectors of their own.
    A null key is returned with a null component_id. Other columns are not looked at.
    """
    source = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(column).cast("array<double>").alias("vector"))
    width = commonest_width(source, "vector")
    digest = [F.xxhash64("vector").alias("digest"), F.xxhash64(F.lit(1), "vector").alias("digest2")]
    keyed = source.where((F.size("vector") == width) & F.col("id").isNotNull())
    classes = saved(
        keyed.groupBy(*digest).agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
        "vectors",
    )
    count = min(PIVOTS[1], max(PIVOTS[0], 2 * math.isqrt(classes.count())))
    index = _index(*choose_pivots(classes, width, count, cosine))
    indexed = classes.select("id", "vector").mapInArrow(index, "id bigint, vector binary, pivots array<int>")
    described = saved(indexed.join(classes.select("id", "copies"), "id"), "pivot_lists")
    sizes = described.select(F.explode("pivots").alias("pivot")).groupBy("pivot").count()
    # At most one row for each pivot.
    blocks = F.broadcast(sizes.select("pivot", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    listed = described.select("*", F.explode("pivots").alias("pivot")).join(blocks, "pivot")
    dealt = listed.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )
    found = saved(
        dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .groupBy("pivot", "low", "high")
        .applyInPandas(_link(cosine), "id bigint, links bigint, low bigint"),
        "vector_links",
    )
    groups = connected_components(found.select("id", "low"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    leads = saved(
        described.select("id", "copies").join(links, "id", "left").join(groups, "id", "left").select(
            F.col("id").alias("lead"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        ),
        "vector_groups",
    )
    named = saved(classes.select("digest", "digest2", F.col("id").alias("lead")).join(leads, "lead"), "vector_classes")
    return source.select("id", *digest).join(named, ["digest", "digest2"], "left").select(
        F.col("id").alias(key),
        F.when(F.col("id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("bigint").alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )
