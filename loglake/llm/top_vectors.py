"""Exact search for the highest integer inner products, score at a time over impact-ordered postings.

The components of the vectors are postings: dimension, vector, value. Postings are grouped into segments by the
magnitude of their value, in powers of two, and a search processes the segments of highest impact first, adding to the
scores of all vectors. After each segment, what is still missing from a score is at most the product of the lengths of
the query and of the vector's unprocessed rest. Once few vectors can still reach the k-th highest proven score, these
are scored exactly; if that never happens, the last segment makes all scores exact.

The index is cut into blocks and the queries into groups; each block meets each group in one task, which returns k
rows for each query. The highest k of these are the answer.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of the index, and queries in a group.
BLOCK = 4096
QUERIES = 1024
#: Sums of products below this are exact in double precision.
EXACT = 2.0**53


def best_in_block(queries: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the positions and scores of all vectors that may be among its k highest in this block.

    Values are whole numbers. The scores are exact.
    """
    length = np.sqrt((queries * queries).sum(axis=1))[:, None]
    magnitude = np.frexp(np.abs(vectors))[1]  # 0 for zero, else the number of binary digits
    scores = np.zeros((len(queries), len(vectors)))
    rest = vectors.copy()
    k = min(k, len(vectors))
    members = None
    for level in sorted(set(magnitude[vectors != 0].tolist()), reverse=True):
        segment = np.where(magnitude == level, vectors, 0)
        scores += queries @ segment.T
        rest -= segment
        missing = length * np.sqrt((rest * rest).sum(axis=1))
        proven = np.partition(scores - missing, len(vectors) - k, axis=1)[:, len(vectors) - k, None]
        members = scores + missing * (1 + 1e-9) >= proven
        if members.sum() <= 4 * k * len(queries):
            break
    whole_queries, whole_vectors = queries.astype(np.int64), vectors.astype(np.int64)
    found = []
    for i in range(len(queries)):
        at = np.flatnonzero(members[i]) if members is not None else np.arange(len(vectors))
        found.append((at, whole_vectors[at] @ whole_queries[i]))
    return found


def _search(k: int):
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy()
        ids = rows["id"].to_numpy()
        values = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        vectors, names = values[~asks], ids[~asks]
        out = []
        if asks.any() and len(vectors):
            # More than k, as a query's own rows may be among them.
            own = pd.Series(names).value_counts().iloc[0]
            for row, (at, scores) in zip(np.flatnonzero(asks), best_in_block(values[asks], vectors, k + own), strict=True):
                other = names[at] != ids[row]
                at, scores = at[other], scores[other]
                first = np.lexsort((names[at], -scores))[:k]
                out.append(np.stack([np.full(len(first), ids[row]), np.full(len(first), row), names[at[first]], scores[first]], 1))
        found = np.concatenate(out) if out else np.zeros((0, 4), np.int64)
        return pd.DataFrame(found, columns=["query_id", "query", "vec_id", "score"]).assign(
            query=lambda t: rows["digest"].to_numpy()[t["query"]]
        )

    return search


def _numbers(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))


def highest_products(
    vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64, column: str = "embedding", key: str = "vec_id"
) -> DataFrame:
    """For each row that ``queries`` selects, the k rows of highest inner product: query_id, rank from 1, vec_id, score.

    Components are first turned into floor(scale * x). Equal scores go to the lower key. A query is not its own result.
    Vectors that are null or empty, or have a null key, null or non-finite components, take no part; a vector only meets
    queries with as many components. Rows that repeat a key are results of their own, and queries of their own if their
    vectors differ; none is a result of its own key. With fewer than k candidates all are returned. Values and scores must stay below 2**53. Other columns are not looked at.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(EXACT / scale)))
    whole = vectors.select(
        F.col(key).cast("bigint").alias("id"), F.col(column).cast("array<double>").alias("vector"), queries.alias("asks")
    ).where(F.col("id").isNotNull() & (F.size("vector") > 0) & sound)
    whole = whole.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    count = whole.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = (max(1, math.ceil(n / size)) for n, size in zip(count, (BLOCK, QUERIES), strict=True))
    whole = whole.withColumns({"width": F.size("vector"), "digest": F.xxhash64("vector")})
    place = F.xxhash64("id")
    indexed = whole.select(
        "id", "vector", F.lit(False).alias("asks"), "width", "digest", F.pmod(place, F.lit(blocks)).alias("block"),
        _numbers(groups).alias("group"),
    )
    asked = whole.where("asks").dropDuplicates(["id", "digest"]).select(
        "id", "vector", F.lit(True).alias("asks"), "width", "digest",
        _numbers(blocks).alias("block"), F.pmod(place, F.lit(groups)).alias("group"),
    )
    found = indexed.unionAll(asked).groupBy("width", "block", "group").applyInPandas(
        _search(k), "query_id bigint, query bigint, vec_id bigint, score bigint"
    )
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int"), "vec_id", "score"
    )
