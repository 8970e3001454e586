"""Draw documents that resemble a target collection, by importance resampling over hashed features.

Features are runs of words, each dealt to one of a fixed number of buckets. A bucket's gain is the log of how much more
often the target uses it than the documents do; a document's weight is the sum of its features' gains. With Gumbel noise
added, taking the highest scores draws documents without replacement in proportion to their weights.

The lowest score that is drawn is found without sorting all documents: some random keys among those still in question cut
them into ranges, exact counts tell which range holds the last place, and the search goes on in there. Only the documents
drawn are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglake.llm.tables import saved

#: Keys that cut what is in question in each round.
PIVOTS = 16
#: What is no part of a word becomes a space; A-Z are lowered.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def features(text: bytes, longest: int, buckets: int) -> tuple[np.ndarray, int]:
    """The bucket of each run of 1 to longest words in a text, and how many words it has."""
    words = text.translate(LOWER).split()
    runs = words
    for n in range(2, longest + 1):
        runs = runs + [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]
    return np.fromiter(map(zlib.crc32, runs), np.int64, len(runs)) % buckets, len(words)


def texts_of(column: pa.Array) -> Iterator[bytes]:
    """The texts of a column in UTF-8, one at a time; null is empty."""
    for text in pc.fill_null(column, "").cast(pa.large_binary()):
        yield text.as_py()


def _count(longest: int, buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in texts_of(batch.column(0)):
                np.add.at(uses, features(text, longest, buckets)[0], 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(uses)], ["bucket", "uses"])

    return count


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts (a table of one column) fall into each bucket."""
    counts = texts.mapInArrow(_count(longest, buckets), "bucket bigint, uses bigint").groupBy("bucket").agg(F.sum("uses").alias("uses"))
    uses = np.zeros(buckets, np.int64)
    for row in counts.collect():  # a row for each bucket
        uses[row["bucket"]] = row["uses"]
    return uses


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket a thousand times the log of its share in the target over that in the source, rounded down."""
    own, wanted = int(source.sum()) + len(source), int(target.sum()) + len(target)
    ratios = ((t + 1) * own / ((s + 1) * wanted) for s, t in zip(source.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _weigh(gain: np.ndarray, longest: int):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((3, len(batch)), np.int64)
            for i, text in enumerate(texts_of(batch.column(1))):
                found, words = features(text, longest, len(gain))
                rows[:, i] = len(found), words, gain[found].sum()
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows)], ["id", "n_features", "words", "weight"])

    return weigh


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from the seed and a key."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(chance)))


def drawing_key(score: Column, own: Column) -> Column:
    """What the draw is sorted by: descending scores, then ascending ids, null first."""
    return F.struct((-score).alias("less"), own.alias("id"))


def own_key() -> Column:
    return drawing_key(F.col("score"), F.col("id"))


def pivot_key(pivot: tuple) -> Column:
    return drawing_key(F.lit(pivot[0]).cast("bigint"), F.lit(pivot[1]).cast("bigint"))


def last_drawn(rows: DataFrame, place: int) -> tuple:
    """The key (score and id) of the row in a place of the draw's order, counted from 1; there are as many rows."""
    low = high = None  # the key sought lies between these
    turn = 0
    while True:
        among = rows
        if low is not None:
            among = among.where(own_key() > pivot_key(low))
        if high is not None:
            among = among.where(own_key() < pivot_key(high))
        turn += 1
        chosen = among.select("score", "id").orderBy(F.xxhash64(F.lit(turn), "id", "score")).limit(PIVOTS).collect()
        pivots = sorted({tuple(row) for row in chosen}, key=lambda key: (-key[0], key[1] is not None, key[1]))
        passed = sum(((own_key() >= pivot_key(pivot)).cast("int") for pivot in pivots), F.lit(0))
        level = reduce(or_, (own_key() == pivot_key(pivot) for pivot in pivots))
        counts = among.groupBy(passed.alias("passed"), (~level).alias("beyond")).count().collect()
        for row in sorted(counts):
            if row["count"] >= place:
                break
            place -= row["count"]
        if not row["beyond"]:
            return pivots[row["passed"] - 1]
        low = pivots[row["passed"] - 1] if row["passed"] else low
        high = pivots[row["passed"]] if row["passed"] < len(pivots) else high


def ranked(rows: DataFrame) -> DataFrame:
    """rows with ``rank``, their place in the draw's order, from 1. Each task sorts a range of them."""
    placed = saved(rows.orderBy(own_key()).withColumn("at", F.monotonically_increasing_id()), "drawn")
    placed = placed.withColumns({"part": F.shiftright("at", 33), "at": F.col("at").bitwiseAND(F.lit((1 << 33) - 1))})
    sizes = placed.groupBy("part").agg(F.count("*").alias("size"))
    earlier = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each task that sorted.
    starts = F.broadcast(sizes.select("part", earlier.alias("start")))
    return placed.join(starts, "part").withColumn("rank", F.col("start") + F.col("at") + 1).select(*rows.columns, "rank")


def resampled(
    documents: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000, least: int = 20,
    seed: int = 1, text: str = "text", key: str = "doc_id", target_text: str = "text",
) -> DataFrame:
    """One row for each document: its key, ``n_features``, ``weight``, ``score`` and ``rank``, null unless it is drawn.

    Of the documents with at least ``least`` words, percent in a hundred are drawn, rounded down: those with the highest
    scores, ties going to the lower key, null first. Features are runs of 1 to longest words. A null text is empty. Rows
    that repeat a key get a row each. Without a target text all features gain alike. Other columns are not looked at.
    """
    source = documents.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    wanted = bucket_counts(target.select(F.col(target_text).cast("string").alias("text")), longest, buckets)
    gain = gains(bucket_counts(source.select("text"), longest, buckets), wanted)
    scores = source.mapInArrow(_weigh(gain, longest), "id bigint, n_features bigint, words bigint, weight bigint")
    scores = saved(scores.withColumn("score", F.col("weight") + F.coalesce(noise(F.col("id"), seed), F.lit(0))), "scores")
    long_enough = scores.where(F.col("words") >= least)
    place = long_enough.count() * percent // 100
    drawn = F.lit(False)
    if place:
        drawn = (F.col("words") >= least) & (own_key() <= pivot_key(last_drawn(long_enough, place)))
    rank = F.when(F.col("rank") <= place, F.col("rank"))  # rows that repeat the last key may be too many
    chosen = ranked(scores.where(drawn)).withColumn("rank", rank)
    rest = scores.where(~drawn).withColumn("rank", F.lit(None).cast("bigint"))
    return chosen.unionByName(rest).select(F.col("id").alias(key), "n_features", "weight", "score", "rank")
