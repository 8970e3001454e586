"""Find each language's strongest phrases: words that stand together far more often than apart.

A phrase of several words can be cut after any of them. A cut's score compares how often the whole occurs with how often
both parts do; a phrase has the score of its lowest cut, and is dropped if nearly all its occurrences lie in one longer
phrase.

Phrases are grown word by word, best first. What occurs n times and starts with a word that occurs l times can't grow into
a phrase that scores over n / (l + n), however it goes on; the same holds towards the front. So only phrases whose bound
reaches a language's current goal are grown, by another pass over its texts. If fewer phrases than wanted reach the goal in
the end, it is lowered and the language's search goes on. Whatever reaches the goal is known exactly, ties included.

What may grow is told to the tasks by a bit map of a fixed size. Phrases that share a bit with one of these are counted in
vain; no other harm is done.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglake.llm.tables import saved
from loglake.llm.words import BYTES, find_words, hash_ranges, mix, pieces, running_hash, seeds

UNKNOWN = "und"
#: Scores are parts of this; a phrase whose parts never occur apart has half of it.
SCALE = 2_000_000
#: Bytes between words, and those of them that no phrase goes across.
ENDS = np.isin(BYTES, [10, 11, 12, 13, *b".,;:!?"])
GAPS = ENDS | np.isin(BYTES, [9, 32])
#: Bits in a bit map, as a power of two; and in one of its rows, as Spark's bitmap functions have them.
MAP_BITS = 26
ROW_BITS = 15
#: Phrases that a task counts before it passes them on.
MANY = 1 << 20
WORD = 8
WEIGHTS = seeds(8, 12)


def phrase_places(words: np.ndarray) -> np.ndarray:
    """The bit of each phrase (a row of words) in a bit map."""
    return (mix((words * WEIGHTS[: words.shape[1]]).sum(axis=1, dtype=np.uint64)) >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def in_map(bits: np.ndarray, words: np.ndarray) -> np.ndarray:
    places = phrase_places(words)
    return bits[places >> 3] >> (places & 7).astype(np.uint8) & 1 == 1


def words_of(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of texts (column 0) in languages (column 1, as numbers): the bytes; where words start and stop; for each
    word its number in its language, its text's place in the batch, and which run of words without an end it is in."""
    languages = batch.column(1).to_numpy().view(np.uint64)
    for first, data, bounds in pieces(batch.column(0)):
        starts, stops = find_words(data, bounds, GAPS)
        text = np.searchsorted(bounds, starts, "right") - 1
        numbers = mix(hash_ranges(running_hash(data), starts, stops) + languages[first + text])
        yield data, starts, stops, numbers, first + text, np.cumsum(ENDS[data])[starts] + text


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data, starts, stops, numbers, text, _ in words_of(batch):
            distinct, first, uses = np.unique(numbers, return_index=True, return_counts=True)
            spelled = pa.array([data[a:b].tobytes().lower() for a, b in zip(starts[first].tolist(), stops[first].tolist(), strict=True)])
            spelled = spelled.cast(pa.string())
            columns = [keys_of(distinct[:, None]), spelled, batch.column(2).take(pa.array(text[first])), pa.array(uses)]
            yield pa.RecordBatch.from_arrays(columns, ["phrase", "word", "lang", "uses"])


def keys_of(words: np.ndarray) -> pa.Array:
    """Phrases (rows of words) as strings of bytes, eight for each word."""
    width = WORD * words.shape[1]
    ends = np.arange(len(words) + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(words))])


def words_in(keys: pa.Array, length: int) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64).reshape(-1, length)


def _count_phrases(length: int, front: np.ndarray, back: np.ndarray, both: bool):
    """Count the phrases of a length that start with one marked in front, or (and, if both) end with one marked in back."""
    meet = np.logical_and if both else np.logical_or

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for *_, numbers, _, run in words_of(batch):
                at = np.flatnonzero(run[: len(run) - length + 1] == run[length - 1 :])
                phrases = np.stack([numbers[at + k] for k in range(length)], axis=1)
                found.append(phrases[meet(in_map(front, phrases[:, :-1]), in_map(back, phrases[:, 1:]))])
                size += len(found[-1])
                if size > MANY:
                    yield counted(found)
                    found, size = [], 0
        if size:
            yield counted(found)

    return count


def counted(found: list[np.ndarray]) -> pa.RecordBatch:
    phrases = np.concatenate(found)
    _, first, uses = np.unique(mix((phrases * WEIGHTS[: phrases.shape[1]]).sum(axis=1, dtype=np.uint64)), return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays([keys_of(phrases[first]), pa.array(uses)], ["phrase", "uses"])


def _mark(length: int):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = phrase_places(words_in(batch.column(0), length))
            yield pa.RecordBatch.from_arrays([pa.array(places >> ROW_BITS), pa.array(places & (1 << ROW_BITS) - 1)], ["row", "bit"])

    return mark


def bit_map(phrases: DataFrame, length: int) -> np.ndarray:
    """A bit map of phrases of a length: 2 ** MAP_BITS bits at any number of them."""
    marked = phrases.select("phrase").mapInArrow(_mark(length), "row bigint, bit bigint")
    bits = np.zeros(1 << MAP_BITS - 3, np.uint8)
    for row in marked.groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        start = row["row"] << ROW_BITS - 3
        bits[start : start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return bits


def word_at(place: Column | int) -> Column:
    """A phrase's word at a place, the first being 0."""
    return F.substr("phrase", (F.lit(place) if isinstance(place, int) else place) * WORD + 1, F.lit(WORD))


def scaled(uses: str, of: str) -> Column:
    """SCALE times uses in what is counted in of, rounded down. Products may pass 64 bits."""
    return F.expr(f"cast({uses} as decimal(20, 0)) * {SCALE} div cast({of} as decimal(20, 0))")


def scored(phrases: DataFrame, known: DataFrame, length: int) -> DataFrame:
    """phrases (of a length) with the ``cut`` that scores lowest: its score, k words before it, and uses of both parts.

    A phrase of which a part isn't known is left out.
    """
    cuts = phrases.withColumn("k", F.explode(F.array(*map(F.lit, range(1, length)))))
    cuts = cuts.withColumns({"front": F.substr("phrase", F.lit(1), F.col("k") * WORD), "back": F.substr("phrase", F.col("k") * WORD + 1)})
    parts = cuts.join(known.select(F.col("phrase").alias("front"), F.col("uses").alias("l")), "front")
    parts = parts.join(known.select(F.col("phrase").alias("back"), F.col("uses").alias("r")), "back")
    lowest = F.min(F.struct(scaled("uses", "l + r").alias("score"), "k", "l", "r")).alias("cut")
    return parts.groupBy("phrase", "uses").agg(lowest, F.count("*").alias("cuts")).where(F.col("cuts") == length - 1).drop("cuts")


def with_goals(phrases: DataFrame, words: DataFrame, goals: DataFrame) -> DataFrame:
    """phrases with their language and its goal."""
    return phrases.withColumn("word", word_at(0)).join(words, "word").join(goals, "lang").drop("word")


def growing(phrases: DataFrame, words: DataFrame, goals: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit maps of the phrases (of a length) that may start, and that may end, a longer one that reaches its goal."""
    last = words.select(F.col("word").alias("last"), F.col("word_uses").alias("last_uses"))
    bounded = with_goals(phrases, words, goals).withColumn("last", word_at(length - 1)).join(last, "last")
    ends = (scaled("uses", f"{word} + uses") >= F.col("goal") for word in ("word_uses", "last_uses"))
    front, back = (bit_map(bounded.where(reaches), length) for reaches in ends)
    return front, back


def set_goals(pairs: DataFrame, words: DataFrame, place: int) -> DataFrame:
    """The score of each language's pair of words in a place; 0 if there are fewer."""
    own = pairs.withColumn("word", word_at(0)).join(words, "word").select("lang", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"))
    first = own.withColumn("place", F.row_number().over(order)).where(F.col("place") <= place)
    goals = first.groupBy("lang").agg(F.when(F.count("*") < place, 0).otherwise(F.min("score")).alias("goal"))
    return saved(goals, "goals")


def strongest_phrases(
    documents: DataFrame, top: int = 2000, least: int = 30, longest: int = 4, swallowed: int = 80, text: str = "text", language: str = "lang"
) -> DataFrame:
    """Each language's first ``top`` phrases: lang, ``rank`` from 1, ``phrase``, its uses ``a``, ``l`` and ``r`` of the words
    before and after the cut that scores lowest, ``n`` uses of all words, and ``score``.

    Words stand between spaces or tabs; no phrase goes across a line's end or a mark of punctuation. A-Z are lowered.
    Phrases have 2 to longest words and occur at least ``least`` times. Those are dropped of whose uses at least
    ``swallowed`` percent lie in one longer phrase. They are ranked by score, then uses, then text. A null text is empty,
    a null language "und". Repeated rows count as often as they occur. Other columns are not looked at.
    """
    lang = F.coalesce(F.col(language).cast("string"), F.lit(UNKNOWN))
    texts = documents.select(F.col(text).cast("string").alias("text"), F.xxhash64(lang).alias("number"), lang.alias("lang"))
    counted_words = texts.mapInArrow(_count_words, "phrase binary, word string, lang string, uses bigint")
    vocabulary = saved(counted_words.groupBy("phrase", "word", "lang").agg(F.sum("uses").alias("uses")), "words")
    frequent = vocabulary.where(F.col("uses") >= least)
    words = frequent.select(F.col("phrase").alias("word"), "lang", F.col("uses").alias("word_uses"))

    def count(length: int, front: np.ndarray, back: np.ndarray, both: bool = False) -> DataFrame:
        found = texts.select("text", "number").mapInArrow(_count_phrases(length, front, back, both), "phrase binary, uses bigint")
        return saved(found.groupBy("phrase").agg(F.sum("uses").alias("uses")).where(F.col("uses") >= least), f"phrases_of_{length}")

    marked = bit_map(frequent, 1)
    pairs = count(2, marked, marked, both=True)
    scored_pairs = saved(scored(pairs, frequent.select("phrase", "uses"), 2), "scored_pairs")
    place = 2 * top
    while True:
        goals = set_goals(scored_pairs, words, place)
        levels = {2: pairs}
        for length in range(3, longest + 1):
            levels[length] = count(length, *growing(levels[length - 1], words, goals, length - 1))
        known = frequent.select("phrase", "uses")
        candidates = scored_pairs
        longer = None
        for length, phrases in levels.items():
            if length > 2:
                candidates = candidates.unionAll(scored(phrases, known, length))
                ends = F.array(F.substr("phrase", F.lit(1), F.lit((length - 1) * WORD)), F.substr("phrase", F.lit(WORD + 1)))
                inner = phrases.select(F.explode(ends).alias("phrase"), F.col("uses").alias("within"))
                longer = inner if longer is None else longer.unionAll(inner)
            known = known.unionAll(phrases)
        reached = with_goals(candidates, words, goals).where(F.col("cut.score") >= F.col("goal"))
        if longer is not None:
            most = longer.groupBy("phrase").agg(F.max("within").alias("within"))
            kept = F.expr(f"cast(within as decimal(20, 0)) * 100 < cast(uses as decimal(20, 0)) * {swallowed}")
            reached = reached.join(most, "phrase", "left").where(F.col("within").isNull() | kept)
        reached = saved(reached.select("lang", "goal", "phrase", "uses", "cut.*"), "reached")
        found = reached.groupBy("lang").agg(F.count("*").alias("found"))
        if goals.where("goal > 0").join(found, "lang", "left").where(F.coalesce("found", F.lit(0)) < top).isEmpty():
            break
        place *= 8
    return _spelled(reached, words, vocabulary, top)


def _spelled(reached: DataFrame, words: DataFrame, vocabulary: DataFrame, top: int) -> DataFrame:
    """The first phrases of each language, with their texts."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("uses"))
    first = saved(reached.withColumn("place", F.rank().over(order)).where(F.col("place") <= top), "first_phrases")
    places = F.sequence(F.lit(0), F.expr(f"cast(length(phrase) / {WORD} as int) - 1"))
    spelling = vocabulary.select(F.col("phrase").alias("key"), "word")
    texts = first.select("phrase", F.explode(places).alias("at")).withColumn("key", word_at(F.col("at"))).join(spelling, "key")
    texts = texts.groupBy("phrase").agg(F.array_join(F.sort_array(F.collect_list(F.struct("at", "word")))["word"], " ").alias("text"))
    totals = vocabulary.groupBy("lang").agg(F.sum("uses").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("uses"), "text")).cast("bigint")
    ranked = first.join(texts, "phrase").withColumn("rank", rank).where(F.col("rank") <= top).join(totals, "lang")
    return ranked.select("lang", "rank", F.col("text").alias("phrase"), F.col("uses").alias("a"), "l", "r", "n", "score")
