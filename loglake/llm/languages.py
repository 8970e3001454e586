"""Tell the language of a text, word first with back-off to character n-grams.

The model holds how often each language uses a word. A word that it doesn't know is scored by its five-character
strings; if it knows none of these either, by those of four characters, and so on down to single characters. Each word
votes with its log frequencies, and the votes are averaged over the text.

The model is learned from at most about ``LABELLED`` texts of each language, taken by a hash of their keys, and keeps
the ``STRINGS`` commonest words, and n-grams of each length, of each language. So its size is bounded, and every task
holds it whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglake.llm.tables import signed
from loglake.llm.words import BYTES, find_words, hash_ranges, pieces, running_hash, seeds

LABELLED = 1500
STRINGS = 20_000
LONGEST = 5
#: The part of each language's frequencies taken from all languages together, as texts quote others; and how many uses
#: a language needs for its own to count half of the rest.
SHARED = 0.1
PRIOR = 1000
UNKNOWN = "und"
#: Votes of single words are correlated; the average vote counts as if this many words had voted.
WITNESSES = 20
#: Bytes outside words: all of ASCII but its letters. Texts are in lower case when they are cut.
NO_LETTER = (BYTES < 128) & ~((BYTES >= 97) & (BYTES <= 122))
SALTS = seeds(LONGEST + 1, 6)


def lower(column: pa.Array) -> pa.Array:
    return pc.utf8_lower(column.cast(pa.large_string()))


def distinct_words(data: np.ndarray, bounds: np.ndarray):
    """The running hash of a piece; its distinct words with where each starts and stops; for each word of the piece
    which of them it is; and how many words come before each text."""
    total = running_hash(data)
    starts, stops = find_words(data, bounds, NO_LETTER)
    words, first, at = np.unique(hash_ranges(total, starts, stops), return_index=True, return_inverse=True)
    return total, words ^ SALTS[0], starts[first], stops[first], at, np.searchsorted(starts, bounds)


def ngrams(data: np.ndarray, total: np.ndarray, starts: np.ndarray, stops: np.ndarray, n: int):
    """The numbers of all strings of n characters in some words, and which word each is in."""
    characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first, last = np.searchsorted(characters, starts), np.searchsorted(characters, stops)
    counts = np.maximum(0, last - first - n + 1)
    owner = np.repeat(np.arange(len(starts)), counts)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + first[owner]
    return hash_ranges(total, characters[at], characters[at + n]) ^ SALTS[n], owner


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language uses each word, and each n-gram in the words of a piece of text."""
    for batch in batches:
        languages = batch.column(1).dictionary_encode()
        names, codes = languages.dictionary, languages.indices.to_numpy()
        for first, data, bounds in pieces(lower(batch.column(0))):
            total, words, starts, stops, at, before = distinct_words(data, bounds)
            owner = np.repeat(codes[first : first + len(bounds) - 1], np.diff(before))
            for code in np.unique(owner).tolist():
                uses = np.bincount(at[owner == code], minlength=len(words))
                found = [(0, words, uses)]
                for n in range(1, LONGEST + 1):
                    grams, word = ngrams(data, total, starts, stops, n)
                    distinct, place = np.unique(grams, return_inverse=True)
                    found.append((n, distinct, np.bincount(place, uses[word], len(distinct)).astype(np.int64)))
                for n, strings, count in found:
                    used = count > 0
                    language = names.take(pa.array(np.full(used.sum(), code, np.int32)))
                    length = pa.array(np.full(used.sum(), n, np.int32))
                    columns = [language, length, pa.array(signed(strings[used])), pa.array(count[used])]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "n", "string", "uses"])


@dataclass
class LanguageModel:
    languages: list[str]
    strings: np.ndarray  # sorted
    votes: np.ndarray  # for each string and language, the log of its frequency, less the mean of all languages

    def look_up(self, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which strings are known, and where they are."""
        at = np.minimum(np.searchsorted(self.strings, strings), len(self.strings) - 1)
        return self.strings[at] == strings, at

    def word_votes(self, data, total, words, starts, stops) -> np.ndarray:
        known, at = self.look_up(words)
        votes = np.where(known[:, None], self.votes[at], 0)
        for n in range(LONGEST, 0, -1):
            rest = np.flatnonzero(~known)
            grams, owner = ngrams(data, total, starts[rest], stops[rest], n)
            found, at = self.look_up(grams)
            owner, at = rest[owner[found]], at[found]
            count = np.bincount(owner, minlength=len(words))
            for language in range(len(self.languages)):
                sums = np.bincount(owner, self.votes[at, language], len(words))
                votes[:, language] += sums / np.maximum(count, 1)
            known |= count > 0
        return votes


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from rows of id, text and lang; texts and languages are not null."""
    # One row for each language.
    sizes = F.broadcast(labelled.groupBy("lang").agg(F.count("*").alias("texts")))
    draw = F.pmod(F.xxhash64("id", "text"), F.lit(1_000_000)) * F.col("texts") < F.lit(LABELLED * 1_000_000)
    sample = labelled.join(sizes, "lang").where(draw).select("text", "lang")
    counts = sample.mapInArrow(_count, "lang string, n int, string bigint, uses bigint")
    counts = counts.groupBy("lang", "n", "string").agg(F.sum("uses").alias("uses"))
    kind = Window.partitionBy("lang", "n")
    kept = counts.withColumn("place", F.row_number().over(kind.orderBy(F.desc("uses"), "string"))).where(F.col("place") <= STRINGS)
    rows = kept.select("lang", "n", "string", "uses").toArrow().to_pandas()
    languages = sorted(rows["lang"].unique())
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros(1, np.uint64), np.zeros((1, 1)))
    wide = rows.pivot_table(index=["n", "string"], columns="lang", values="uses", fill_value=0)[languages]
    uses = wide.to_numpy(np.float64)
    kinds = wide.index.get_level_values("n").to_numpy()
    for n in np.unique(kinds):  # a language of which little is known uses strings about as all do together
        own = uses[kinds == n]
        total = own.sum(axis=0)
        trust = (1 - SHARED) * total / (total + PRIOR)
        shares = own / np.maximum(total, 1)
        uses[kinds == n] = trust * shares + (1 - trust) * shares.mean(axis=1, keepdims=True)
    votes = np.log(uses)
    votes -= votes.mean(axis=1, keepdims=True)
    strings = wide.index.get_level_values("string").to_numpy(np.int64).view(np.uint64)
    order = np.argsort(strings)
    return LanguageModel(languages, strings[order], votes[order])


def _predict(model: LanguageModel):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\p{L}"), False)
            for first, data, bounds in pieces(lower(batch.column(1))):
                total, words, starts, stops, at, before = distinct_words(data, bounds)
                votes = model.word_votes(data, total, words, starts, stops)[at]
                sums = np.concatenate((np.zeros((1, votes.shape[1])), np.cumsum(votes, axis=0)))
                count = np.diff(before)[:, None]
                mean = (sums[before[1:]] - sums[before[:-1]]) / np.maximum(count, 1)
                chance = np.exp((mean - mean.max(axis=1, keepdims=True)) * np.minimum(count, WITNESSES))
                chance /= chance.sum(axis=1, keepdims=True)
                told = lettered.slice(first, len(chance))
                best = pa.array(model.languages, pa.string()).take(pa.array(chance.argmax(axis=1)))
                columns = [
                    *(batch.column(i).slice(first, len(chance)) for i in (0, 2)),
                    pc.if_else(told, best, UNKNOWN),
                    pc.if_else(told, pa.array(chance.max(axis=1)), 0.0),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "held_out", "lang_pred", "score"])

    return predict


def told_languages(
    documents: DataFrame, held_out: Column, text: str = "text", language: str = "lang", key: str = "doc_id"
) -> DataFrame:
    """One row for each document: its key, ``held_out``, ``lang_pred`` and ``score``.

    Learns from rows that are not held out and have a text and a language; predictions look at the text alone. score
    is the model's chance, from 0 to 1, that lang_pred is right. A text that is null or has no letter gets "und" and 0,
    as does every text if there is nothing to learn from. A row whose held_out is null is held out. Rows that repeat a
    key get a row each. Other columns are not looked at.
    """
    source = documents.select(
        F.col(key).alias("id"), F.col(text).cast("string").alias("text"), F.coalesce(held_out, F.lit(True)).alias("held_out"),
        F.col(language).cast("string").alias("lang"),
    )
    model = train(source.where(~F.col("held_out") & F.col("text").isNotNull() & F.col("lang").isNotNull()).drop("held_out"))
    id_type = source.schema["id"].dataType.simpleString()
    return (
        source.select("id", "text", "held_out")
        .mapInArrow(_predict(model), f"id {id_type}, held_out boolean, lang_pred string, score double")
        .withColumnRenamed("id", key)
    )
