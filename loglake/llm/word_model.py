"""Score texts with a hierarchical Pitman-Yor model of the words of a corpus.

The model seats the corpus in Chinese restaurants. Each word is predicted by the restaurant of the word before it (its
context). The start of a text and each word that makes up at least one in ``COMMON`` of the corpus have a restaurant of
their own; other words share one with those of the same last letter, as endings tell the language and the kind of word.
All of them share one parent restaurant. A table in a context's restaurant is a customer of the parent, so the parent
predicts the words that are met in many contexts. Seatings are sampled by Gibbs: each word's customers are seated anew,
context by context and then in the parent, given everything else; predictive probabilities are averaged over the last
samples.

Given the totals of the restaurants, what a word does in all of them is independent of other words. So the counts are
kept in one row for each word, and a sweep needs no shuffle: tasks sample their words with the totals of the last pass,
and only new totals (two numbers for each of fewer than 4096 contexts) leave them.

Scoring meets each text's words with the model. Words that make up at least one in ``FREQUENT`` of the corpus (so at
most ``FREQUENT`` of them) are looked up in the tasks that read the texts; only the others are joined, and none of
these is frequent enough to crowd a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.llm.tables import lists, saved, signed
from loglake.llm.words import find_words, hash_ranges, pieces, running_hash

#: A word that makes up at least one in COMMON of the corpus has a restaurant of its own, so there are at most COMMON.
COMMON = 3072
FREQUENT = 1 << 17
STRENGTH = 1.0
PASSES = 3
SWEEPS = 4
#: The low bits of a word's number say after which context it stands: 1 for the start of a text, then one for each last
#: letter, then the common words. 0 is the parent.
CONTEXT_BITS = 12
LOW = np.uint64((1 << CONTEXT_BITS) - 1)
START = 1
ENDINGS = 128
#: The number of the token that ends each text.
END = np.uint64(0)
HELD = 1 << 21


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of each text, each text closed by END, where each text starts, and the context that each word's ending gives.

    An ending is the low seven bits of a word's last byte, with A-Z lowered.
    """
    first, stops = find_words(data, bounds)
    last = data[stops - 1]
    last = np.where((last >= 65) & (last <= 90), last + 32, last) % ENDINGS + START + 1
    starts = np.searchsorted(first, bounds)
    words = hash_ranges(running_hash(data), first, stops) & ~LOW
    return np.insert(words, starts[1:], END), starts + np.arange(len(starts)), np.insert(last.astype(np.uint64), starts[1:], START)


def with_contexts(words: np.ndarray, endings: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Words with the context they stand in. common: the numbers of the words that have a restaurant, sorted."""
    after = endings
    if len(common):
        at = np.minimum(np.searchsorted(common, words), len(common) - 1)
        after = np.where(common[at] == words, at + START + 1 + ENDINGS, endings).astype(np.uint64)
    return words | np.concatenate(([np.uint64(START)], after[:-1])) if len(words) else words


def _count(common: np.ndarray | None):
    """Counts of words, in their contexts if these are given, summed over many texts before they leave the task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            entries, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(signed(entries)), pa.array(n)], ["entry", "n"])

        for batch in batches:
            for _, data, bounds in pieces(batch.column(0)):
                words, _, endings = tokens(data, bounds)
                held.append(words if common is None else with_contexts(words, endings, common))
                if sum(map(len, held)) > HELD:
                    yield flush()
        if held:
            yield flush()

    return count


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each word from counts sorted by entry."""
    entries, n = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def rows(entries: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.concatenate(([True], entries[1:] != entries[:-1])))
        entries, n = entries[first], np.add.reduceat(n, first)
        words = entries >> CONTEXT_BITS
        start = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1])))
        ends = pa.array(np.append(start, len(words)).astype(np.int32))
        context = pa.array((entries & int(LOW)).astype(np.int16))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(words[start] << CONTEXT_BITS),
                pa.array(np.add.reduceat(n, start)),
                pa.ListArray.from_arrays(ends, context),
                pa.ListArray.from_arrays(ends, pa.array(n)),
            ],
            ["word", "n", "contexts", "counts"],
        )

    for batch in batches:
        entries, n = np.append(entries, batch.column(0).to_numpy()), np.append(n, batch.column(1).to_numpy())
        whole = np.searchsorted(entries >> CONTEXT_BITS, entries[-1] >> CONTEXT_BITS) if len(entries) else 0
        if whole:  # the last word may go on in the next batch
            yield rows(entries[:whole], n[:whole])
            entries, n = entries[whole:], n[whole:]
    if len(entries):
        yield rows(entries, n)


@dataclass
class Totals:
    """What a word's sampler has to know of the rest: customers and tables of each restaurant, the parent's at 0."""

    customers: np.ndarray
    tables: np.ndarray
    discounts: tuple[float, float]  # of contexts and of the parent
    words: int


def seat(customers: np.ndarray, weight: np.ndarray, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Tables that each dish's customers take when seated one after another.

    A new table has this weight against one for each seated customer, less a discount for each table. The first 32
    customers choose one by one, later ones in parties that are a 32nd of those seated, all with the same chance.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    active = np.flatnonzero(customers > 1)
    seated = 1
    while len(active):
        party = np.minimum(max(1, seated // 32), customers[active] - seated)
        chance = weight[active] / (weight[active] + seated - discount * tables[active])
        tables[active] += draw.binomial(party, np.clip(chance, 0, 1))
        seated += max(1, seated // 32)
        active = active[customers[active] > seated]
    return tables


def gibbs(totals: Totals, owner: np.ndarray, context: np.ndarray, n: np.ndarray, words: int, draw: np.random.Generator):
    """Sample the seats of some words: mean gains of each count and of each word, and mean totals of the restaurants.

    Count i says that word owner[i] follows context[i] n[i] times. Gains are what seated customers add to a prediction;
    the rest of it comes from the parent, and for the parent from a uniform choice among all words and an unknown one.
    """
    size = len(totals.customers)
    low, high = totals.discounts
    fresh = STRENGTH + np.where(np.arange(size) > 0, low, high) * totals.tables  # weight of a new table
    uniform = np.full(words, fresh[0] / (totals.words + 1))
    tables = np.ones(len(n))
    gains, parent_gains, sums = np.zeros(len(n)), np.zeros(words), np.zeros((2, size))
    for sweep in range(SWEEPS):
        guests = np.bincount(owner, tables, words)
        parent_tables = seat(guests.astype(np.int64), uniform, high, draw)
        predicted = (guests - high * parent_tables + uniform) / (STRENGTH + totals.customers[0])
        tables = seat(n, fresh[context] * predicted[owner], low, draw)
        if sweep >= SWEEPS // 2:
            gains += (n - low * tables) / (STRENGTH + totals.customers[context])
            parent_gains += (guests - high * parent_tables) / (STRENGTH + totals.customers[0])
            sums += [np.bincount(context, n, size), np.bincount(context, tables, size)]
            sums[:, 0] += guests.sum(), parent_tables.sum()
    samples = SWEEPS - SWEEPS // 2
    return gains / samples, parent_gains / samples, sums / samples


def _sample(totals: Totals, last: bool):
    """A pass over the words: new totals, or the words with their gains."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, len(totals.customers)))
        for batch in batches:
            if not len(batch):
                continue
            word, total, contexts, counts = batch.columns
            owner = np.repeat(np.arange(len(batch)), contexts.value_lengths().to_numpy())
            draw = np.random.default_rng([int(word[0].as_py()) & (2**63 - 1), last])
            gains, parent_gains, new = gibbs(
                totals, owner, contexts.flatten().to_numpy(), counts.flatten().to_numpy(), len(batch), draw
            )
            sums += new
            if last:
                ends = pa.array(np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32))
                gains = pa.ListArray.from_arrays(ends, pa.array(gains))
                columns = [word, total, pa.array(parent_gains), contexts, gains]
                yield pa.RecordBatch.from_arrays(columns, ["word", "n", "gain", "contexts", "gains"])
        if not last:
            yield pa.RecordBatch.from_arrays([lists(sums[:1]), lists(sums[1:])], ["customers", "tables"])

    return sample


@dataclass
class WordModel:
    """A trained model: a table of words, and what holds for all of them."""

    words: DataFrame  # word, n, gain, contexts, gains
    common: np.ndarray  # words with a restaurant of their own
    shares: list[float]  # of each restaurant's predictions, what is left to its parent
    tokens: int
    size: int


def common_words(texts: DataFrame) -> tuple[np.ndarray, int]:
    """The words that make up at least one in COMMON of all, sorted by their numbers, and how many words there are."""
    counts = texts.mapInArrow(_count(None), "entry bigint, n bigint").groupBy("entry").agg(F.sum("n").alias("n"))
    counts = saved(counts, "word_counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    rows = counts.where((F.col("n") * COMMON >= total) & (F.col("entry") != int(END))).collect()
    return np.sort(np.array([row["entry"] & (2**64 - 1) for row in rows], np.uint64)), total


def train(texts: DataFrame) -> WordModel:
    """Learn from a column of texts."""
    common, total = common_words(texts)
    counts = texts.mapInArrow(_count(common), "entry bigint, n bigint")
    words = saved(
        counts.repartition(F.shiftright("entry", CONTEXT_BITS))
        .sortWithinPartitions("entry")
        .mapInArrow(_gather, "word bigint, n bigint, contexts array<smallint>, counts array<bigint>"),
        "words",
    )
    count = F.col("count.counts")
    seen = words.select(F.explode(F.arrays_zip("contexts", "counts")).alias("count")).groupBy("count.contexts").agg(
        F.sum(count).alias("n"), F.count("*").alias("words"), F.count_if(count == 1).alias("once"), F.count_if(count == 2).alias("twice")
    ).collect()
    customers, tables = np.zeros((2, START + 1 + ENDINGS + len(common)))
    for row in seen:
        customers[row["contexts"]], tables[row["contexts"]] = row["n"], row["words"]
    met = F.size("contexts")
    size, once, twice = words.agg(F.count("*"), F.count_if(met == 1), F.count_if(met == 2)).first()
    customers[0], tables[0] = tables.sum(), size
    # The usual estimate of a discount, from what was met once and twice.
    pairs = [sum(row[name] for row in seen) for name in ("once", "twice")]
    rates = [(one + 1) / (one + 2 * two + 2) for one, two in (pairs, (once, twice))]
    totals = Totals(customers, tables, (rates[0], rates[1]), size)
    for _ in range(PASSES - 1):
        sums = words.mapInArrow(_sample(totals, False), "customers array<double>, tables array<double>").toPandas()
        if len(sums):
            new = (np.sum(sums[c].tolist(), axis=0) for c in ("customers", "tables"))
            totals = Totals(*new, totals.discounts, size)
    schema = "word bigint, n bigint, gain double, contexts array<smallint>, gains array<double>"
    words = saved(words.mapInArrow(_sample(totals, True), schema), "word_model")
    shares = np.ones(len(totals.customers))
    shares[0] -= words.agg(F.coalesce(F.sum("gain"), F.lit(0.0))).first()[0]
    pairs = words.select(F.explode(F.arrays_zip("contexts", "gains")).alias("gain"))
    for row in pairs.groupBy("gain.contexts").agg(F.sum("gain.gains").alias("gain")).collect():
        shares[row["contexts"]] -= row["gain"]
    return WordModel(words, common, shares.tolist(), total, size)


def _score(common: np.ndarray, lookup: dict[str, np.ndarray]):
    """Sums over the frequent words of each text, and its other words."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = lookup["keys"]
        for batch in batches:
            for first, data, bounds in pieces(batch.column(1)):
                words, starts, endings = tokens(data, bounds)
                context = (with_contexts(words, endings, common) & LOW).astype(np.int64)
                at = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
                rare = keys[at] != words
                predicted = lookup["gains"][context, at] + lookup["shares"][context] * lookup["predicted"][at]
                sums = [
                    np.add.reduceat(np.where(rare, 0, values), starts[:-1])
                    for values in (np.ones(len(words), np.int64), lookup["base"][at], np.log10(predicted))
                ]
                ends = np.searchsorted(np.flatnonzero(rare), starts).astype(np.int32)
                rest = pa.ListArray.from_arrays(pa.array(ends), pa.array(signed(words[rare] | context[rare].astype(np.uint64))))
                columns = [*(c.slice(first, len(starts) - 1) for c in (batch.column(0), batch.column(2))), pa.array(np.diff(starts))]
                yield pa.RecordBatch.from_arrays(
                    [*columns, *map(pa.array, sums), rest], ["id", "held_out", "n_tokens", "n_known", "base", "score", "rest"]
                )

    return score


def frequent_words(model: WordModel) -> dict[str, np.ndarray]:
    """What scoring needs of the at most FREQUENT words that make up one in FREQUENT of the corpus."""
    rows = model.words.where(F.col("n") * FREQUENT >= model.tokens).toArrow().combine_chunks()
    if not len(rows):  # nothing was learned: one word that no text holds
        rows = pa.table({"word": [-1], "n": [0], "gain": [0.0], "contexts": [[0]], "gains": [[0.0]]})
    keys, n, gain = (rows[c].to_numpy() for c in ("word", "n", "gain"))
    keys = keys.view(np.uint64)
    order = np.argsort(keys)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    contexts, values = (rows[c].combine_chunks() for c in ("contexts", "gains"))
    gains = np.zeros((len(model.shares), len(keys)), np.float32)
    owner = np.repeat(place, contexts.value_lengths().to_numpy())
    gains[contexts.flatten().to_numpy().astype(np.int64), owner] = values.flatten().to_numpy()
    n, gain = n[order], gain[order]
    return {
        "keys": keys[order],
        "gains": gains,
        "shares": np.array(model.shares),
        "predicted": gain + model.shares[0] / (model.size + 1),
        "base": np.log10((n + 0.1) / (model.tokens + 0.1 * (model.size + 1))),
    }


def score_texts(documents: DataFrame, held_out: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row for each document: its log10 probability under a model learned from the rows that are not held out.

    Columns: the key, ``held_out``, ``n_tokens`` (words and the end of the text), ``n_known`` (of these, seen in
    training), ``train_tokens``, ``base_score`` (single words by their counts, 0.1 added to each) and ``score``. Words
    are separated by ASCII white space and compared with A-Z lowered. A null text is empty. A row whose held_out is
    null is held out. Without training rows every word is unknown. Rows that repeat a key are scored each for itself.
    Other columns are not looked at.
    """
    source = documents.select(
        F.col(key).alias("id"), F.col(text).cast("string").alias("text"), F.coalesce(held_out, F.lit(True)).alias("held_out")
    )
    model = train(source.where(~F.col("held_out")).select("text"))
    id_type = source.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, base double, score double, rest array<bigint>"
    scored = source.select("id", "text", "held_out").mapInArrow(_score(model.common, frequent_words(model)), schema)
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()), "text_scores")
    rest = scored.select("row", F.explode("rest").alias("entry")).select(
        "row", F.expr(f"entry & {-1 << CONTEXT_BITS}L").alias("word"), F.expr(f"cast(entry & {int(LOW)} as smallint)").alias("context")
    )
    rare = model.words.where(F.col("n") * FREQUENT < model.tokens)
    parent = F.coalesce("gain", F.lit(0.0)) + model.shares[0] / (model.size + 1)
    gain = F.coalesce(F.get("gains", F.array_position("contexts", F.col("context")).cast("int") - 1), F.lit(0.0))
    share = F.get(F.array(*map(F.lit, model.shares)), F.col("context").cast("int"))
    base = (F.coalesce("n", F.lit(0)) + 0.1) / (model.tokens + 0.1 * (model.size + 1))
    others = rest.join(rare, "word", "left").groupBy("row").agg(
        F.count("n").alias("more_known"),
        F.sum(F.log10(base)).alias("more_base"),
        F.sum(F.log10(gain + share * parent)).alias("more_score"),
    )
    return scored.drop("rest").join(others, "row", "left").select(
        F.col("id").alias(key),
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )
