"""Mix sources to target weights, exactly and without a global shuffle.

Each source gets a target number of words. Its documents lie in blocks of about ``BLOCK``; the mix takes whole blocks,
in a random order and again from the first if it takes more than there is, and fills the last block's part with the
documents that fit best. So every source comes within a small document of its target.

Which output shard gets how many of a source's blocks is drawn by a splitting tree: the root holds the exact number of
blocks that the mix takes from each source, and every node deals half of its blocks to either child, all choices being
equally likely (a multivariate hypergeometric draw). Each shard then takes the next so many blocks of each source's
random order. No two shards take the same draw, and shards need only be shuffled in themselves.

All choices are hashes of keys and a seed, so the same input gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglake.llm.tables import saved

BLOCK = 500
#: Words of a shard, at most: some 30 MB of text, so that a task that reads one needs little memory. The number of shards
#: is a power of two.
SHARD = 5_000_000


@dataclass
class Mix:
    sources: DataFrame  # source, number, blocks, source_size, target
    blocks: DataFrame  # number, block, draws (shard of each time it is taken), part (keys the last time is limited to)
    shards: int


def chance(*key) -> Column:
    """A number from 0 up to 1 that depends on the key alone."""
    return F.pmod(F.xxhash64(*key), F.lit(2**52)) / 2.0**52


def sized(documents: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """Each document's ``id``, ``source`` and ``size``, its number of words (0 for null)."""
    words = F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    return documents.select(F.col(key).alias("id"), F.col(source).alias("source"), words.cast("bigint").alias("size"))


def with_targets(sources: DataFrame, total: float, most: float) -> DataFrame:
    """sources with ``target``: total shared by weight, no source getting over most times its size.

    What a source can't take is shared among the others by weight, until all of it is placed or no source can take more.
    """
    limit = F.col("source_size") * most
    level = None
    while True:
        full = F.lit(False) if level is None else F.col("weight") * level > limit
        taken, weight = sources.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))
        ).first()
        if not weight or (new := (total - taken) / weight) == level:
            return sources.withColumn("target", F.least(limit, F.col("weight") * level) if weight and level is not None else limit)
        level = new


def place(documents: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """documents (with id and source) with the number of their source and their block in it."""
    named = sources.select(F.col("source").alias("_source"), "number", "blocks")
    block = F.pmod(F.xxhash64(F.lit(seed), "id"), "blocks")
    return documents.join(named, F.col("source").eqNullSafe(F.col("_source"))).withColumn("block", block).drop("_source", "blocks")


def fitting(documents: Column, room: Column) -> Column:
    """Keys of documents that fill room as well as taking the largest that fits, again and again. documents: size, id."""
    start = F.struct(room.cast("double").alias("room"), F.array().cast("array<bigint>").alias("ids"))

    def step(state: Column, document: Column) -> Column:
        fits = document["size"] <= state["room"]
        return F.struct(
            F.when(fits, state["room"] - document["size"]).otherwise(state["room"]).alias("room"),
            F.when(fits, F.concat(state["ids"], F.array(document["id"]))).otherwise(state["ids"]).alias("ids"),
        )

    return F.aggregate(F.sort_array(documents, asc=False), start, step, lambda state: state["ids"])


def split_quotas(quotas: DataFrame, depth: int, seed: int) -> DataFrame:
    """``quotas`` (one row: an array of counts) dealt to 2 ** depth shards: ``shard`` and its ``quotas``.

    Each node goes through its blocks and gives the left child the next one with the chance of places left there among
    blocks left, which makes every choice of half the blocks equally likely.
    """
    nodes = quotas.select(F.lit(0).cast("bigint").alias("shard"), F.col("quotas"))
    for level in range(depth):
        halves = nodes.select("shard", "quotas", _left_half(level, seed).alias("left"))
        right = F.zip_with("quotas", "left", lambda all_blocks, left: all_blocks - left)
        children = [
            F.struct((F.col("shard") * 2 + side).alias("shard"), quota.alias("quotas")) for side, quota in enumerate((F.col("left"), right))
        ]
        nodes = halves.select(F.explode(F.array(*children)).alias("child")).select("child.*")
    return nodes


def _left_half(level: int, seed: int) -> Column:
    """How many blocks of each source go to a node's left child."""
    none = F.array().cast("array<bigint>")
    one = F.lit(1).cast("bigint")
    total = F.aggregate("quotas", F.lit(0).cast("bigint"), lambda count, quota: count + quota)
    # An odd block goes left in every other node.
    node = F.struct(total.alias("blocks"), F.floor((total + F.col("shard") % 2) / 2).alias("places"), none.alias("left"))

    def deal(state: Column, quota: Column) -> Column:
        def draw(urn: Column, number: Column) -> Column:
            drawn = chance(F.lit(seed), F.lit(level), "shard", F.size(state["left"]), number) * urn["blocks"] < urn["places"]
            goes = drawn.cast("bigint")
            return F.struct(
                (urn["blocks"] - 1).alias("blocks"), (urn["places"] - goes).alias("places"), (urn["given"] + goes).alias("given")
            )

        urn = F.struct(state["blocks"].alias("blocks"), state["places"].alias("places"), F.lit(0).cast("bigint").alias("given"))
        numbers = F.when(quota > 0, F.sequence(one, F.greatest(quota, one))).otherwise(none)
        dealt = F.transform(  # over one element, so that the draws are made once
            F.array(F.aggregate(numbers, urn, draw)),
            lambda end: F.struct(
                end["blocks"].alias("blocks"), end["places"].alias("places"), F.concat(state["left"], F.array(end["given"])).alias("left")
            ),
        )
        return F.get(dealt, F.lit(0))

    return F.aggregate("quotas", node, deal, lambda state: state["left"])


def plan_mix(sizes: DataFrame, weights: Sequence[float], share: float, most: float, seed: int = 1) -> Mix:
    """Decide how often each document is taken, and by which shards.

    sizes: id, source and size of each document. Sources take weights in turn, in the order of their names' code points,
    null last. Together they get share times the words there are, none more than most times its own. An id that occurs
    repeatedly in a source is taken or left as a whole. Tables of sources and blocks are small: a row for each source,
    and for about each BLOCK documents.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1  # over one row for each source
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), number % len(weights))
    sources = saved(
        sources.select("source", "source_size", number.alias("number"), weight.alias("weight"), F.ceil(F.col("documents") / BLOCK).alias("blocks")),
        "sources",
    )
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    sources = saved(with_targets(sources, words * share, most), "targets")

    placed = place(sizes, sources, seed)
    blocks = saved(placed.groupBy("number", "block").agg(F.sum("size").alias("words")), "blocks")
    order = Window.partitionBy("number").orderBy(F.xxhash64(F.lit(seed), "number", "block"), "block")
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    goals = sources.select("number", rounds.alias("rounds"), (F.col("target") - rounds * F.col("source_size")).alias("rest"))
    room = F.col("rest") - (F.sum("words").over(order) - F.col("words"))
    blocks = saved(blocks.join(goals, "number").select("number", "block", "words", "rounds", room.alias("room")), "rooms")
    cut = blocks.where((F.col("room") > 0) & (F.col("room") < F.col("words"))).select("number", "block", "room")
    whole = placed.groupBy("number", "block", "id").agg(F.sum("size").alias("size")).where("size > 0")
    parts = whole.join(cut, ["number", "block"]).groupBy("number", "block").agg(
        F.collect_list(F.struct("size", F.col("id").cast("bigint").alias("id"))).alias("documents"), F.first("room").alias("room")
    )
    parts = parts.select("number", "block", fitting(F.col("documents"), F.col("room")).alias("part"))

    times = F.col("rounds") + (F.col("room") > 0).cast("bigint")
    drawn = blocks.join(parts, ["number", "block"], "left").select("number", "block", "part", times.alias("times")).where("times > 0")
    drawn = saved(drawn, "drawn_blocks")
    depth = max(3, int(words * share / SHARD).bit_length())
    counts = sources.select("number").join(drawn.groupBy("number").agg(F.sum("times").alias("times")), "number", "left")
    quotas = counts.agg(F.sort_array(F.collect_list(F.struct("number", F.coalesce("times", F.lit(0)).alias("times")))).alias("all"))
    shards = split_quotas(quotas.select(F.col("all.times").alias("quotas")), depth, seed).select("shard", F.posexplode("quotas").alias("number", "quota"))
    first = F.sum("quota").over(Window.partitionBy("number").orderBy("shard")) - F.col("quota")
    places = shards.withColumn("first", first).where("quota > 0").select(
        "number", "shard", F.explode(F.sequence(F.col("first") + 1, F.col("first") + F.col("quota"))).alias("place")
    )
    again = drawn.select("number", "block", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("times"))).alias("time"))
    shuffled = Window.partitionBy("number").orderBy(F.xxhash64(F.lit(seed + 1), "block", "time"), "block", "time")
    draws = again.withColumn("place", F.row_number().over(shuffled).cast("bigint")).join(places, ["number", "place"])
    draws = draws.groupBy("number", "block").agg(F.sort_array(F.collect_list(F.struct("time", "shard"))).alias("draws"))
    final = drawn.join(draws, ["number", "block"]).select("number", "block", F.col("draws.shard").alias("draws"), "part")
    return Mix(sources, saved(final, "mix"), 2**depth)


def with_draws(documents: DataFrame, mix: Mix, seed: int = 1) -> DataFrame:
    """documents (with id and source) with ``draws``: the shard of each time that the mix takes them; maybe none."""
    all_times = F.coalesce("draws", F.array().cast("array<bigint>"))
    left_out = F.col("part").isNotNull() & ~F.coalesce(F.array_contains("part", F.col("id").cast("bigint")), F.lit(False))
    draws = F.when(left_out, F.slice(all_times, F.lit(1), F.size(all_times) - 1)).otherwise(all_times)
    placed = place(documents, mix.sources, seed).join(mix.blocks, ["number", "block"], "left")
    return placed.withColumn("draws", draws).drop("part", "block")


def mixed_sizes(
    documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, text: str = "text",
    source: str = "source", key: str = "doc_id",
) -> DataFrame:
    """One row for each document: its key, ``size`` in words, its source's ``source_size`` and ``target``, and ``taken``,
    the words that the mix takes of it, repeats counted.

    See plan_mix for how sources share the mix. A null text has no words. Other columns are not looked at.
    """
    sizes = saved(sized(documents, text, source, key), "sizes")
    mix = plan_mix(sizes, weights, share, most)
    known = mix.sources.select("number", "source_size", "target")
    return with_draws(sizes, mix).join(known, "number").select(
        F.col("id").alias(key), "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken")
    )


def mixed(
    documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, text: str = "text",
    source: str = "source", key: str = "doc_id",
) -> DataFrame:
    """The mix itself: documents, each as often as it is taken, in one partition for each shard and there in random order."""
    mix = plan_mix(saved(sized(documents, text, source, key), "sizes"), weights, share, most)
    rows = documents.select(F.col(key).alias("id"), F.col(source).alias("source"), F.struct("*").alias("document"))
    taken = with_draws(rows, mix).select("id", "document", F.posexplode("draws").alias("time", "shard"))
    order = F.xxhash64(F.lit(1), "id", "time")
    return taken.repartitionById(mix.shards, F.col("shard").cast("int")).sortWithinPartitions("shard", order, "id").select("document.*")
