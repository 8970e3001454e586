"""Find personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

What fits the strict forms below is found in any place. These finds are also the seeds of a bootstrapped extraction,
which learns the contexts in which a corpus writes such data (say, "phone number:") and finds what stands in the same
contexts in another form. Contexts and the strings found in them make a graph. In each round a context is trusted if the
known strings in it are mostly of one kind, and the other strings in trusted contexts become known, of that kind. A string
in no strict form is reported where it stands in a trusted context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglake.llm.tables import saved

# The strict forms. A match starts at the end of the last one or where its first part starts, and no part gives back
# what it has taken, so that long runs of letters or digits take linear time.
WORD = "A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{WORD}]))[{WORD}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: A text without a match of this has none of the form.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9](?:[ -]?[0-9]){12}", "phone": r"\+[0-9]"}
FORMS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
KINDS = tuple(FORMS)

#: What may identify someone in another form: a run of characters with four digits or an @ in it.
NO_DIGIT = "A-Za-z_@.%+/#:-"
IDENTIFIER = (
    rf"(?<![0-9{NO_DIGIT}])(?=[0-9A-Za-z_.%+/#:-]*+@|(?:[{NO_DIGIT}]*+[0-9]){{4}})[0-9{NO_DIGIT}]*[A-Za-z0-9]"
)
#: Or a number written in groups of digits, with single spaces, signs or brackets between them, such as (030) 555 1234.
GAP = r"(?:[ ./-]|\)[ -]?| ?\()"
GROUPED = (
    rf"(?<![0-9{NO_DIGIT}])(?:\((?=[0-9]++\)))?(?=[0-9](?:{GAP}?[0-9]){{3}})"
    rf"[0-9]++(?:{GAP}[0-9]++(?![_.@%+/#:-]*+[A-Za-z]|[_@%+#:]++[0-9]))++"
)
ROUNDS = 3
#: A context is trusted if it is met with this many different known strings of a kind, and they make up this part of all
#: strings in it. An unknown string speaks neither for nor against the context, so it counts half.
SEEDS = 5
TRUST = 0.8
UNKNOWN = 0.5

NO_SPANS = "array<struct<start:int,stop:int,found:string,before:string>>"


def passes(kind: str, found: Column) -> Column:
    """Whether a match of a form is one: parts of an IP address up to 255, 13 to 19 digits with a right check digit for a
    card, 9 to 15 digits for a phone."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return found.rlike(rf"^{PART}\.{PART}\.{PART}\.{PART}$")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    turned = F.reverse(digits)
    doubled = F.transform(
        F.sequence(F.lit(1), F.lit(19)),
        lambda i: F.coalesce(F.try_to_number(F.substr(turned, i, F.lit(1)), F.lit("9")).cast("int"), F.lit(0)) * F.when(i % 2 == 0, 2).otherwise(1),
    )
    total = F.aggregate(doubled, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(d))
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)


def _passing(kind: str):
    return lambda found: passes(kind, found)


def matches(text: Column, form: str, keep) -> Column:
    """All matches of a form that keep accepts: start and stop in characters, the match, and up to 60 characters before it.

    Matches are put between control characters and the text is split there, so every other part is one.
    """
    parts = F.split(F.regexp_replace(F.translate(text, "\x01", "\x02"), form, "\x01$0\x01"), "\x01")
    none = F.array().cast(NO_SPANS)
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("match"), F.lit("").alias("before"), none.alias("spans"))

    def step(state: Column, part: Column) -> Column:
        stop = state["at"] + F.length(part)
        span = F.struct(state["at"].alias("start"), stop.alias("stop"), part.alias("found"), state["before"].alias("before"))
        return F.struct(
            stop.alias("at"),
            (~state["match"]).alias("match"),
            F.when(state["match"], F.lit("")).otherwise(F.right(part, F.lit(60))).alias("before"),
            F.when(state["match"] & keep(part), F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    def in_blocks(parts: Column) -> Column:
        """Each step copies the spans so far, so they are gathered in blocks: n parts in about sqrt(n) blocks of that size."""
        size = F.ceil(F.sqrt(F.size(parts))).cast("int")
        begin = F.struct(*(start[name].alias(name) for name in ("at", "match", "before")), F.array().cast(f"array<{NO_SPANS}>").alias("blocks"))

        def block(state: Column, first: Column) -> Column:
            own = F.struct(*(state[name].alias(name) for name in ("at", "match", "before")), none.alias("spans"))
            return F.aggregate(
                F.slice(parts, first, size), own, step,
                lambda end: F.struct(
                    *(end[name].alias(name) for name in ("at", "match", "before")),
                    F.concat(state["blocks"], F.array(end["spans"])).alias("blocks"),
                ),
            )

        return F.aggregate(F.sequence(F.lit(1), F.size(parts), size), begin, block, lambda state: F.flatten(state["blocks"]))

    # As an argument of the function, parts are worked out once and not for each block.
    return F.get(F.transform(F.array(parts), in_blocks), F.lit(0))


def strict_spans(text: Column) -> dict[str, Column]:
    none = F.array().cast(NO_SPANS)
    return {
        kind: F.when(text.rlike(HINTS[kind]), matches(text, form, _passing(kind))).otherwise(none)
        for kind, form in FORMS.items()
    }


def written(spans: Column) -> Column:
    """Spans with their kinds' places, as kind:start:stop in the order of kinds and starts."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ","
    )


def _discovered(mentions: DataFrame) -> DataFrame:
    """Which strings in which contexts are of which kind though not in its form: context, found, kind.

    mentions: context, found, and kind, null where unknown. Each round takes what the last one has discovered for known, so
    it can lead to further contexts.
    """
    pairs = saved(mentions.groupBy("context", "found").agg(F.min("kind").alias("kind")), "contexts")
    known = saved(pairs.where("kind is not null").groupBy("found").agg(F.min("kind").alias("of")), "known_strings")
    pairs = pairs.select("context", "found", F.col("kind").isNull().alias("open"))
    for _ in range(ROUNDS):
        counts = pairs.join(known, "found", "left").groupBy("context", "of").agg(F.count("*").alias("n"))
        # At most a row for each kind and one for unknown strings.
        kinds = counts.groupBy("context").agg(
            F.sum("n").alias("all"), F.coalesce(F.sum(F.when(F.col("of").isNull(), F.col("n"))), F.lit(0)).alias("unknown"),
            F.max(F.when(F.col("of").isNotNull(), F.struct("n", (-F.col("of")).alias("of")))).alias("most"),
        )
        trust = (F.col("most.n") + UNKNOWN * F.col("unknown")) / F.col("all")
        trusted = kinds.where((F.col("most.n") >= SEEDS) & (trust >= TRUST)).select("context", (-F.col("most.of")).alias("kind"))
        trusted = saved(trusted, "trusted_contexts")
        found = pairs.where("open").join(trusted, "context")
        more = found.join(known, "found", "left_anti").groupBy("found").agg(F.min("kind").alias("of"))
        known = saved(known.unionByName(more), "known_strings")
    return found.join(known, "found").where("kind = of").select("context", "found", "kind")


def personal_data(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row for each document: its key, ``strict`` and ``spans``, arrays of kind, start and stop.

    kind is a place in KINDS; positions are in characters, stop exclusive. strict holds what is in a strict form: for
    each kind, matches from left to right that don't overlap. spans adds what its context gives away and doesn't overlap
    these. A null text is empty. Rows that repeat a key get a row each. Other columns are not looked at.
    """
    source = documents.select(F.col(key).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    others = F.when(F.col("text").rlike("[0-9@]"), matches(F.col("text"), IDENTIFIER, lambda _: F.lit(True)))
    grouped = F.when(F.col("text").rlike(f"[0-9]{GAP}[0-9]"), matches(F.col("text"), GROUPED, lambda _: F.lit(True)))
    found = source.select(
        "id", *(spans.alias(kind) for kind, spans in strict_spans(F.col("text")).items()), others.alias("others"),
        F.coalesce(grouped, F.array().cast(NO_SPANS)).alias("grouped"),
    )
    found = saved(found.withColumn("row", F.monotonically_increasing_id()), "personal_data")

    known = F.concat(*(F.transform(kind, _mentioned(place)) for place, kind in enumerate(KINDS)))
    # A grouped number is one string; its parts count only where it runs into something known.
    whole = F.filter("grouped", lambda o: ~F.exists("known", lambda s: _overlap(o, s)))
    apart = F.filter("others", lambda o: ~F.exists("known", lambda s: _overlap(o, s)) & ~F.exists("whole", lambda s: _overlap(o, s)))
    apart = F.concat("whole", apart)
    mentions = found.select("row", known.alias("known"), "others", "grouped").withColumn("whole", whole)
    mentions = mentions.withColumn("others", F.coalesce("others", F.array().cast(NO_SPANS))).select(
        "row", F.explode(F.concat("known", F.transform(F.coalesce(apart, F.array().cast(NO_SPANS)), lambda s: _mention(s, F.lit(None).cast("int"))))).alias("mention")
    )
    mentions = saved(mentions.select("row", "mention.*").where("context is not null"), "mentions")
    more = _discovered(mentions.select("context", "found", "kind"))
    more = saved(more, "discovered")
    added = mentions.where("kind is null").drop("kind").join(more, ["context", "found"]).groupBy("row").agg(
        F.collect_list(F.struct("kind", "start", "stop")).alias("added")
    )
    strict = F.concat(*(F.transform(kind, _spanned(place)) for place, kind in enumerate(KINDS)))
    return found.select("id", "row", strict.alias("strict")).join(added, "row", "left").select(
        F.col("id").alias(key), "strict", F.when(F.col("added").isNull(), F.col("strict")).otherwise(F.concat("strict", "added")).alias("spans")
    )


def _mentioned(kind: int):
    return lambda span: _mention(span, F.lit(kind))


def _spanned(kind: int):
    return lambda span: _span(span, kind)


def _span(span: Column, kind: int) -> Column:
    return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["stop"].alias("stop"))


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["stop"]) & (b["start"] < a["stop"])


def _mention(span: Column, kind: Column) -> Column:
    """The context is the two words before, in lower case; null if there are fewer."""
    context = F.nullif(F.regexp_extract(span["before"], r"(\S+\s+\S+)\s*$", 1), F.lit(""))
    return F.struct(
        kind.alias("kind"), span["start"].alias("start"), span["stop"].alias("stop"), span["found"].alias("found"),
        F.lower(context).alias("context"),
    )


def redacted(text: Column, spans: Column) -> Column:
    """text with each span replaced by its kind in angle brackets; of overlapping spans the first stands for all."""
    names = F.array(*(F.lit(f"<{kind}>") for kind in KINDS))
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substr(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(
            F.greatest(state["at"], span["stop"]).alias("at"),
            F.when(span["start"] < state["at"], state["out"]).otherwise(F.concat(state["out"], gap, F.get(names, span["kind"]))).alias("out"),
        )

    rest = F.aggregate(by_start, begin, step, lambda state: F.concat(state["out"], F.substr(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
