"""Judge addresses of web pages by rules, of which each address meets only the few that share a word with it.

A rule is a pattern over host and path, such as ``example.org/es/``. It fits the host and all its subdomains, and every
path that starts as it does. ``*`` stands for any characters up to the next slash, and ``^`` for an edge of a word.

Words are runs of letters and digits. An address that fits a rule holds all words that the rule spells out in full. So
each rule is indexed by one of them, the one that the fewest addresses hold; the words of an address fetch its candidates,
and only these run as regular expressions. A rule that spells out no word is a candidate for every address.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.llm.tables import saved

ALLOW, BLOCK = "allow", "block"

#: Words in the names of hosts that are seldom worth reading: advertising, gambling, adult content, pills, fraud and piracy.
JUNK = (
    "ad", "ads", "adserver", "adult", "bet", "bets", "betting", "casino", "cialis", "click", "clicks", "crack", "escort", "gambling",
    "hentai", "jackpot", "malware", "payday", "phishing", "pills", "poker", "popup", "porn", "porno", "replica", "sex", "slots",
    "spam", "torrent", "torrents", "track", "tracker", "tracking", "viagra", "warez", "xxx",
)
#: Rules for them: the word stands anywhere in the host.
JUNK_HOSTS = tuple((f"*^{word}^*/", BLOCK) for word in JUNK)

# Inside brackets: letters, digits and all beyond ASCII.
LETTERS = r"0-9A-Za-z\x{80}-\x{10FFFF}"
EDGE = rf"(?:(?<![{LETTERS}])|(?![{LETTERS}]))"
# What a rule spells out in full: not next to a *, and not at its end, where an address may go on.
SPELLED = rf"(?<![*{LETTERS}])[{LETTERS}]++(?![*]|$)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z lowered, and the path of an address; both are empty where there is no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def expression(rule: Column) -> Column:
    """The regular expression that host and path, written together, must match."""
    text = F.replace(rule, F.lit(r"\E"), F.lit(r"\E\\E\Q"))  # a rule may hold what ends a quoted part
    text = F.replace(F.replace(text, F.lit("^"), F.lit(rf"\E{EDGE}\Q")), F.lit("*"), F.lit(r"\E[^/]*\Q"))
    return F.concat(F.lit(r"^(?:[^/]*\.)?\Q"), text, F.lit(r"\E"))


def indexed(rules: DataFrame, words: DataFrame) -> DataFrame:
    """rules with the ``word`` that fetches each: of those it spells out, the one that is rarest in words; "" if none."""
    # What is written has a known size, so Spark sends it to all tasks if it is small, and shuffles both sides if not.
    spelled = saved(rules.select("rule", F.explode(F.regexp_extract_all("rule", F.lit(f"({SPELLED})"), F.lit(1))).alias("word")), "rule_words")
    uses = words.join(spelled.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count("*").alias("uses"))
    rarest = (
        spelled.join(uses, "word", "left")
        .groupBy("rule")
        .agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word")).alias("rarest"))
    )
    return saved(rules.join(rarest, "rule", "left").select(*rules.columns, F.coalesce("rarest.word", F.lit("")).alias("word")), "rule_index")


def judged(
    pages: DataFrame, rules: Sequence[tuple[str, str]] | DataFrame, others: Sequence[tuple[str, str]] | DataFrame = JUNK_HOSTS,
    url: str = "url", key: str = "page_id",
) -> DataFrame:
    """One row for each page: its key, ``host``, ``path``, ``rule``, ``verdict`` and ``other``.

    rules and others hold a pattern and a verdict each, and may be tables with columns rule and verdict. Of all rules that
    fit, the longest decides, of equally long ones the last by code point; the others decide where no rule fits. rule and
    other name what decided, the other one being null. An address that nothing fits is allowed, and so is one without a
    host. Rows that repeat a key get a row each. A null in rules or others is no rule. Other columns are not looked at.
    """
    spark = pages.sparkSession
    tables = [
        table if isinstance(table, DataFrame) else spark.createDataFrame(list(table), "rule string, verdict string") for table in (rules, others)
    ]
    both = [table.select(F.lit(1 - i).alias("first"), "rule", "verdict").dropna() for i, table in enumerate(tables)]
    every = both[0].unionAll(both[1]).groupBy("rule").agg(F.max(F.struct("first", "verdict")).alias("best")).select("rule", "best.*")

    addresses = pages.select(F.col(key).alias("id"), F.col(url).cast("string").alias("url"))
    host, path = host_and_path(F.col("url"))
    words = F.regexp_extract_all("address", F.lit(f"([{LETTERS}]+)"), F.lit(1))
    entries = addresses.withColumn("address", F.concat(host, path)).select(
        "id", "url", "address", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), words))).alias("word")
    )
    index = indexed(saved(every, "rules"), entries.select("word"))
    fits = entries.join(index, "word").withColumn("expression", expression(F.col("rule"))).where(F.expr("address rlike expression"))
    fitting = F.struct("first", F.length("rule").alias("length"), "rule", "verdict")
    # Grouping adds up each page's rows here and those of its rules, before anything is shuffled.
    found = addresses.select("id", "url", F.lit(1).alias("rows"), F.lit(None).cast("struct<first:int,length:int,rule:string,verdict:string>").alias("fit"))
    found = found.unionAll(fits.select("id", "url", F.lit(0).alias("rows"), fitting.alias("fit")))
    found = found.groupBy("id", "url").agg(F.sum("rows").cast("int").alias("rows"), F.max("fit").alias("fit"))
    by_rule = F.col("fit.first") == 1
    return found.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        F.col("id").alias(key), host.alias("host"), path.alias("path"), F.when(by_rule, F.col("fit.rule")).alias("rule"),
        F.coalesce("fit.verdict", F.lit(ALLOW)).alias("verdict"), F.when(~by_rule, F.col("fit.rule")).alias("other"),
    )
