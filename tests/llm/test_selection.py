"""Address rules, phrases and resampling against plain computations. All texts and addresses are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from loglake.llm import phrases, resampling, url_rules

DOCUMENTS = "doc_id bigint, text string, lang string, id string, score string, word string"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text)


RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"), (None, "block")]
URLS = {
    "http://example.org/es/1": ("example.org/es/", "block"),
    "HTTP://WWW.Example.ORG/es/": ("example.org/es/", "block"),
    "http://example.org/en/12?x#y": ("example.org/en/1", "block"),
    "http://example.org/en/2": ("org/", "allow"),
    "http://notexample.org/es/": ("org/", "allow"),
    "http://example.org": (None, "allow"),
    "http://org/": ("org/", "allow"),
    "http://a.com/FR/": (None, "allow"),
    "http://a.com/fr/?/de/": ("com/fr/", "allow"),
    "http://com.net/de/": (None, "allow"),
    "http://cheap-pills.example.net/a": (None, "block"),
    "http://caterpillars.example.net/pills/": (None, "allow"),
    "http://a.spam.org/": ("org/", "allow"),
    "http://a.b/x://c.org/": (None, "allow"),
    "a.org/en/": (None, "allow"),
    "": (None, "allow"),
    None: (None, "allow"),
    "http://é.com/de/é\nb#c": ("com/de/", "block"),
    "http://x.com/" + "de/" * 50_000: ("com/de/", "block"),
}


def test_address_rules(spark):
    rows = [(i, url, "clash", "clash") for i, url in enumerate(URLS)] + [(0, next(iter(URLS)), None, None), (None, "http://a.org/", None, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, rule string, word string").repartition(3)
    got = url_rules.judged(pages, RULES).collect()
    urls = dict(enumerate(URLS)) | {None: "http://a.org/"}
    wanted = URLS | {"http://a.org/": ("org/", "allow")}
    assert len(got) == len(rows) and Counter(r["page_id"] for r in got) == Counter(r[0] for r in rows)
    for r in got:
        url = urls[r["page_id"]] or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        host = re.match("[^/?#]*", rest).group()
        assert (r["rule"], r["verdict"]) == wanted[urls[r["page_id"]]], url[:80]
        assert (r["host"], r["path"]) == (lowered(host), re.match("[^?#]*", rest[len(host) :]).group())
    assert url_rules.judged(pages.limit(0), RULES).count() == 0


def test_address_patterns(spark):
    rules = [("a.b/*/c", "block"), ("(.+)/", "block"), ("^x^*/", "block"), ("*/zz", "block"), (r"q/\E", "block")]
    urls = ["http://a.b/1/c2", "http://a.b/1/2/c", "http://aab/", "http://(.+)/", "http://x-y/", "http://xy/", "http://k/zzz", r"http://q/\E1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r["page_id"]: r["rule"] for r in url_rules.judged(pages, rules, []).collect()}
    assert [got[i] for i in range(len(urls))] == ["a.b/*/c", None, None, "(.+)/", "^x^*/", None, "*/zz", r"q/\E"]
    index = url_rules.indexed(
        spark.createDataFrame([("aa.bb/cc", "block"), ("*dd*/", "block")], "rule string, verdict string"),
        spark.createDataFrame([("aa",), ("aa",), ("bb",), ("cc",)], "word string"),
    )
    assert {r["rule"]: r["word"] for r in index.collect()} == {"aa.bb/cc": "bb", "*dd*/": ""}


@pytest.fixture(scope="module")
def prose():
    """Texts in which some words like to stand together, and odd ones."""
    draw = random.Random(11)
    words = [f"{a}{b}" for a in "bcdfghklm" for b in ("al", "en", "ir", "ou")]
    fixed = [draw.sample(words, draw.choice([2, 3, 4, 5])) for _ in range(25)]
    out = []
    for i in range(400):
        text = []
        for _ in range(draw.choice([5, 20, 40])):
            text += draw.choice(fixed) if draw.random() < 0.5 else [draw.choice(words) for _ in range(3)]
            text[-1] += draw.choice(["", "", "", ",", ". ", "\n", "; "])
        out.append((i, " ".join(text).capitalize(), draw.choice(["aa", "aa", "bb", None])))
    odd = [None, "", " , .\n\t", "one", "ONE one\tOne oNe", "É é É é", "x " * 9000, "y" * 100_000]
    return out + [(500 + i, text, None) for i, text in enumerate(odd)] + [out[0]]


@pytest.mark.parametrize("top,least,swallowed", [(2000, 30, 80), (12, 5, 60), (60, 10, 80)])
def test_phrases(spark, prose, top, least, swallowed):
    counts = defaultdict(Counter)
    totals = Counter()
    for _, text, lang in prose:
        for piece in re.split("[.,;:!?\n-\r]", lowered(text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    want = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {
            p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * a >= swallowed * own[p[i:j]]
        }
        rows = []
        for p, a in found.items():
            if p not in inside:
                score, _, left, right = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        want += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top])]
    table = spark.createDataFrame([(*row, "clash", "clash", "clash") for row in prose], DOCUMENTS).repartition(3)
    got = phrases.strongest_phrases(table, top=top, least=least, swallowed=swallowed)
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 20


def test_phrases_of_nothing(spark):
    assert phrases.strongest_phrases(spark.createDataFrame([], DOCUMENTS)).count() == 0


@pytest.mark.parametrize("longest,percent", [(1, 10), (2, 35)])
def test_resampling(spark, prose, longest, percent):
    target = [t for _, t, lang in prose if lang == "bb"][:20] + [None]

    def features(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered(text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return [zlib.crc32(run.encode()) % 1000 for run in runs], len(words)

    own, wanted = (Counter(b for text in texts for b in features(text)[0]) for texts in ([t for _, t, _ in prose], target))
    s, t = sum(own.values()) + 1000, sum(wanted.values()) + 1000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((own[b] + 1) * t))) for b in range(1000)]
    rows, drawable = [], []
    for i, text, _ in prose:
        found, words = features(text)
        weight = sum(gain[b] for b in found)
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((i, len(found), weight, score))
        drawable += [(-score, i)] if words >= 20 else []
    drawn = sorted(drawable)[: len(drawable) * percent // 100]
    table = spark.createDataFrame([(*row, "clash", "clash", "clash") for row in prose], DOCUMENTS).repartition(3)
    texts = spark.createDataFrame([(text,) for text in target], "text string")
    got = resampling.resampled(table, texts, percent, longest, buckets=1000, seed=7).collect()
    assert sorted(tuple(r)[:4] for r in got) == sorted(rows)
    assert [(-r["score"], r["doc_id"]) for r in sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])] == drawn
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, len(drawn) + 1)) and len(drawn) > 20


def test_resampling_ties(spark):
    """Many copies of one row, also where the draw ends, null keys and tables without rows."""
    rows = [(5, "a " * 30)] * 50 + [(None, "b " * 30)] * 50 + [(7, "c")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    empty = spark.createDataFrame([], "text string")
    got = resampling.resampled(table, empty, percent=33).collect()
    assert len(got) == 101 and sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 34))
    assert resampling.resampled(table.limit(0), empty).count() == 0
