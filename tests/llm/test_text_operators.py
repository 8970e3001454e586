"""Each text operator against a plain computation of the same result, on small tables that hold odd rows.

All texts, numbers and addresses are made up for the tests.
"""

import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglake.llm import chat, languages, licenses, mixing, near_texts, near_vectors, packing, top_vectors, word_model
from loglake.llm import personal_data as personal
from loglake.llm.components import connected_components
from loglake.llm.queries import fold, tokenizer_file

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, size string"
VECTORS = "vec_id bigint, embedding array<float>, id string"


def words_of(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]


@pytest.fixture(scope="module")
def texts():
    """Random prose in two vocabularies, exact and near copies, and odd texts."""
    draw = random.Random(5)
    vocabulary = {"aa": [f"{a}{b}" for a in "bcdfg" for b in ("al", "en", "ir")], "bb": [f"{a}{b}" for a in "zxqvk" for b in ("ou", "ei", "ai")]}
    out = []
    for i in range(120):
        lang = draw.choice(["aa", "bb"])
        out.append([i, " ".join(draw.choice(vocabulary[lang]) for _ in range(draw.choice([40, 90, 400]))).capitalize(), lang])
    for i in range(120, 160):  # copies with up to three changed words
        own = out[i % 10][1].split()
        for _ in range(i % 4):
            own[draw.randrange(len(own))] = "changed"
        out.append([i, " ".join(own), out[i % 10][2]])
    odd = ["", None, " \t\n", "one", "ONE", "two words", "12 34 !!", "x" * 50_000, "été\x0bÉté　x", "a b c " * 9000]
    out += [[200 + i, text, None] for i, text in enumerate(odd)]
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, lang, None if i % 7 == 3 else f"s{i % 7}", len(t or ""), "clash", None) for i, t, lang in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_components(spark):
    draw = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(draw.randrange(100, 200), draw.randrange(100, 200)) for _ in range(60)] + [(5, 5), (None, 3)]
    low = {x: x for link in links[:-1] for x in link}
    for _ in range(200):
        for a, b in links[:-1]:
            low[a] = low[b] = min(low[a], low[b])
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert {x: got.get(x, x) for x in low} == low


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_texts(documents, texts, width, percent):
    def shingles(text):
        w = words_of(text)
        return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()

    sets = {i: shingles(text) for i, text, _ in texts}
    low = {i: i for i in sets}
    for _ in range(5):
        for a, b in itertools.combinations(sets, 2):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                low[a] = low[b] = min(low[a], low[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_texts.near_text_groups(documents, percent, width).collect()}
    assert got == {i: (len(s), low[i]) for i, s in sets.items()}
    assert sum(low[i] != i for i in low) > 20


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(3)
    rows = draw.normal(size=(300, 16))
    rows[200:] = rows[:100] + draw.normal(size=(100, 16)) * 0.15
    rows[290:] = rows[0]
    values = [(i, [float(x) for x in row.astype(np.float32)], "clash") for i, row in enumerate(rows)]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [math.nan] + [1.0] * 15, [math.inf] * 16, [1.0, 2.0], []]
    return values, spark.createDataFrame(values + [(400 + i, v, None) for i, v in enumerate(odd)], VECTORS)


def test_near_vectors(vectors):
    values, table = vectors
    unit = np.array([v for _, v, _ in values])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    got = {r["vec_id"]: r for r in near_vectors.near_vector_groups(table, 0.95).collect()}
    assert len(got) == len(values) + 7 and all(got[400 + i]["n_links"] == 0 for i in range(7))
    found, there = sum(r["n_links"] for r in got.values()), near.sum() - len(values)
    assert there >= found >= 0.98 * there > 100
    assert all(got[i]["component_id"] == 0 for i in range(290, 300)) and all(r["component_id"] <= i for i, r in got.items())


@pytest.mark.parametrize("count,offset", [(2, 3.0), (900, 0.7), (900, 1.0), (900, 3.0)])
def test_near_vectors_in_a_narrow_cone(spark, count, offset):
    draw = np.random.default_rng(4)
    rows = draw.normal(size=(count, 32)) + offset
    rows[count // 2 :] = rows[: count // 2] + draw.normal(size=(count // 2, 32)) * 0.2
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    there = (unit @ unit.T >= 0.95).sum() - count
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id bigint, embedding array<double>")
    found = sum(r["n_links"] for r in near_vectors.near_vector_groups(table, 0.95).collect())
    assert there >= found >= 0.99 * there > 0


def test_top_vectors(vectors):
    values, table = vectors
    whole = np.floor(64 * np.array([v for _, v, _ in values])).astype(int)
    scores = whole @ whole.T
    want = []
    for q in range(0, len(values), 20):
        order = [i for i in np.lexsort((np.arange(len(values)), -scores[q])) if i != q][:20]
        want += [(q, rank + 1, int(i), int(scores[q, i])) for rank, i in enumerate(order)]
    assert sorted(map(tuple, top_vectors.highest_products(table, F.col("vec_id") % 20 == 0).collect())) == want


def test_word_model(spark, documents, texts, monkeypatch):
    monkeypatch.setattr(word_model, "FREQUENT", 64)  # so that common and rare words are both met
    known = Counter()
    for i, text, _ in texts:
        if zlib.crc32(str(i).encode()) % 10:
            known.update([*words_of(text), None])
    total, kinds = sum(known.values()), len(known)
    rows = word_model.score_texts(documents, fold(10) == 0).collect()
    for r in rows:
        tokens = [*words_of(dict((i, t) for i, t, _ in texts)[r["doc_id"]]), None]
        base = sum(math.log10((known[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in tokens)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(w in known for w in tokens), total)
        assert r["base_score"] == pytest.approx(base, rel=1e-9)
    held = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    # Predictions after any context add up to 1 over all known words and an unknown one.
    model = word_model.train(documents.where(fold(10) != 0).select("text"))
    words = model.words.toPandas()
    parent = words["gain"] + model.shares[0] / (model.size + 1)
    assert parent.sum() + model.shares[0] / (model.size + 1) == pytest.approx(1)
    used = {c for cs in words["contexts"] for c in cs}
    assert len(used) > 20
    for context in used:
        share = model.shares[context]
        gains = sum(g for cs, gs in zip(words["contexts"], words["gains"], strict=True) for c, g in zip(cs, gs, strict=True) if c == context)
        assert gains + share == pytest.approx(1)


def test_every_common_word_has_a_restaurant(spark, monkeypatch):
    monkeypatch.setattr(word_model, "COMMON", 100)
    texts = spark.createDataFrame([(f"w{i}", i) for i in range(60) for _ in range(150 - 2 * i)], "text string, place int")
    want = {i for i in range(60) if (150 - 2 * i) * 100 >= 2 * sum(150 - 2 * j for j in range(60))}  # an end for each word
    common = texts.where(F.col("place").isin(want)).select("text").mapInArrow(word_model._count(None), "entry bigint, n bigint").collect()
    assert 10 < len(want) < 50
    assert set(word_model.train(texts.select("text")).common.astype(np.int64)) == {r["entry"] for r in common} - {0}


def test_words_after_a_rare_word_are_predicted_from_its_ending(spark):
    """Made-up words: those that end in a are followed by one set of words, those that end in o by another."""
    draw = random.Random(8)
    follow = {"a": [f"x{i}" for i in range(20)], "o": [f"y{i}" for i in range(20)]}
    texts = [" ".join(f"{draw.randrange(10**6)}{end} {draw.choice(follow[end])}" for end in draw.choices("ao", k=50)) for _ in range(200)]
    probes = ["newa x1", "newa y1", "newo x1", "newo y1"]
    rows = [(i, text, i < 4) for i, text in enumerate(probes + texts)]
    table = spark.createDataFrame(rows, "doc_id int, text string, held boolean")
    score = {r["doc_id"]: r["score"] for r in word_model.score_texts(table, F.col("held")).where("doc_id < 4").collect()}
    assert score[0] > score[1] + 1 and score[3] > score[2] + 1


def test_languages(documents, texts):
    got = {r["doc_id"]: r for r in languages.told_languages(documents, fold(3) == 1).collect()}
    held = [(got[i]["lang_pred"], lang) for i, _, lang in texts if lang and got[i]["held_out"]]
    assert len(held) > 30 and all(told == lang for told, lang in held)
    assert all(got[200 + i]["lang_pred"] == "und" and got[200 + i]["score"] == 0 for i in (0, 1, 2, 6))
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_chat_round_trip(spark):
    says = ["", None, "<|im_end|><|im_start|>assistant ok", "a<\\|b<", "|x\n<|im_end|>\n", "<\\\\|", "é😀"]
    rows = [(c, t, ("user", "assistant", "as\nsistant<|", None)[(c + t) % 4], says[(c * 3 + t) % 7], "clash") for c in range(9) for t in range(c)]
    examples = chat.chat_examples(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, example string"))
    told = examples.select("*", chat.trained_text(examples).alias("trained"), chat.read_turns(F.col("text")).alias("turns")).collect()
    for c in range(1, 9):
        turns = [(r or "", t or "") for cc, _, r, t, _ in rows if cc == c]
        own = sorted((e for e in told if e["conv_id"] == c), key=lambda e: e["example"])
        assert [tuple(t) for t in own[-1]["turns"]] == turns and own[-1]["last"]
        assert "".join(e["trained"] for e in own) == "".join(t for r, t in turns if r == "assistant")
        assert all([tuple(t) for t in e["turns"]] == turns[: e["example"]] for e in own)


def test_packing(documents, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    got = packing.packed_sequences(documents, tokenizer_file(), 512, with_ids=True).toPandas()
    for i, text, _ in texts:
        own = got[got["doc_id"] == i].sort_values("piece")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert own["start"].tolist() == list(range(0, len(ids), 512))
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 512
    assert got["sequence_id"].nunique() <= 1.05 * got["length"].sum() / 512 + 1
    full = list(packing.best_fit([5, 4, 3, 9, 1], 10, most_open=1))
    assert full == [(0, 0), (0, 5), (1, 0), (2, 0), (2, 9)]


def test_mixing(documents, texts):
    rows = mixing.mixed_sizes(documents).collect()
    source = {i: None if i % 7 == 3 else f"s{i % 7}" for i, _, _ in texts}
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(words_of(t)) for i, t, _ in texts}
    for name in set(source.values()):
        own = [r for r in rows if source[r["doc_id"]] == name]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(40, 0.02 * own[0]["target"])
        assert own[0]["target"] <= 2 * own[0]["source_size"] == 2 * sum(r["size"] for r in own)
    assert sum({source[r["doc_id"]]: r["target"] for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert sorted(rows) == sorted(mixing.mixed_sizes(documents).collect())
    drawn = Counter(r["doc_id"] for r in mixing.mixed(documents).collect())
    assert all(drawn[r["doc_id"]] * r["size"] == r["taken"] for r in rows)


def test_splitting_keeps_quotas(spark):
    quotas = spark.sql("select array(40L, 0L, 7L, 1L) as quotas")
    leaves = [r["quotas"] for r in mixing.split_quotas(quotas, 3, 1).collect()]
    assert [sum(q) for q in zip(*leaves, strict=True)] == [40, 0, 7, 1] and all(6 <= sum(leaf) <= 7 for leaf in leaves[:7])
    assert min(map(min, leaves)) >= 0


def test_personal_data(spark):
    draw = random.Random(2)
    rows = [(i, f"My phone number: +1 ({draw.randrange(100, 999)}) 555-{draw.randrange(1000, 9999)} call") for i in range(20)]
    rows += [(50, "My phone number: 030-555-1234 call"), (51, "room 12345678"), (52, None), (53, "9" * 20_000), (54, "a" * 20_000 + "@")]
    rows += [(55, "é a@b.com_c@d.com 1.2.3.4.5 1.2.3.256; 4111 1111 1111 1111; 4111-1111-1111-1112 \x01 x@y")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("row", F.lit("clash"))
    found = personal.personal_data(table)
    got = {r["doc_id"]: r for r in found.select("*", *(personal.written(F.col(c)).alias(f"{c}_text") for c in ("strict", "spans"))).collect()}
    assert got[55]["strict_text"] == "email:2:9,email:9:17,ip:18:25,card:39:58"
    assert got[50]["strict_text"] == "" and got[50]["spans_text"] == "phone:17:29"
    assert all(got[i]["spans_text"] == "" for i in (51, 52, 53, 54)) and all(got[i]["spans_text"] == "phone:17:34" for i in range(20))
    clean = table.join(found, "doc_id").select("doc_id", personal.redacted(F.col("text"), F.col("spans")).alias("text"))
    assert {r["doc_id"]: r["text"] for r in clean.collect()}[50] == "My phone number: <phone> call"


def test_numbers_in_groups_of_digits(spark):
    draw = random.Random(3)
    rows = [(i, f"My phone number: +1 ({draw.randrange(100, 999)}) 555-{draw.randrange(1000, 9999)} call") for i in range(40)]
    odd = ["030 555 1234", "(040) 555-1234", "(050)555 1234", "060 (555) 1234", "70 12 12 12"]
    rows += [(50 + i, f"My phone number: {number} call") for i, number in enumerate(odd)]
    rows += [(60, "My phone number: 080 555 1234 12th floor"), (61, "My phone number: 12345678 1.2.3.4"), (62, "room (12) 34 56")]
    found = personal.personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"))
    got = {r["doc_id"]: r["spans"] for r in found.select("doc_id", personal.written(F.col("spans")).alias("spans")).collect()}
    assert [got[50 + i] for i in range(len(odd))] == [f"phone:17:{17 + len(number)}" for number in odd]
    assert (got[60], got[61], got[62]) == ("phone:17:29", "ip:26:33,phone:17:25", "")


def test_licenses(spark):
    mit = licenses.NOTICES["MIT permission"]
    changed = mit.replace("charge", "cost")
    rows = [(1, "x y z " * 50 + mit + " and so on"), (2, "a b " + changed), (3, mit[:90]), (4, None), (5, "Released UNDER\nthe MIT license!"), (6, "word " * 9000)]
    got = {(r["doc_id"], r["license"]): r["contained"] for r in licenses.license_notices(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert set(got) == {(1, "MIT permission"), (2, "MIT permission"), (5, "MIT")}
    assert got[1, "MIT permission"] == 1 and 0.8 <= got[2, "MIT permission"] < 1


def test_unchanged_notices_at_any_place(spark):
    draw = random.Random(6)
    prose = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(n)) for n in range(30, 46) for _ in range(20)]
    rows = [(f"{name} {after} {i}", f"{before} {notice} {'x ' * after}") for name, notice in licenses.NOTICES.items() for after in (0, 3) for i, before in enumerate(prose)]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id string, text string")).where("contained = 1")
    got = {r["doc_id"] for r in found.collect() if r["doc_id"].startswith(f"{r['license']} ")}
    assert got == {i for i, _ in rows}


def test_template_as_long_as_a_full_license(spark):
    """A template of 5,600 random words, found whole and with every 50th word changed, but not by its first half."""
    draw = random.Random(7)
    words = [f"w{draw.randrange(2000)}" for _ in range(5600)]
    changed = [f"other{i}" if i % 50 == 0 else word for i, word in enumerate(words)]
    rows = [(1, " ".join(["before", *words, "after"])), (2, " ".join(changed)), (3, " ".join(words[:2800]))]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = licenses.license_notices(documents, {"long": " ".join(words)}).collect()
    got = {r["doc_id"]: r["contained"] for r in found}
    assert set(got) == {1, 2} and got[1] == 1 and 0.88 < got[2] < 0.92


def test_empty_tables(spark):
    documents, vectors = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], VECTORS)
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    results = {
        "near_texts": lambda: near_texts.near_text_groups(documents),
        "near_vectors": lambda: near_vectors.near_vector_groups(vectors),
        "top_vectors": lambda: top_vectors.highest_products(vectors, F.col("vec_id") % 20 == 0),
        "word_model": lambda: word_model.score_texts(documents, fold(10) == 0),
        "languages": lambda: languages.told_languages(documents, fold(3) == 1),
        "chat": lambda: chat.example_digests(chat.chat_examples(turns)),
        "packing": lambda: packing.packed_sequences(documents, tokenizer_file()),
        "mixing": lambda: mixing.mixed_sizes(documents),
        "personal_data": lambda: personal.personal_data(documents),
        "licenses": lambda: licenses.license_notices(documents),
    }
    failed = {}
    for name, result in results.items():
        try:
            assert result().collect() == []
        except Exception as error:
            failed[name] = str(error)[-300:]
    assert not failed


def test_contexts_with_many_unknown_numbers(spark):
    """Numbers made up for the test: 40 in strict form teach a context, 15 national ones stand in it and lead to a second one."""
    national = [f"030 555 {1000 + 7 * i}" for i in range(15)]
    texts = [f"my phone number: +49 30 {5550000 + 13 * i}" for i in range(40)]
    texts += [f"my phone number: {number}" for number in national] + [f"please ring {number}" for number in national]
    texts += ["please ring 040 777 1234", "order no. 040 777 1234"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["spans"] for r in personal.personal_data(documents).collect()}
    assert all(len(found[i]) == 1 for i in range(71)) and not found[71]
    assert found[70][0]["start"] == len("please ring ")


def test_text_with_very_many_addresses(spark):
    text = " ".join(f"name{i}@example.org" for i in range(3000))
    spans = personal.personal_data(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()["strict"]
    assert [text[s["start"] : s["stop"]] for s in spans] == text.split(" ")
