"""The stages of the corpus pipeline on documents that repeat a doc_id. All texts and addresses are made up for the tests."""

import os
import random

import corpus_pipeline
from loglake.session import checkpoint_root


def test_repeated_ids(spark):
    draw = random.Random(7)

    def prose(words):
        return " ".join(draw.choice("bcdfg") + draw.choice(["al", "en", "ir"]) + draw.choice("bcdfg") for _ in range(words))

    same, clean, private = prose(60), prose(60), f"{prose(30)} a.b@example.org {prose(30)}"
    rows = [(i, prose(60)) for i in range(10, 40)] + [(1, same)] * 3 + [(2, clean), (2, private), (3, same), (None, same), (None, private)]
    docs = spark.createDataFrame(
        [(i, text, "aa", "s", len(text)) for i, text in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint"
    ).repartition(4)
    columns = docs.columns
    stages = dict(corpus_pipeline.STAGES)
    for name in ("tell languages", "drop near copies", "redact personal data"):
        docs = corpus_pipeline.saved(stages[name](spark, docs, ""), "documents")
        assert docs.columns == columns
    hidden = private.replace("a.b@example.org", "<email>")
    got = [(r["doc_id"], r["text"]) for r in docs.collect() if r["doc_id"] is None or r["doc_id"] < 10]
    assert sorted(got, key=str) == sorted([(1, same), (2, clean), (2, hidden), (None, same), (None, hidden)], key=str)
    assert docs.count() == 35 and docs.where("n_chars != length(text)").count() == 0
    docs = corpus_pipeline.saved(stages["mix sources"](spark, docs, ""), "documents")
    assert {r["text"] for r in docs.where("doc_id = 2").collect()} <= {clean, hidden}
    assert stages["pack sequences"](spark, docs, "").where("piece = 0").count() == docs.count()


def test_a_run_leaves_only_its_result(spark, tmp_path):
    """Odd documents through all stages: null, empty, without letters, short, of one very long word, and a clean pair of words."""
    draw = random.Random(8)
    prose = [" ".join(draw.choice("bcdfg") + draw.choice(["al", "en", "ir"]) for _ in range(60)) for _ in range(30)]
    odd = [None, "", "12 34 !!", "bal", "z" * 100_000, "bal cen"]
    rows = [(i, text, "ab"[i % 2], "s" if i % 3 else None, len(text or "")) for i, text in enumerate(prose + odd)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    before = set(os.listdir(checkpoint_root(spark)))
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert len(set(os.listdir(checkpoint_root(spark))) - before) == 1
    taken = {r["doc_id"] for r in got.collect()}
    assert not taken & {30, 31, 32} and len(taken) > 20
    kept = corpus_pipeline.keep_told_languages(spark, docs, "")
    assert {r["doc_id"] for r in kept.collect()} >= {*range(30), 33, 35}
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
