"""From raw documents to training sequences, in five stages that each read what the one before has written.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

A stage is a function of the session, the documents and the data folder. All but the last return documents with the same
columns. Documents with a null doc_id are never dropped as near copies or for their language. Where a doc_id repeats, each
of its documents is judged by its own text, so one of equal documents stays, and all that differ.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.languages import UNKNOWN, told_languages
from loglake.llm.mixing import mixed
from loglake.llm.near_texts import near_text_groups
from loglake.llm.packing import packed_sequences
from loglake.llm.personal_data import personal_data, redacted
from loglake.llm.queries import SEQUENCE, tokenizer_file
from loglake.llm.tables import saved, temporary_tables
from loglake.operators.store import delete_tree
from loglake.session import scratch_dir
from loglake.sources.tables import read_table

#: Stands for a document within a stage, as a doc_id may repeat: a hash of both it and the text.
DOCUMENT = "_document"


def hashed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(DOCUMENT, F.xxhash64("doc_id", "text"))


def keep_told_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language: without a letter, or without anything that a learned language is known to use."""
    own = hashed(docs)
    languages = docs.where("lang is not null and text is not null").select("lang").distinct().count()
    told = told_languages(own.where("doc_id is not null"), F.lit(False), key=DOCUMENT)
    unsure = (F.col("score") * languages < 1 + 1e-9) & F.lit(languages > 1)  # all languages are equally likely
    return own.join(told.where((F.col("lang_pred") == UNKNOWN) | unsure), DOCUMENT, "left_anti").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the one with the lowest doc_id of all documents that share 80% of their five-word shingles."""
    own = hashed(docs)
    named = own.where("doc_id is not null")
    rows = saved(named.groupBy(DOCUMENT).agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows")), "rows")
    groups = saved(near_text_groups(named, percent=80, width=5, key=DOCUMENT).distinct().join(rows, DOCUMENT), "near_copies")
    first = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", DOCUMENT)).alias("first"))
    dropped = groups.select(DOCUMENT).join(first.select(f"first.{DOCUMENT}"), DOCUMENT, "left_anti")
    repeated = rows.where("rows > 1").select(DOCUMENT)
    kept = own.join(saved(dropped.unionAll(repeated), "dropped"), DOCUMENT, "left_anti")
    # Rows that repeat both doc_id and text are few, if any; one of each stays.
    once = own.join(repeated.join(dropped, DOCUMENT, "left_anti"), DOCUMENT, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionAll(once).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    own = hashed(docs)
    found = personal_data(own, key=DOCUMENT).where(F.size("spans") > 0)
    found = saved(found.select(DOCUMENT, F.col("spans").alias("_spans")).dropDuplicates([DOCUMENT]), "redactions")
    text = F.when(F.col("_spans").isNotNull(), redacted(F.col("text"), F.col("_spans"))).otherwise(F.col("text"))
    cleaned = own.join(found, DOCUMENT, "left").withColumn("text", text)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents of each source in proportion to its weight, some twice."""
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and pack: where each piece lies in which sequence."""
    return packed_sequences(docs, tokenizer_file(), SEQUENCE)


STAGES = [
    ("tell languages", keep_told_languages),
    ("drop near copies", keep_one_of_near_copies),
    ("redact personal data", redact_personal_data),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder.

    What each returns is written in the session's checkpoint folder, and removed once the next one is done with it.
    """
    docs = read_table(spark, data_dir, "documents")
    last = None
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "_"))
        with temporary_tables(spark):
            result = stage(spark, docs, data_dir)
            result.write.parquet(path)
        if last:
            delete_tree(spark, last)
        docs, last = spark.read.schema(result.schema).parquet(path), path
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
