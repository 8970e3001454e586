"""The text operators applied to the tables of a data folder: ``documents``, ``embeddings``, ``pages`` and ``benchmark``.

Each function takes a session and the folder, works on the whole table and returns one row for each of its rows (or for each
find, piece or result), with digests of what the operators return in full.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm import (
    languages, licenses, mixing, near_texts, near_vectors, packing, phrases, resampling, top_vectors, url_rules, word_model,
)
from loglake.llm import personal_data as personal
from loglake.sources.tables import read_table

SEQUENCE = 2048
#: Sites of which it is settled whether to read them.
SITES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))


def tokenizer_file(folder: str | None = None) -> str:
    """The word-level tokenizer in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(folds: int, key: str = "doc_id") -> Column:
    """A lasting split of documents into folds, by the CRC-32 of their key's text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts and a digest of what is in a strict form, and all spans."""
    found = personal.personal_data(read_table(spark, data_dir, "documents"))
    counts = [
        F.size(F.filter("strict", _of_kind(place))).cast("bigint").alias(f"n_{kind}") for place, kind in enumerate(personal.KINDS)
    ]
    strict, spans = (personal.written(F.col(c)) for c in ("strict", "spans"))
    return found.select("doc_id", *counts, F.sha2(strict, 256).alias("base_sha256"), spans.alias("spans"))


def _of_kind(place: int):
    return lambda span: span["kind"] == place


def find_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in documents, one row for each document and license."""
    return licenses.license_notices(read_table(spark, data_dir, "documents"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a word model of nine tenths of them."""
    return word_model.score_texts(read_table(spark, data_dir, "documents"), fold(10) == 0)


def tell_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of them."""
    return languages.told_languages(read_table(spark, data_dir, "documents"), fold(3) == 1)


def group_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95; the first of each group is kept."""
    groups = near_vectors.near_vector_groups(read_table(spark, data_dir, "embeddings"), 0.95)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixing.mixed_sizes(read_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 2048 tokens."""
    return packing.packed_sequences(read_table(spark, data_dir, "documents"), tokenizer_file(), SEQUENCE)


def group_near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles; the first of each group is kept."""
    groups = near_texts.near_text_groups(read_table(spark, data_dir, "documents"), percent=85, width=3)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth embedding with all others."""
    return top_vectors.highest_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)


def judge_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be read, by their addresses."""
    return url_rules.judged(read_table(spark, data_dir, "pages"), SITES)


def find_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words in each language."""
    return phrases.strongest_phrases(read_table(spark, data_dir, "documents"), top=2000, least=30)


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of all documents, drawn so that their words are those of the benchmark."""
    documents, target = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return resampling.resampled(documents, target, percent=10, longest=1, buckets=10_000, least=20, seed=2024)
