"""Pack tokenised texts into sequences of a fixed length, by bounded-space best fit.

Each text becomes its token ids and a separator. Texts longer than a sequence are cut into full sequences and a rest.
Pieces are dealt by a hash into shares of about ``SHARE``; a task packs a share longest piece first. It keeps at most
``OPEN`` sequences open, in a bitset keyed by their free space, so that the tightest fit for a piece is the lowest bit
at or above its length. When a piece fits nowhere and all are open, the fullest sequence closes. On texts of mixed
lengths this needs about 0.1% more sequences than full ones would.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.llm.tables import blobs, saved
from loglake.llm.words import CASED, LOWERED, find_words, hash_ranges, pieces, running_hash

SHARE = 3000
OPEN = 1024
SEPARATOR = 0
#: Distinct words whose ids a task remembers before it starts over.
REMEMBERED = 1_000_000


def byte_letters() -> list[str]:
    """The characters for bytes in byte-level vocabularies: printable ones stand for themselves, others follow 255."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordTokenizer:
    """Token ids of texts whose tokenizer never joins characters across white space, remembering words it has met.

    That holds for tokenizers that drop white space. ``path`` is a file of the tokenizers library. Latin words skip
    the parts of the tokenizer that cut and clean text, as nothing in them needs it.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # sorted
        self.rows = np.zeros(0, np.int64)  # where the ids of each key's word are
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)
        self.count = 0
        self.add([[SEPARATOR]])

    def add(self, words: list[list[int]]) -> None:
        """Append the ids of words; row 0 is the separator."""
        count = self.count
        ids = np.array([i for word in words for i in word], np.uint32)
        ends = np.cumsum([len(word) for word in words]) + (self.ends[count - 1] if count else 0)
        while len(self.ids) < ends[-1]:
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        while len(self.ends) < count + len(words):
            self.ends = np.concatenate((self.ends, np.zeros_like(self.ends)))
        self.ids[ends[-1] - len(ids) : ends[-1]] = ids
        self.ends[count : count + len(words)] = ends
        self.count += len(words)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where sorted keys are or belong, and which are there."""
        at = np.searchsorted(self.keys, keys)
        return at, self.keys[np.minimum(at, len(self.keys) - 1)] == keys if len(self.keys) else np.zeros(len(keys), bool)

    def encode_word(self, word: str) -> list[int]:
        plain = word.lower() if word.isascii() else unicodedata.normalize("NFC", word).lower()
        if plain.isalpha() and (plain.isascii() or max(plain) < "ɐ"):
            if not plain.isascii():
                plain = "".join(self.letters[b] for b in plain.encode())
            return [token.id for token in self.model.tokenize(plain)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts that bounds cuts data into, each with a separator, and where each text starts."""
        starts, stops = find_words(data, bounds)
        # Only words that hold a special token's string depend on the case of A-Z.
        numbers = CASED if b"<|" in data.tobytes() else LOWERED
        keys, first, word = np.unique(
            hash_ranges(running_hash(data, numbers), starts, stops), return_index=True, return_inverse=True
        )
        if len(self.keys) > REMEMBERED:
            self.forget()
        at, known = self.find(keys)
        fresh = first[~known]
        if len(fresh):
            rows = np.arange(self.count, self.count + len(fresh))
            self.add([self.encode_word(data[starts[i] : stops[i]].tobytes().decode("utf-8", "replace")) for i in fresh])
            self.keys, self.rows = (np.insert(old, at[~known], new) for old, new in ((self.keys, keys[~known]), (self.rows, rows)))
        rows = self.rows[self.find(keys)[0]][word]
        before = np.searchsorted(starts, bounds)  # words before each text
        rows = np.insert(rows, before[1:], 0)
        lengths = np.diff(self.ends[: self.count], prepend=0)[rows]
        total = np.concatenate(([0], np.cumsum(lengths)))
        shift = self.ends[rows] - total[1:]
        ids = self.ids[np.repeat(shift, lengths) + np.arange(total[-1])]
        return ids, total[before + np.arange(len(bounds))]


def _tokenise(path: str, size: int, with_ids: bool):
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(path)
        for batch in batches:
            for first, data, bounds in pieces(batch.column(1)):
                ids, starts = tokenizer.encode(data, bounds)
                lengths = np.diff(starts)
                counts = -(-lengths // size)
                owner = np.repeat(np.arange(len(lengths)), counts)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                length = np.minimum(size, lengths[owner] - piece * size)
                parts = [ids[a : a + n].astype("<u4").tobytes() for a, n in zip(starts[owner] + piece * size, length, strict=True)]
                columns = [
                    batch.column(0).take(pa.array(first + owner)),
                    *(pa.array(c) for c in (piece.astype(np.int32), piece * size, length)),
                    pa.array([zlib.crc32(part) for part in parts], pa.int64()),
                    blobs(parts if with_ids else [None] * len(parts)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32", "ids"])
            pa.default_memory_pool().release_unused()

    return tokenise


def best_fit(lengths: Iterable[int], size: int, most_open: int = OPEN) -> Iterator[tuple[int, int]]:
    """For each length, none above size, the sequence it goes to and the place there."""
    free_spaces = 0  # bit n: an open sequence has n places free
    at: dict[int, list[int]] = {}
    opened = is_open = 0
    for length in lengths:
        fitting = free_spaces >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
        else:
            if is_open == most_open:
                fullest = (free_spaces & -free_spaces).bit_length() - 1
                at[fullest].pop()
                free_spaces ^= (not at[fullest]) << fullest
                is_open -= 1
            free = size
            at.setdefault(free, []).append(opened)
            free_spaces |= 1 << free
            opened += 1
            is_open += 1
        sequence = at[free].pop()
        free_spaces ^= (not at[free]) << free
        yield sequence, size - free
        free -= length
        if free:
            at.setdefault(free, []).append(sequence)
            free_spaces |= 1 << free
        else:
            is_open -= 1


def _pack(size: int):
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "id", "copy", "piece"], ascending=[False, True, True, True], ignore_index=True)
        places = np.array(list(best_fit(rows["length"].tolist(), size)), np.int64).reshape(-1, 2)
        return rows.assign(sequence_id=rows["share"] * 2**32 + places[:, 0], offset=places[:, 1]).drop(columns="share")

    return pack


def packed_sequences(
    documents: DataFrame, tokenizer: str, size: int = 2048, with_ids: bool = False, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """One row for each piece of a text: where it lies in its text and in its sequence.

    Columns: the key, ``piece`` from 0, ``start`` (ids before it in its text), ``length``, ``ids_crc32`` of its ids as
    little-endian 32-bit numbers, these bytes as ``ids`` if ``with_ids``, ``sequence_id`` and ``offset``. The pieces of
    a sequence lie in it without gaps from 0. A null or empty text is one separator. Rows that repeat a key are packed
    each for itself; null keys are kept. Other columns are not looked at. ``tokenizer`` is a file of the tokenizers
    library that executors can read.
    """
    source = documents.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    schema = "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"
    cut = source.mapInArrow(_tokenise(tokenizer, size, with_ids), schema)
    cut = saved((cut if with_ids else cut.drop("ids")).withColumn("copy", F.monotonically_increasing_id()), "pieces")
    shares = -(-cut.count() // SHARE) or 1
    place = cut.select("id", "piece", "copy", "length", F.pmod(F.xxhash64("copy"), F.lit(shares)).alias("share"))
    packed = place.groupBy("share").applyInPandas(
        _pack(size), "id bigint, piece int, copy bigint, length bigint, sequence_id bigint, offset bigint"
    )
    columns = ["piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    return cut.join(packed.select("copy", "sequence_id", "offset"), "copy").select(
        F.col("id").alias(key), *columns, "sequence_id", "offset"
    )
