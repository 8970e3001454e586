"""Vectorised word hashing: the words of a batch of texts as 64-bit numbers, without a Python object for each word.

A word is a run of characters other than ASCII white space (space and 0x09 to 0x0D), with A-Z lowered. Its number is a
polynomial hash of its bytes over the integers modulo 2**64, finished with a bit mixer. Two different words get the same
number with a chance of about 2**-60; callers that compare sets of words or shingles accept that chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in pieces of about this many bytes, so that temporary arrays stay small; one text is never split.
PIECE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def seeds(n: int, salt: int) -> np.ndarray:
    """n fixed odd 64-bit numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * BASE + np.uint64(salt)) | np.uint64(1)


BYTES = np.arange(256)
#: Bytes between words: ASCII white space.
WHITE_SPACE = (BYTES == 32) | ((BYTES >= 9) & (BYTES <= 13))
#: A number for each byte, and the same with A-Z as a-z.
CASED = seeds(256, 1)
LOWERED = CASED[np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES)]


class Powers(dict):
    """Powers of the hash's base and of its inverse, for positions below a size. Computed in each task, never sent to it."""

    def __missing__(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        steps = np.full((2, size), [[BASE], [INVERSE]], np.uint64)
        steps[:, 0] = 1
        self[size] = tuple(np.multiply.accumulate(steps, axis=1))
        return self[size]

    def __reduce__(self) -> tuple:
        return Powers, ()


POWERS = Powers()


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: the first one's index, their bytes, and where each starts and the last ends. Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def find_words(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and stops in the texts that bounds cuts data into; between marks the bytes of no word."""
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = ~between[data]
    cut = np.zeros(len(data) + 1, bool)  # a text starts here
    cut[bounds] = True
    return np.flatnonzero(word[1:] & (~word[:-1] | cut)), np.flatnonzero(word[:-1] & (~word[1:] | cut))


def running_hash(data: np.ndarray, numbers: np.ndarray = LOWERED) -> np.ndarray:
    """Sums from which hash_ranges takes the number of any range of data."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(numbers[data] * POWERS[_room(len(data))][0][: len(data)], out=total[1:])
    return total


def hash_ranges(total: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The number of each range of bytes, whatever its place."""
    down = POWERS[_room(len(total) - 1)][1]
    return mix((total[stops] - total[starts]) * down[starts] + (stops - starts).astype(np.uint64))


def _room(size: int) -> int:
    return max(PIECE_BYTES, 1 << size.bit_length())


def hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each word in the texts that bounds cuts data into, and how many words come before each text."""
    starts, stops = find_words(data, bounds)
    return hash_ranges(running_hash(data), starts, stops), np.searchsorted(starts, bounds)


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct numbers of its runs of width words; a shorter text is one run, an empty one none."""
    weights = seeds(width, 2)
    runs = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        runs += hashes[k : k + len(runs)] * weights[k]
    runs = mix(runs)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= width:
            own = np.sort(runs[a : b - width + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            yield mix((hashes[a:b] * weights[: b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield runs[:0]
