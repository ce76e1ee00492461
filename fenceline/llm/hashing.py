"""Vectorised hashes of words and byte strings in Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa

# An odd multiplier has an inverse modulo 2^64, which lets a hash be cut out of a running sum.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# White space is a blank or one of the bytes 9 to 13; A-Z become a-z. No other byte changes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Words of this many bytes or more get a cryptographic hash: long ones can be built to share a polynomial hash.
LONG_WORD = 64
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for ``i < size``."""
    return _powers(base, 1 << max(16, int(size - 1).bit_length()))[:size]


def text_blocks(batches: Iterator[pa.RecordBatch], size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Batches with a ``text`` column, cut so that the texts of a block have about ``size`` bytes."""
    for batch in batches:
        ends = utf8(batch["text"])[1][1:]
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size)))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column in one array, and where each text starts (one more than texts)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class RunningHash:
    """Polynomial hashes of any byte ranges of one array."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data) or 1)[:len(data)], out=self.sums[1:])
        self._back = powers(INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A well-mixed hash of each range ``[start, end)``."""
        return mix((self.sums[ends] - self.sums[starts]) * self._back[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words of a text column, and where each text's words start."""
    data, offsets = utf8(texts)
    space = IS_SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    first[offsets[:-1][offsets[:-1] < len(data)]] = ~space[offsets[:-1][offsets[:-1] < len(data)]]
    last = ~space
    last[:-1] &= space[1:]
    ends = offsets[1:][offsets[1:] > 0] - 1
    last[ends] = ~space[ends]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    lower = LOWER[data]
    hashes = RunningHash(lower).of(starts, stops)
    for i in np.flatnonzero(stops - starts >= LONG_WORD):
        hashes[i] = int.from_bytes(blake2b(lower[starts[i]:stops[i]], digest_size=8).digest(), "little")
    return hashes, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of all runs of ``size`` words, sorted; of the whole sequence if it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(3) + words[i:len(words) - size + 1 + i])
    return np.unique(out)
