"""Vectorised word hashing over Arrow string columns.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z.  Words become 64-bit hashes,
computed for a whole slice of documents at once with prefix sums, so no Python
loop runs per word.  Equal words always hash alike; two different words share
a hash with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit key over all its bits (one-to-one)."""
    x = np.asarray(x, dtype=U64)
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _byte_codes() -> np.ndarray:
    lower = np.arange(256)
    lower[65:91] += 32
    return mix(lower.astype(U64) + U64(0x51ED27))


BYTE_CODES = _byte_codes()
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=2)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(1 << bits, _BASE, dtype=U64), np.full(1 << bits, _BASE_INVERSE, dtype=U64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class Words:
    """The words of some documents: ``hashes`` of all, ``offsets`` of each document's first."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.byte_offsets = data, offsets
        n = len(data)
        if n == 0:
            self.starts = self.ends = np.zeros(0, dtype=np.int64)
            self.hashes = np.zeros(0, dtype=U64)
            self.offsets = np.zeros(len(offsets), dtype=np.int64)
            return
        letter = ~IS_SPACE[data]
        edge = np.zeros(n + 1, dtype=bool)
        edge[offsets] = True
        before, after = edge[:-1].copy(), edge[1:].copy()
        before[1:] |= ~letter[:-1]
        after[:-1] |= ~letter[1:]
        self.starts = np.flatnonzero(letter & before)
        self.ends = np.flatnonzero(letter & after) + 1
        self.hashes = self.spans(self.starts, self.ends)
        self.offsets = np.searchsorted(self.starts, offsets)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges; equal ranges hash alike wherever they stand."""
        up, down = powers(max(21, len(self.data).bit_length()))
        sums = np.zeros(len(self.data) + 1, dtype=U64)
        np.cumsum(BYTE_CODES[self.data] * up[:len(self.data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * down[starts])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.offsets[i]:self.offsets[i + 1]]


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; NULL counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if len(texts) == 0 or texts.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """``(first row, last row + 1, words)`` for slices of about ``slice_bytes`` of text.

    Slices bound the working memory; a text longer than a slice forms its own.
    """
    data, offsets = string_buffers(texts)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), rows)
        part = data[offsets[row]:offsets[end]]
        yield row, end, Words(part, offsets[row:end + 1] - offsets[row])
        row = end


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; a shorter text is one shingle."""
    if len(words) == 0:
        return words
    width = min(size, len(words))
    total = mix(np.full(len(words) - width + 1, width, dtype=U64))
    for k in range(width):
        total = (total ^ words[k:len(words) - width + 1 + k]) * U64(0xFF51AFD7ED558CCD)
        total ^= total >> U64(32)
    return np.unique(total)
