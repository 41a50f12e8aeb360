"""Hashes of the words of a text column, computed on its bytes as a whole.

A word is a run of bytes other than 0x20 and 0x09-0x0D; A-Z count as a-z.
A word's hash is a polynomial of its bytes (modulo 2^64, then mixed), read off
one running sum over the column, so no word becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
SLICE_BYTES = 1_000_000


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(texts: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """The column in pieces of about ``most`` bytes (at least one text each), nulls as empty, with where each begins.

    Memory that Arrow keeps for later goes back after the last piece, as an idle worker would hold it on.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most)))
        yield at, texts.slice(at, to - at)
        at = to
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a large_string column without nulls, and the offsets at which texts start."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """The words of a column: where each starts and ends, their hashes, and each text's first word."""

    def __init__(self, texts: pa.Array, punctuation: bool = False) -> None:
        """``punctuation``: runs of ASCII punctuation are words of their own."""
        data, offsets = text_bytes(texts)
        upper = (data >= 65) & (data <= 90)
        data = data + upper.astype(np.uint8) * np.uint8(32)
        kind = np.ones(len(data), np.int8)
        if punctuation:
            kind[(data < 48) | ((data > 57) & (data < 65)) | ((data > 90) & (data < 97)) | ((data > 122) & (data < 128))] = 2
        kind[(data == 32) | ((data >= 9) & (data <= 13))] = 0
        begins = np.ones(len(data) + 1, bool)
        begins[1:-1] = kind[1:] != kind[:-1]
        begins[offsets] = True
        edge = np.flatnonzero(begins)
        full = kind[edge[:-1]] > 0
        self.start, self.end = edge[:-1][full], edge[1:][full]
        self.first = np.searchsorted(self.start, offsets)
        powers = np.multiply.accumulate(np.full(len(data) + 1, BASE)) if len(data) else np.ones(1, np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1])])
        self.back = np.multiply.accumulate(np.full(len(data) + 1, INVERSE))
        self.hashes = self._hash(self.end)

    def _hash(self, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[self.start]) * self.back[self.start])

    def prefixes(self, size: int) -> np.ndarray:
        """Hashes of each word's first ``size`` bytes."""
        return self._hash(np.minimum(self.start + size, self.end)) ^ np.uint64(size)

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words within a text, and each text's first; a shorter text is one run."""
        counts = np.diff(self.first)
        runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        first = np.concatenate([[0], np.cumsum(runs)])
        at = np.repeat(self.first[:-1] - first[:-1], runs) + np.arange(first[-1])
        last = np.repeat(self.first[1:], runs)
        out = np.zeros(first[-1], np.uint64)
        padded = np.concatenate([self.hashes, np.zeros(size, np.uint64)])
        for k in range(size):
            out = mix(out * BASE + np.where(at + k < last, padded[at + k], np.uint64(0)) + np.uint64(1))
        return out, first
