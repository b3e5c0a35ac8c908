"""Word hashes of whole Arrow text columns, computed on their byte buffers.

A word is a run of digits, letters and non-ASCII characters.  Each word gets
a 64-bit hash from one pass of array arithmetic over the column's bytes, so
no Python object is made per word.  Texts are taken in slices of a few
megabytes, which bounds memory; a single longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up, down = np.ones(length, np.uint64), np.ones(length, np.uint64)
    up[1:], down[1:] = _BASE, pow(_BASE, -1, 1 << 64)
    return np.cumprod(up), np.cumprod(down)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's offset in them; null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold at most ``limit`` bytes together, or a single text."""
    _, at = buffers(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(at, at[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last
        first = last


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word (one more at the end)."""
    data, at = buffers(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    word = _IS_WORD[data]
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    # A text's edge also parts words.
    edges = at[(at > 0) & (at < len(data))]
    starts[edges] = word[edges]
    ends[edges - 1] = word[edges - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    length = 1 << max(21, int(len(data)).bit_length())
    up, down = _powers(length)
    sums = _BYTE_VALUES[data]
    sums *= up[: len(data)]
    np.cumsum(sums, out=sums)
    before = np.where(first > 0, sums[first - 1], np.uint64(0))
    return mix((sums[last] - before) * down[first]), np.searchsorted(first, at).astype(np.int64)


def grams(hashes: np.ndarray, starts: np.ndarray, places: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words at ``places`` relative to each word, never across two texts.

    ``(0, 1)`` gives bigrams, ``(0, 2)`` skip-grams over one word.  Returns
    the hashes and the index of each text's first one.
    """
    reach = max(places)
    counts = np.maximum(np.diff(starts) - reach, 0)
    begins = np.concatenate([[0], np.cumsum(counts)])
    size = len(hashes) - reach
    if size <= 0:
        return np.empty(0, np.uint64), begins
    total = np.full(size, len(places) * 131 + reach, np.uint64)
    for place in places:
        total = total * np.uint64(_BASE) + hashes[place : place + size]
    if reach:
        rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        total = total[rows[:size] == rows[reach:]]
    return mix(total), begins
