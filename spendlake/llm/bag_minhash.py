"""BagMinHash signatures: equal registers estimate the weighted Jaccard similarity of two bags.

Every element of a bag owns Poisson processes over its weight axis, cut into
the intervals (0,1], (1,2], (2,4], (4,8] and so on.  A point of a process
has a time, a register and a place on the weight axis, all drawn from a hash
of the element, and counts where its place lies below the element's weight.
Each register keeps its earliest point.  Only points before a time that all
but surely fills every register are drawn, so a large bag costs little more
than one draw per element.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendlake.llm.words import grams, mix, word_hashes

SHINGLE_WORDS = 5
# Bits of an element's hash that stay beside the number of its text.
HASH_BITS = 44


def shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, element, count) of each text's distinct word shingles, in order.

    A text of fewer words than a shingle has one element, all its words; a
    text without words has none.
    """
    hashes, starts = word_hashes(pc.utf8_lower(texts))
    n_words = np.diff(starts)
    found, begins = grams(hashes, starts, range(size))
    rows = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(begins))
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for place in range(size - 1):
            there = n_words[short] > place
            whole[there] = mix(whole[there] * np.uint64(31) + hashes[starts[short[there]] + place])
        found, rows = np.concatenate([found, whole]), np.concatenate([rows, short.astype(np.uint64)])
    keys, counts = np.unique((rows << np.uint64(HASH_BITS)) | (found >> np.uint64(64 - HASH_BITS)), return_counts=True)
    return (keys >> np.uint64(HASH_BITS)).astype(np.int64), keys & np.uint64((1 << HASH_BITS) - 1), counts


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def signatures(rows: np.ndarray, elements: np.ndarray, counts: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """Earliest point time per text and register; infinite for texts without elements."""
    row, seed, low, width, weight = [], [], [], [], []
    level, at = 0, np.arange(len(rows))
    while len(at):
        start, wide = (0, 1) if level == 0 else (1 << level - 1, 1 << level - 1)
        row.append(rows[at])
        seed.append(mix(elements[at] * np.uint64(64) + np.uint64(level)))
        low.append(np.full(len(at), start, float))
        width.append(np.full(len(at), wide, float))
        weight.append(counts[at])
        level, at = level + 1, at[counts[at] > start + wide]
    times = np.full(n_texts * registers, np.inf)
    if not row:
        return times.reshape(n_texts, registers)
    row, seed, low, width, weight = map(np.concatenate, (row, seed, low, width, weight))
    total = np.maximum(np.bincount(rows, counts, n_texts), 1)
    until = registers * (np.log(registers) + 5) / total
    todo = np.bincount(rows, minlength=n_texts) > 0
    while todo.any():
        live = np.flatnonzero(todo[row])
        now, step = np.zeros(len(live)), 0
        while len(live):
            step += 1
            draw = mix(seed[live] + np.uint64(step * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
            now = now - np.log(_uniform(draw)) / width[live]
            early = now <= until[row[live]]
            live, now, draw = live[early], now[early], mix(draw[early] + np.uint64(1))
            counted = low[live] + width[live] * _uniform(mix(draw)) <= weight[live]
            register = row[live] * registers + (draw % np.uint64(registers)).astype(np.int64)
            np.minimum.at(times, register[counted], now[counted])
        # The few texts with an empty register draw on, for twice as long.
        todo &= np.isinf(times.reshape(n_texts, registers)).any(1)
        until[todo] *= 2
    return times.reshape(n_texts, registers)
