"""Token counts of whole texts, as a byte-level BPE tokenizer gives them.

Texts are cut where a token can never reach across (before each run of white
space), and each distinct piece is counted once per worker.  The pieces not
seen before are held together as ragged arrays of symbols.  In every step,
each sequence merges its lowest-rank pair, all of them at once; the symbols
that survive are the tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.batches import in_small_batches
from spendlake.llm.words import slices
from spendlake.sources.tables import read_table

TOKEN_LIMIT = 1024
CACHED_CHARACTERS = 12_000_000
# Unicode's white space; Python's own \s also takes the separators U+001C to U+001F.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# The tokenizer's own split pattern.
PRE_TOKEN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
NO_RANK = np.iinfo(np.int32).max


class MergeTable:
    """Symbols, merges and special strings of a byte-level BPE vocabulary in JSON."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        # Vocabulary files write byte b as a printable character: itself, or one from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        shown = {b: chr(b) for b in plain}
        shown |= {b: chr(0x100 + k) for k, b in enumerate(b for b in range(256) if b not in shown)}
        self.bytes = np.array([ids[shown[b]] for b in range(256)], np.int64)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Symbols left of each non-empty word after all merges."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        counts = sizes.copy()
        symbols = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        while len(symbols) > 1:
            ranks = np.append(self.rank(symbols[:-1], symbols[1:]), NO_RANK)
            ranks[:-1][owner[:-1] != owner[1:]] = NO_RANK
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(ranks, first)
            width = np.diff(np.append(first, len(owner)))
            hit = np.flatnonzero((ranks == np.repeat(lowest, width)) & (ranks != NO_RANK))
            # Of overlapping hits (a run of one symbol) every second one merges.
            fresh = np.append(True, np.diff(hit) != 1)[: len(hit)]
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
            counts -= np.bincount(owner[hit], minlength=len(words))
            symbols[hit] = self.merged[ranks[hit]]
            keep = np.repeat(lowest != NO_RANK, width)
            keep[hit + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts


class TokenCounter:
    """Counts tokens of texts, keeping the counts of pieces seen before."""

    def __init__(self, vocabulary: str):
        self.table = MergeTable(vocabulary)
        self.known: dict[str, int] = {}
        self.held = 0

    def _learn(self, pieces: list[str]) -> None:
        """Count new pieces: cut each into pre-tokens, merge the distinct ones together."""
        extra, cut = {}, []
        special = self.table.special.search("".join(pieces))
        for piece in pieces:
            if piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha()):
                cut.append((piece,))
            elif special and (found := self.table.special.findall(piece)):
                extra[piece] = len(found)
                cut.append([t for part in self.table.special.split(piece) for t in PRE_TOKEN.findall(part)])
            else:
                cut.append(PRE_TOKEN.findall(piece))
        distinct = list(set().union(*cut))
        counts = self.table.count([t.encode() for t in distinct]).tolist() if distinct else []
        sizes = dict(zip(distinct, counts))
        self.known.update(
            (piece, sizes[tokens[0]] if len(tokens) == 1 else sum(map(sizes.__getitem__, tokens)))
            for piece, tokens in zip(pieces, cut)
        )
        for piece, more in extra.items():
            self.known[piece] += more
        self.held += sum(map(len, pieces))

    def count(self, texts: list[str]) -> list[int]:
        if self.held > CACHED_CHARACTERS:
            self.known.clear()
            self.held = 0
        cut = [PIECE.findall(t) for t in texts]
        new = set().union(*cut).difference(self.known)
        if new:
            self._learn(list(new))
        return [sum(map(self.known.__getitem__, pieces)) for pieces in cut]


@lru_cache(maxsize=1)
def _counter(vocabulary: str) -> TokenCounter:
    """The worker process's counter, which later tasks in the same process use again."""
    return TokenCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row; a null text counts as empty, with no tokens.

    ``vocabulary_path`` names a byte-level BPE tokenizer in JSON on the
    driver; its content travels with the job.  Strings of special tokens
    inside a text count as one token each, the tokenizer's default.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            texts, found = batch.column("text"), []
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            for first, last in slices(texts):
                found += counter.count([t or "" for t in texts.slice(first, last - first).to_pylist()])
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), "n_bytes": sizes, "n_tokens": pa.array(found, pa.int64())}
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return in_small_batches(docs.select("doc_id", "text")).mapInArrow(
        count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint"
    )


def count_document_tokens(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Size of every document in UTF-8 bytes and in tokens, and whether it exceeds one context window.

    The vocabulary defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, root, "documents"), path).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT
    )
