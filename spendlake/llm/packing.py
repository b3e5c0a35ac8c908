"""Packing of tokenised documents into as few fixed-length sequences as possible.

Pieces are spread by hash over shards of bounded size, and a grouping
genetic algorithm packs each shard.  A child takes over whole well-filled
sequences of one parent, drops the other parent's sequences that hold the
same pieces, and best-fits the pieces this displaces.  Several islands evolve
each shard in separate tasks; between epochs the best packing of an island
migrates to the next one.  An island stops once no packing can be shorter.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters, digits, punctuation
from typing import TYPE_CHECKING
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.llm.batches import in_small_batches
from spendlake.llm.words import slices
from spendlake.sources.scratch import spill
from spendlake.sources.tables import read_table

if TYPE_CHECKING:
    from tokenizers import Tokenizer

CAPACITY = 4096
END_ID = 1
SHARD_PIECES = 16_384
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 12
POPULATION = 6
CACHED_CHARACTERS = 8_000_000
WORDS_AT_ONCE = 50
FINAL_MARKS = ".,;:!?"
MARK = "\x01"
ASCII = digits + ascii_letters + punctuation


class TokenIds:
    """Token ids of texts as little-endian 32-bit numbers; each distinct word is encoded once."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer, normalizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.tokenizer = self.plain = Tokenizer.from_str(vocabulary)
        # Where all that normalising does to ASCII is to drop case, lower() does it faster.
        normalizer = self.tokenizer.normalizer
        self.folds = normalizer is not None and normalizer.normalize_str(ASCII) == ASCII.lower()
        if self.folds:
            self.plain = Tokenizer.from_str(vocabulary)
            self.plain.normalizer = normalizers.Sequence([])
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _encode_words(self, words: list[str], tokenizer: Tokenizer) -> Iterator[bytes]:
        """The ids of each word.

        Calls for some dozens of words at once are faster than one for each; a
        character of its own between them shows where each word's ids end.
        """
        mark = tokenizer.encode(MARK, add_special_tokens=False).ids
        together = WORDS_AT_ONCE if len(mark) == 1 and not any(MARK in w for w in words) else 1
        joined = [f" {MARK} ".join(words[at : at + together]) for at in range(0, len(words), together)]
        if self.folds and tokenizer is self.plain:
            joined = [words.lower() for words in joined]
        for found in tokenizer.encode_batch_fast(joined, add_special_tokens=False):
            ids = np.array(found.ids, "<u4")
            if together == 1:
                yield ids.tobytes()
                continue
            ends = np.flatnonzero(ids == mark[0]).tolist()
            data = ids.tobytes()
            yield from (data[4 * a : 4 * b] for a, b in zip([0, *(e + 1 for e in ends)], [*ends, len(ids)]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The tokenizer drops white space, so no token reaches across a space.

        Nor does one reach from a letter or digit to a sentence mark, so a
        word and its final marks are encoded apart.
        """
        if self.held > CACHED_CHARACTERS:
            self.known.clear()
            self.held = 0
        cut = [(t.lower() if self.folds and t.isascii() else t).split(" ") for t in texts]
        new = set().union(*cut).difference(self.known)
        marked = {}
        for word in new:
            stem = word.rstrip(FINAL_MARKS)
            if len(stem) < len(word) and stem[-1:].isalnum():
                marked[word] = stem
        parts = new.difference(marked).union(marked.values(), {w[len(stem) :] for w, stem in marked.items()})
        parts.difference_update(self.known)
        ready = [w for w in parts if w.isascii()]
        other = list(parts.difference(ready))
        self.known.update(zip(ready, self._encode_words(ready, self.plain)))
        self.known.update(zip(other, self._encode_words(other, self.tokenizer)))
        self.known.update((w, self.known[stem] + self.known[w[len(stem) :]]) for w, stem in marked.items())
        self.held += sum(map(len, new))
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]


@lru_cache(maxsize=1)
def _token_ids(vocabulary: str) -> TokenIds:
    """The worker process's encoder, which later tasks in the same process use again."""
    return TokenIds(vocabulary)


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY, checksums: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's token ids and an end id, cut to ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit numbers; with ``checksums``,
    ids_crc32 takes its place.  A null or empty text is the end id alone.
    Repeated rows each give their pieces; other columns are ignored.  ``vocabulary_path`` names a tokenizer in JSON
    that ignores white space; it is read on the driver.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _token_ids(shared.value)
        for batch in batches:
            for first, last in slices(batch.column("text")):
                texts = batch.column("text").slice(first, last - first).to_pylist()
                rows, pieces, parts = [], [], []
                for row, ids in enumerate(encoder.encode([t or "" for t in texts]), first):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), capacity * 4)):
                        rows.append(row)
                        pieces.append(piece)
                        parts.append(ids[at : at + capacity * 4])
                number = np.array(pieces, np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())),
                        "piece": number,
                        "start": number.astype(np.int64) * capacity,
                        "length": np.array([len(p) // 4 for p in parts], np.int64),
                        **({"ids_crc32": pa.array([crc32(p) for p in parts], pa.int64())} if checksums else {"ids": pa.array(parts, pa.binary())}),
                    }
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return in_small_batches(docs.select("doc_id", "text")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start bigint, length bigint, " + ("ids_crc32 bigint" if checksums else "ids binary")
    )


def _best_fit(sizes: np.ndarray, items: np.ndarray, bins: np.ndarray, room: list[int]) -> None:
    """Put each item, in the given order, where it leaves the least room; opens new bins as needed."""
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set where some bin has r tokens left
    for b, left in enumerate(room):
        by_room.setdefault(left, []).append(b)
        rooms |= 1 << left
    for item, size in zip(items.tolist(), sizes[items].tolist()):
        fitting = rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            b = by_room[left].pop()
            if not by_room[left]:
                rooms ^= 1 << left
        else:
            b, left = len(room), CAPACITY
            room.append(left)
        left -= size
        bins[item], room[b] = b, left
        by_room.setdefault(left, []).append(b)
        rooms |= 1 << left


def _fill(sizes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    return np.bincount(bins, sizes).astype(np.int64)


def _fitness(sizes: np.ndarray, bins: np.ndarray) -> tuple[int, float]:
    """Fewer sequences win; of as many, those with fuller sequences, as the rest then has room."""
    fill = _fill(sizes, bins)
    return len(fill), -float(((fill / CAPACITY) ** 2).sum())


def _cross(sizes: np.ndarray, one: np.ndarray, other: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A child of ``one`` that takes over whole well-filled sequences of ``other``."""
    fill = _fill(sizes, other)
    chosen = (fill >= np.quantile(fill, 0.3)) & (rng.random(len(fill)) < 0.5)
    taken = chosen[other]
    broken = np.zeros(one.max() + 1, bool)
    broken[one[taken]] = True
    displaced = np.flatnonzero(broken[one] & ~taken)
    child = np.where(taken, other + len(broken), one)
    rest = np.ones(len(sizes), bool)
    rest[displaced] = False
    _, child[rest] = np.unique(child[rest], return_inverse=True)
    room = (CAPACITY - _fill(sizes[rest], child[rest])).tolist() if rest.any() else []
    _best_fit(sizes, displaced[np.argsort(-sizes[displaced], kind="stable")], child, room)
    return child


def evolve(sizes: np.ndarray, elites: list[np.ndarray], seed: int) -> np.ndarray:
    """The sequence of each piece after some generations; starts from ``elites`` where there are any."""
    rng, least = np.random.default_rng(seed), -(-int(sizes.sum()) // CAPACITY)
    people = [(_fitness(sizes, e), e) for e in elites]
    for k in range(POPULATION - len(people)):
        if people and min(p[0] for p in people)[0] <= least:
            break
        noise = 1 if k == 0 and not elites else rng.uniform(0.7, 1.3, len(sizes))
        bins = np.zeros(len(sizes), np.int64)
        _best_fit(sizes, np.argsort(-sizes * noise, kind="stable"), bins, [])
        people.append((_fitness(sizes, bins), bins))
    for _ in range(GENERATIONS):
        people.sort(key=lambda p: p[0])
        if people[0][0][0] <= least:
            break
        one, other = rng.permutation(len(people))[:2] if len(people) > 1 else (0, 0)
        for a, b in ((one, other), (other, one)):
            child = _cross(sizes, people[a][1], people[b][1], rng)
            people.append((_fitness(sizes, child), child))
        people = sorted(people, key=lambda p: p[0])[:POPULATION]
    return min(people, key=lambda p: p[0])[1]


def _evolve_islands(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for row in frame.itertuples():
            sizes = np.asarray(row.sizes, np.int64)
            elites = [np.asarray(e, np.int64) for e in (row.own, row.guest) if e is not None]
            bins = evolve(sizes, elites, hash((row.shard, row.island, len(elites))) & 0xFFFFFFFF)
            n_bins, spread = _fitness(sizes, bins)
            rows.append((row.shard, row.island, bins.tolist(), n_bins, spread))
        yield pd.DataFrame(rows, columns=["shard", "island", "bins", "n_bins", "spread"])


def pack_pieces(pieces: DataFrame) -> DataFrame:
    """All rows and columns of ``pieces`` with sequence_id and offset.

    ``pieces`` needs a column length of 1 to ``CAPACITY``.  A sequence holds
    at most ``CAPACITY`` tokens and has no gaps; its id is any number.
    Repeated rows are packed one by one.
    """
    stored = spill(pieces.withColumn("_item", F.monotonically_increasing_id()), "token-pieces")
    n_shards = max(1, -(-stored.count() // SHARD_PIECES))
    shard = F.pmod(F.xxhash64("_item"), F.lit(n_shards)).alias("shard")
    # At most about SHARD_PIECES small entries per row.
    shards = spill(
        stored.groupBy(shard)
        .agg(F.sort_array(F.collect_list(F.struct("_item", "length"))).alias("items"))
        .select("shard", "items", F.transform("items", lambda i: i["length"]).alias("sizes")),
        "pack-shards",
    )
    nobody = F.lit(None).cast("array<bigint>")
    everywhere = shards.select("shard", "sizes", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    state = everywhere.select("*", nobody.alias("own"), nobody.alias("guest"))
    for _ in range(EPOCHS):
        best = spill(
            state.repartition(n_shards * ISLANDS, "shard", "island").mapInPandas(
                _evolve_islands, "shard bigint, island int, bins array<bigint>, n_bins bigint, spread double"
            ),
            "pack-islands",
        )
        guests = best.select("shard", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("bins").alias("guest"))
        state = everywhere.join(best.select("shard", "island", F.col("bins").alias("own")), ["shard", "island"]).join(
            guests, ["shard", "island"]
        )
    winners = best.groupBy("shard").agg(F.min_by("bins", F.struct("n_bins", "spread", "island")).alias("bins"))
    placed = (
        shards.join(winners, "shard")
        .select("shard", F.explode(F.arrays_zip("items", "bins")).alias("_p"))
        .select(
            F.col("_p.items._item").alias("_item"),
            F.col("_p.items.length").alias("_length"),
            (F.shiftleft("shard", 32) + F.col("_p.bins")).alias("sequence_id"),
        )
    )
    before = Window.partitionBy("sequence_id").orderBy("_item").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select("_item", "sequence_id", F.coalesce(F.sum("_length").over(before), F.lit(0)).alias("offset"))
    return stored.join(placed, "_item").drop("_item")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the training sequences themselves, from packed pieces with their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("_parts")).select(
        "sequence_id",
        F.aggregate("_parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"),
    )


def pack(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Place of every piece of ``docs`` (doc_id, text) in the packed sequences, with a checksum of its ids.

    The vocabulary defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(token_pieces(docs, path, checksums=True))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token pieces packed into sequences of at most 4096 tokens."""
    return pack(read_table(spark, root, "documents"))
