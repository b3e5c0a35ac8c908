"""Near duplicates among documents by BagMinHash signatures of word shingles.

Texts with the same bag of shingles are one class from the start and go on
as a single representative.  Signatures are cut into bands; documents that
agree on a band form a bucket.  The documents of a bucket are compared inside
one task by the overlap of their bags, and only the links that join two
classes leave it, so a bucket gives fewer rows than it has members.  Buckets
whose documents have become one class are not searched again; large ones are
compared in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.bag_minhash import shingles, signatures
from spendlake.llm.batches import in_small_batches
from spendlake.llm.words import mix, slices
from spendlake.operators.components import connected_components
from spendlake.sources.scratch import spill
from spendlake.sources.tables import read_table

SIMILARITY = 0.8
BANDS, BAND_REGISTERS = 20, 5
REGISTERS = BANDS * BAND_REGISTERS
# Bags that one task compares with each other, in bytes.
BLOCK_BYTES = 32 << 20
# Bands searched, and whether the blocks of a large bucket meet, pass by pass.  The first joins
# what is plainly alike, so that the last has few buckets with several classes to search whole.
PASSES = ((3, False), (BANDS, True))


def _bags(rows: np.ndarray, elements: np.ndarray, counts: np.ndarray, n: int) -> pa.Array:
    """Each text's bag as a set of 32-bit hashes, one for every copy of an element.

    The overlap of two such sets is that of the bags, but for about one
    chance hit in 2**32 pairs of elements.
    """
    copies = np.repeat(np.arange(len(elements)), counts)
    number = np.arange(len(copies)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = (mix(elements[copies] * np.uint64(1 << 20) + number.astype(np.uint64)) >> np.uint64(32)).astype("<u4")
    ends = 4 * np.concatenate([[0], np.cumsum(np.bincount(rows, counts, n))]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(hashes.tobytes())])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in slices(batch.column("text")):
            texts, n = batch.column("text").slice(first, last - first), last - first
            rows, elements, counts = shingles(texts)
            digests = []
            for salt in (1, 2):
                each = mix(elements * np.uint64(4) + np.uint64(salt)) * counts.astype(np.uint64)
                sums = np.zeros(n, np.uint64)
                np.add.at(sums, rows, each)
                digests.append(sums)
            filled = np.bincount(rows, minlength=n) > 0
            for k in np.flatnonzero(~filled):  # texts without words match only when identical
                raw = np.frombuffer((texts[k].as_py() or "").encode() or b"\0", np.uint8).astype(np.uint64)
                place = np.arange(1, len(raw) + 1, dtype=np.uint64)
                digests[0][k], digests[1][k] = mix(raw + place * np.uint64(257)).sum(), len(raw)
            bits = mix(signatures(rows, elements, counts, n, REGISTERS).view(np.uint64))
            keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], n, 0)
            for k in range(BAND_REGISTERS):
                keys = mix(keys * np.uint64(31) + bits[:, k::BAND_REGISTERS])
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").slice(first, n),
                    "digest": digests[0].view(np.int64),
                    "digest2": digests[1].view(np.int64),
                    "bag": _bags(rows, elements, counts, n),
                    "bands": pa.array([k if f else None for k, f in zip(keys.view(np.int64), filled)], pa.list_(pa.int64())),
                }
            )


def linked_classes(bags: list[np.ndarray], classes: np.ndarray, similarity: float) -> tuple[list[int], list[int]]:
    """Pairs of near duplicates that join the classes of a bucket, at most one per class that is joined.

    ``bags`` are sets of hashes.  A class is grown member by member: each is
    compared with all texts outside at once, and the classes it finds there
    are taken in whole.  So texts that belong together are compared a few
    times only, and no two texts of one class are.
    """
    sizes = np.array([len(b) for b in bags])
    _, places = np.unique(np.concatenate(bags), return_inverse=True)
    held = np.zeros(places.max(initial=0) + 1, bool)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    outside, flat, one, two = np.arange(len(bags)), places, [], []
    while len(outside):
        grown = classes[outside] == classes[outside[0]]
        queue = outside[grown].tolist()
        while queue:
            if grown.any():
                # Texts that were taken in are left out of the comparison.
                flat, outside = flat[np.repeat(~grown, sizes[outside])], outside[~grown]
                firsts = np.cumsum(sizes[outside]) - sizes[outside]
            if not len(outside):
                break
            member = queue.pop()
            own = places[starts[member] : starts[member + 1]]
            held[own] = True
            shared = np.add.reduceat(held[flat], firsts, dtype=np.int64)
            held[own] = False
            near = shared >= similarity * (sizes[member] + sizes[outside] - shared) - 1e-9
            found, at = np.unique(classes[outside[near]], return_index=True)
            one += [member] * len(found)
            two += outside[near][at].tolist()
            grown = np.isin(classes[outside], found)
            queue += outside[grown].tolist()
    return one, two


def _compare(similarity: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for members in batch.column("members"):
                ids, classes, bags = (members.values.field(k) for k in ("doc_id", "class_id", "bag"))
                bags = [np.frombuffer(bag.as_buffer(), "<u4") for bag in bags]
                one, two = linked_classes(bags, np.asarray(classes), similarity)
                a.append(ids.take(pa.array(one, pa.int64())))
                b.append(ids.take(pa.array(two, pa.int64())))
            if a:
                yield pa.record_batch({"a": pa.concat_arrays(a), "b": pa.concat_arrays(b)})

    return compare


def find_links(documents: DataFrame, signed: DataFrame, similarity: float, bands: int, whole: bool) -> DataFrame:
    """Pairs (a, b) of near duplicates from different classes, enough to join all classes that a bucket links.

    ``documents`` has doc_id, class_id, digests, bytes and bands, of which
    the first ``bands`` are searched; ``signed`` has the bags.  A bucket of several blocks is compared within
    blocks only, unless it is searched ``whole``.
    """
    who = ["doc_id", "digest", "digest2"]
    keys = documents.select(*who, "class_id", "bytes", F.explode(F.slice("bands", 1, bands)).alias("key"))
    buckets = (
        keys.groupBy("key")
        .agg(F.sum("bytes").alias("bytes"), F.min("class_id").alias("_least"), F.max("class_id").alias("_most"))
        .filter("_least != _most")
        .select("key", F.ceil(F.col("bytes") / BLOCK_BYTES).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    members = keys.drop("bytes").join(buckets, "key").withColumn("own", own)
    if whole:
        # Each two blocks meet in a task of their own.
        members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).filter("blocks = 1 or own != other")
    else:
        members = members.withColumn("other", F.col("own"))
    return in_small_batches(
        members.select(*who, "class_id", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .join(signed.select(*who, "bag"), who)
        .groupBy("key", "low", "high")
        .agg(F.collect_list(F.struct("doc_id", "class_id", "bag")).alias("members"))
        .select("members")
    ).mapInArrow(_compare(similarity), "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) for every row: documents linked by near duplicates share a class.

    Two texts are near duplicates when the multisets of their five-word
    shingles have a Jaccard similarity of at least ``similarity``; case and
    punctuation don't count.  class_id is the smallest doc_id of the class.
    Texts without words match only identical ones; null counts as empty.
    ``doc_id`` is an integer; rows with a null id are left out, and rows
    that repeat an id are one document with the first of their texts.
    """
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = spill(
        in_small_batches(texts).mapInArrow(
            _sign, "doc_id bigint, digest bigint, digest2 bigint, bag binary, bands array<bigint>"
        ),
        "signatures",
    )
    bags = ["digest", "digest2"]
    same = spill(signed.groupBy(*bags).agg(F.min("doc_id").alias("first")), "same-bags")
    # The bags stay where they are until a bucket needs them.
    light = signed.select("doc_id", *bags, "bands", F.octet_length("bag").alias("bytes"))
    representatives = light.join(same.select(F.col("first").alias("doc_id"), *bags), ["doc_id", *bags], "left_semi")
    # Of rows that repeat an id, one stands for it.
    single = spill(representatives.dropDuplicates(["doc_id"]), "near-bands")
    links, classes = None, None
    for bands, whole in PASSES:
        current = single.withColumn("class_id", F.col("doc_id"))
        if classes is not None:
            named = classes.withColumnRenamed("node", "doc_id")
            current = single.join(named, "doc_id", "left").withColumn("class_id", F.coalesce("component", "doc_id"))
        found = spill(find_links(current, signed, similarity, bands, whole), "near-links")
        links = found if links is None else links.unionByName(found)
        classes = connected_components(links, "a", "b")
    classes = classes.select(F.col("node").alias("first"), "component")
    named = same.join(classes, "first", "left").select(*bags, F.coalesce("component", "first").alias("class_id"))
    return signed.select("doc_id", *bags).join(named, bags).select("doc_id", "class_id")


def classify_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near duplicates, and whether it is the one that stays."""
    return near_duplicates(read_table(spark, root, "documents")).withColumn("kept", F.col("doc_id") == F.col("class_id"))
