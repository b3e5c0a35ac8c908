"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

Features are the distinct words, bigrams and skip-grams (two words with one
between them) of a text, hashed to 2**22 coordinates.  Training is
follow-the-regularised-leader (FTRL-proximal): every coordinate has its own
learning rate, and the L1 term leaves all but the telling coordinates at
exactly zero.  The few weights that remain are small enough to broadcast,
whatever the corpus holds; scoring is one narrow pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.batches import in_small_batches
from spendlake.llm.words import grams, slices, word_hashes
from spendlake.sources.tables import read_table

DIMENSIONS = 1 << 22
MAX_TRAINING_ROWS = 20_000
EPOCHS = 3
ALPHA, BETA, L2 = 1.0, 1.0, 0.1
MOST_L1 = 20.0
BIAS = DIMENSIONS
SHAPES = ((0,), (0, 1), (0, 2))


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, coordinate) of every n-gram of the texts, with repeats."""
    hashes, starts = word_hashes(pc.utf8_lower(texts))
    rows, places = [], []
    for shape in SHAPES:
        found, begins = grams(hashes, starts, shape)
        places.append((found & np.uint64(DIMENSIONS - 1)).astype(np.int32))
        rows.append(np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(begins)))
    return np.concatenate(rows), np.concatenate(places)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, int]]:
    """Distinct coordinates and label of each labelled text."""
    for batch in batches:
        texts, labels = batch.column("text"), batch.column("label").to_pylist()
        for first, last in slices(texts):
            rows, places = _features(texts.slice(first, last - first))
            order = np.argsort(rows, kind="stable")
            bounds = np.searchsorted(rows[order], np.arange(last - first + 1))
            for k in range(last - first):
                yield np.unique(places[order[bounds[k] : bounds[k + 1]]]), labels[first + k]


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Train on the rows of one task; gives the non-zero weights.

    The L1 term, and the number of texts that must hold a coordinate for it
    to count, grow with the sample up to ``MOST_L1``, so that chance matches
    drop out of large samples and small ones still learn.  Both classes
    weigh the same in all.
    """
    examples = list(_examples(batches))
    seen = np.zeros(DIMENSIONS + 1, np.int32)
    for places, _ in examples:
        seen[places] += 1
    l1 = min(MOST_L1, max(1.0, len(examples) / 800))
    examples = [(np.append(places[seen[places] >= l1], BIAS), label) for places, label in examples]
    positive = sum(label for _, label in examples)
    balance = (len(examples) - positive) / positive if positive else 1.0
    z, n = np.zeros(DIMENSIONS + 1), np.zeros(DIMENSIONS + 1)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1 * (at != BIAS), 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for at, label in examples:
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            gradient *= balance if label else 1
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += gradient**2
    w = weights(np.arange(DIMENSIONS + 1))
    kept = np.flatnonzero(w)
    yield pa.record_batch({"coordinate": kept.astype(np.int32), "weight": w[kept]})


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates and weights learned from labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and label (0 or 1).  At
    most ``max_rows`` labelled documents are used, chosen by a hash of the
    id; that bounds the one task that learns.  Rows with a null id or label
    are left out, and of several labels for one id the largest counts.
    Without any labelled document every score is one half.
    """
    chosen = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # At most max_rows pairs of numbers: safe to broadcast.
    found = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .repartition(1)
        .sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")
        .select("text", "label")
        .mapInArrow(_fit, "coordinate int, weight double")
        .toPandas()
    )
    return found["coordinate"].to_numpy(np.int64), found["weight"].to_numpy(np.float32)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """(doc_id, score) for every row; a null or empty text gets the base rate's score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, values = shared.value
        weights = np.zeros(DIMENSIONS + 1, np.float32)
        weights[places] = values
        for batch in batches:
            texts, sums = batch.column("text"), np.full(batch.num_rows, weights[BIAS], np.float64)
            for first, last in slices(texts):
                rows, at = _features(texts.slice(first, last - first))
                told = np.flatnonzero(weights[at])
                seen = np.unique(rows[told].astype(np.int64) * DIMENSIONS + at[told])
                sums[first:last] += np.bincount(
                    seen // DIMENSIONS, weights[seen % DIMENSIONS], minlength=last - first
                )
            scores = 1 / (1 + np.exp(-np.clip(sums, -35, 35)))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": scores})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return in_small_batches(docs.select("doc_id", "text")).mapInArrow(score, f"doc_id {kind}, score double")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside a held-out fifth.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from one half
    on).  Documents whose id falls in the held-out fifth never teach.
    """
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5) == 0
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").filter(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return score_toxicity(docs, train_toxicity(docs, labels)).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
