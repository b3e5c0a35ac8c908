"""Document quality from two co-trained views: what the text is made of, and the page's metadata.

Each view has its own logistic regression.  Over some rounds, each labels the
unlabelled documents that it is sure of and hands them to the other as
training rows.  At the end both views are calibrated on labelled rows that
neither has seen, and one combined probability scores every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from spendlake.llm.batches import in_small_batches
from spendlake.llm.words import buffers, slices, word_hashes
from spendlake.sources.scratch import spill
from spendlake.sources.tables import read_table

MAX_LABELLED_ROWS = 20_000
ROUNDS = 4
STEPS = 3  # Newton steps a round
SURE = 0.98
RIDGE = 1.0
NAME_BUCKETS = 32
VIEWED_BYTES = 512 << 10

# Kinds of bytes: other, lower case, upper case, digit, space, line end, sentence mark, symbol, non-ASCII.
_KINDS = np.zeros(256, np.int64)
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[32], _KINDS[10], _KINDS[128:] = 1, 2, 3, 4, 5, 8
_KINDS[list(b".,;:?'\"()-")] = 6
_KINDS[list(b"!#$%&*+/<=>@[\\]^_`{|}~")] = 7
N_KINDS = 9


def text_view(texts: pa.Array) -> np.ndarray:
    """Per text: shares of each kind of character, word length, and how far words repeat."""
    data, at = buffers(texts)
    sizes = np.diff(at)
    rows = np.repeat(np.arange(len(texts)), sizes)
    kinds = np.bincount(rows * N_KINDS + _KINDS[data], minlength=len(texts) * N_KINDS).reshape(-1, N_KINDS)
    hashes, starts = word_hashes(texts)
    n_words = np.diff(starts)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), n_words)
    distinct = np.unique((owner << np.uint64(40)) | (hashes >> np.uint64(24)))
    n_distinct = np.bincount((distinct >> np.uint64(40)).astype(np.int64), minlength=len(texts))
    words, length = np.maximum(n_words, 1), np.maximum(sizes, 1)
    # Long texts repeat more words; Heaps' law takes most of that out.
    spread = n_distinct / words**0.8
    shares = np.sqrt(kinds / length[:, None])
    basic = np.column_stack([shares, np.log(length / words), spread, np.sqrt(kinds[:, 7] / words), n_words == 0])
    return np.column_stack([basic, basic**2])


def metadata_view(langs: list, sources: list, texts: pa.Array) -> np.ndarray:
    """Per document: language and source (hashed to buckets), and the size and line layout of the page."""
    data, at = buffers(texts)
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    lines = breaks[at[1:]] - breaks[at[:-1]] + 1
    size = np.log1p(np.diff(at))
    names = np.zeros((len(texts), 2 * NAME_BUCKETS))
    for column, values in enumerate((langs, sources)):
        bucket = [crc32((v or "").encode()) % NAME_BUCKETS + column * NAME_BUCKETS for v in values]
        names[np.arange(len(texts)), bucket] = 1
    layout = np.column_stack([size, np.log(lines), size - np.log(lines)])
    return np.column_stack([layout, layout**2, names])


def _views(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
    for first, last in slices(batch.column("text"), VIEWED_BYTES):
        texts = batch.column("text").slice(first, last - first)
        yield text_view(texts), metadata_view(langs[first:last], sources[first:last], texts)


@dataclass
class Logistic:
    """Ridge logistic regression on standardised columns."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def start(cls, x: np.ndarray) -> Logistic:
        return cls(x.mean(0), x.std(0) + 1e-6, np.zeros(x.shape[1] + 1))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> Logistic:
        model = cls.start(x)
        for _ in range(25):
            if model.improve(*model.slopes(x, y)) < 1e-6:
                break
        return model

    def slopes(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient and curvature of the likelihood of labels ``y``; those of parts of the rows add up."""
        z = np.column_stack([np.ones(len(x)), (x - self.mean) / self.scale])
        p = 1 / (1 + np.exp(-np.clip(z @ self.weights, -30, 30)))
        return z.T @ (y - p), (z * (p * (1 - p) + 1e-9)[:, None]).T @ z

    def improve(self, gradient: np.ndarray, curvature: np.ndarray, ridge: float = RIDGE) -> float:
        """Take one Newton step; gives the largest change of a weight."""
        penalty = np.diag([1e-6] + [ridge] * (len(self.weights) - 1))
        step = np.clip(np.linalg.solve(curvature + penalty, gradient - penalty @ self.weights), -3, 3)
        self.weights = self.weights + step
        return float(np.abs(step).max())

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.weights[0] + ((x - self.mean) / self.scale) @ self.weights[1:], -30, 30)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logit(x)))


@dataclass
class QualityModel:
    views: tuple[Logistic, Logistic]
    combined: Logistic

    def score(self, views: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        return self.combined.probability(np.column_stack([m.logit(x) for m, x in zip(self.views, views)]))


Views = tuple[np.ndarray, np.ndarray]
Models = tuple[Logistic, Logistic]


def pseudo_slopes(views: Views, teachers: Models, pupils: Models) -> np.ndarray:
    """What unlabelled rows add to each pupil's slopes, by the labels that the other view's teacher is sure of, and their number."""
    found = []
    for pupil, teacher in ((0, 1), (1, 0)):
        chance = teachers[teacher].probability(views[teacher])
        sure = np.maximum(chance, 1 - chance) >= SURE
        found += [s.ravel() for s in pupils[pupil].slopes(views[pupil][sure], (chance[sure] > 0.5).astype(float))]
        found.append(np.array([sure.sum()]))
    return np.concatenate(found)


def co_train(views: Views, labels: np.ndarray, unlabelled: Callable[[Models, Models], np.ndarray]) -> QualityModel | None:
    """Co-train on labelled rows (0 or 1) and the sum of ``pseudo_slopes`` over all others.  None if a class is missing."""
    known = np.random.default_rng(0).permutation(len(labels))
    checked, taught = known[: len(known) // 4], known[len(known) // 4 :]  # the first are kept for calibration
    if len(set(labels[taught])) < 2 or len(set(labels[checked])) < 2:
        return None
    models = tuple(Logistic.fit(x[taught], labels[taught]) for x in views)
    for _ in range(ROUNDS):
        pupils = tuple(replace(m) for m in models)
        for _ in range(STEPS):
            sums, at = unlabelled(models, pupils), 0
            for x, pupil in zip(views, pupils):
                own, size = pupil.slopes(x[taught], labels[taught]), len(pupil.weights)
                more = sums[at : at + size], sums[at + size : at + size + size**2].reshape(size, size)
                at += size + size**2 + 1
                # Together, unlabelled rows weigh no more than the labelled ones, however many there are.
                weight = min(1.0, len(taught) / max(sums[at - 1], 1))
                pupil.improve(own[0] + weight * more[0], own[1] + weight * more[1])
        models = pupils
    logits = np.column_stack([m.logit(x[checked]) for m, x in zip(models, views)])
    return QualityModel(models, Logistic.fit(logits, labels[checked]))


def _cut(column: pa.ChunkedArray | pa.Array) -> Views:
    """The two views that ``x`` holds one after the other."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = np.asarray(values.flatten()).reshape(len(column), -1).astype(np.float64)
    cut = x.shape[1] - 2 * NAME_BUCKETS - 6
    return x[:, :cut], x[:, cut:]


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Learn from at most ``MAX_LABELLED_ROWS`` labelled documents and from all others.

    ``docs`` has doc_id, text, lang and source, ``labels`` doc_id and label
    (1 good, 0 bad).  Labelled rows are chosen by a hash of the id.  Of
    several labels for one id the largest counts; null ids and labels are
    left out.  Repeated rows each count.  The views are written once; every
    round then sums over all unlabelled documents in Spark, and only sums
    reach the driver.
    """
    known = labels.filter("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    chosen = known.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED_ROWS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.column_stack(v).astype(np.float32) for v in _views(batch)]
            if parts:
                x = np.concatenate(parts)
                offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1])
                yield pa.record_batch(
                    {"doc_id": batch.column("doc_id"), "label": batch.column("label"), "x": pa.ListArray.from_arrays(offsets, x.ravel())}
                )

    # The chosen rows are a bounded number of small rows: safe to broadcast and to collect.
    kind = docs.schema["doc_id"].dataType.simpleString()
    marked = docs.select("doc_id", "text", "lang", "source").join(F.broadcast(chosen), "doc_id", "left")
    rows = spill(in_small_batches(marked).mapInArrow(measure, f"doc_id {kind}, label int, x array<float>"), "quality-views")
    taught = rows.filter("label is not null").toArrow().sort_by("doc_id")
    others = rows.filter("label is null").select("x")
    if not taught.num_rows:
        return None

    def unlabelled(teachers: Models, pupils: Models) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(sum(len(p.weights) * (len(p.weights) + 1) + 1 for p in pupils))
            for batch in batches:
                if batch.num_rows:
                    total += pseudo_slopes(_cut(batch.column("x")), teachers, pupils)
            yield pa.record_batch({"place": np.arange(len(total)), "value": total})

        sums = others.mapInArrow(add, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value"))
        return np.asarray(sums.toArrow().sort_by("place")["value"])

    return co_train(_cut(taught["x"]), np.asarray(taught["label"]).astype(float), unlabelled)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """All rows and columns of ``docs`` with quality_score, the probability that the document is good.

    ``docs`` needs text, lang and source; nulls count as empty.  Without a
    model (no labels of both classes) every score is 1, which keeps all.  A
    column that is already called quality_score is replaced.
    """
    rows = docs.drop("quality_score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(views) for views in _views(batch)] if model else [np.ones(batch.num_rows)]
            yield batch.append_column("quality_score", pa.array(np.concatenate(scores or [np.empty(0)])))

    schema = StructType([*rows.schema.fields, StructField("quality_score", DoubleType())])
    return in_small_batches(rows).mapInArrow(score, schema)


def score_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, quality_score, good) for every document, learned from the quality labels."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs.select("doc_id", "text", "lang", "source"), train_quality(docs, labels))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("good"))
