"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected in several random directions and ordered along a
Hilbert curve per projection.  Each curve is cut into blocks of key ranges.
A query looks up its own key and those of shifted copies, visits the blocks
that lie within a window around each key, and ranks what it finds there by
the exact distance; the blocks' results are then merged.

The curves are fitted on a bounded sample of the vectors, every vector is
indexed.  The window is fitted too: it is wide enough for ``TARGET_RECALL``
of the true neighbours in the sample, whose points lie further apart than
those of the whole table, so real recall is rather higher.  On vectors with
clusters that is a small part of the table; on pure noise it can be most.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.sources.scratch import spill
from spendlake.sources.tables import read_table

SAMPLE_ROWS = 20_000
SAMPLE_QUERIES = 200
TARGET_RECALL = 0.97
CURVES = 4
# Keys of DIMENSIONS coordinates with BITS bits each fit in a long.
DIMENSIONS = 10
BITS = 6
SHIFTS = 8
# Size of a shift in standard deviations of a projected coordinate.
SHIFT_SPREAD = 0.8

BLOCK_ROWS = 1024
# A key range of more rows is dealt out to several tasks, as are more queries of one range.
TASK_ROWS = 1 << 15
TASK_QUERIES = 1 << 17
# Distances of so many pairs are held at once.
PAIRS_AT_ONCE = 1 << 21


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each grid cell (row of coordinates below ``2**bits``) on the Hilbert curve.

    Works from the highest bit down: the bits of all coordinates name a
    part of the cube, and the lower bits are mirrored and swapped into the
    orientation that the curve has in that part.
    """
    x = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            upper = (x[i] >> level) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for coordinate in x:
            key = (key << 1) | ((coordinate >> level) & 1)
    return key


@dataclass(frozen=True)
class CurveIndex:
    """Curves fitted on a sample, and the share of a curve that a query searches to either side."""

    directions: np.ndarray  # curve, vector component, projected coordinate
    edges: np.ndarray  # curve, projected coordinate, upper edges of the grid's cells
    shifts: np.ndarray  # curve, shift, projected coordinate
    keys: np.ndarray  # curve, sorted keys of the sample
    window: float = 1.0

    def places(self, vectors: np.ndarray, shifted: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per curve, the first and last place of each vector's key among the sample's, from 0 to 1.

        Rows of the result are the vectors, columns the shifts (only the
        vector itself unless ``shifted``).
        """
        for directions, edges, shifts, keys in zip(self.directions, self.edges, self.shifts, self.keys):
            points = (vectors @ directions)[:, None, :] + (shifts if shifted else shifts[:1])
            flat = points.reshape(-1, points.shape[-1])
            cells = np.stack([np.searchsorted(e, c) for e, c in zip(edges, flat.T)], axis=1)
            found = hilbert_keys(cells).reshape(points.shape[:2])
            yield np.searchsorted(keys, found, "left") / len(keys), np.searchsorted(keys, found, "right") / len(keys)


def fit_curves(sample: np.ndarray, k: int, seed: int = 0) -> CurveIndex:
    """Fit ``CURVES`` random projections, their grids and the search window on ``sample``."""
    rng = np.random.default_rng(seed)
    size = sample.shape[1]
    directions = rng.normal(size=(CURVES, size, DIMENSIONS)) / np.sqrt(size)
    points = np.einsum("nd,cdp->cpn", sample, directions)
    # Cells hold equal shares of the sample, so dense regions are cut finely.
    edges = np.quantile(points, np.arange(1, 1 << BITS) / (1 << BITS), axis=2).transpose(1, 2, 0)
    shifts = rng.normal(size=(CURVES, SHIFTS, DIMENSIONS)) * points.std(axis=2)[:, None, :] * SHIFT_SPREAD
    shifts[:, 0] = 0
    cells = [np.stack([np.searchsorted(e, c) for e, c in zip(*curve)], axis=1) for curve in zip(edges, points)]
    keys = np.stack([np.sort(hilbert_keys(c)) for c in cells])
    index = CurveIndex(directions, edges, shifts, keys)

    asked = rng.permutation(len(sample))[:SAMPLE_QUERIES]
    if len(sample) <= k + 1:
        return index
    squares = (sample**2).sum(axis=1)
    distances = squares[None, :] - 2 * sample[asked] @ sample.T
    distances[np.arange(len(asked)), asked] = np.inf
    near = np.argpartition(distances, k, axis=1)[:, :k]
    gaps = np.full(near.shape, 1.0)
    for (start, end), (first, last) in zip(index.places(sample), index.places(sample[asked], shifted=True)):
        there, until = start[near], end[near]  # query, neighbour, 1
        apart = np.maximum(np.maximum(there - last[:, None, :], first[:, None, :] - until), 0)
        gaps = np.minimum(gaps, apart.min(axis=2))
    return CurveIndex(directions, edges, shifts, keys, float(np.quantile(gaps, TARGET_RECALL)))


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    """An Arrow column of equally long vectors as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), dtype=np.float64).reshape(-1, size)


def _in_blocks(df: DataFrame, index, size: int, blocks: int, queries: bool) -> DataFrame:
    """Rows (id, vector) once per curve in the block of their key, or per block that they search."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        curves = index.value
        for batch in batches:
            ids = np.asarray(batch.column(0))
            found: list[list[int]] = [[] for _ in ids]
            for c, (first, last) in enumerate(curves.places(_vectors(batch.column(1), size), shifted=queries)):
                if queries:
                    low = np.clip((first - curves.window) * blocks, 0, blocks - 1).astype(int)
                    high = np.clip((last + curves.window) * blocks, 0, blocks - 1).astype(int)
                    for row, (a, b) in enumerate(zip(low, high)):
                        visited = np.unique(np.concatenate([np.arange(x, y + 1) for x, y in zip(a, b)]))
                        found[row].extend((c * blocks + visited).tolist())
                else:
                    # Vectors that share a key are spread over the whole range that the key takes up.
                    share = (ids * 2654435761 % (1 << 32)) / (1 << 32)
                    at = first[:, 0] + share * (last - first)[:, 0]
                    for row, block in enumerate(np.clip(at * blocks, 0, blocks - 1).astype(int)):
                        found[row].append(c * blocks + int(block))
            columns = [batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "places"])

    placed = df.mapInArrow(place, "id bigint, vector array<double>, places array<int>")
    return placed.withColumn("place", F.explode("places")).drop("places")


def _nearest_in_block(k: int, size: int):
    """The ``k`` nearest vectors of one block for each query that searches it."""

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        asked, ids = np.asarray(queries["id"]), np.asarray(vectors["id"])
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(asked) and len(ids):
            q, x = _vectors(queries["vector"], size), _vectors(vectors["vector"], size)
            squares = (x**2).sum(axis=1)
            step = max(PAIRS_AT_ONCE // len(x), 1)
            for start in range(0, len(q), step):
                part = q[start : start + step]
                own = (part**2).sum(axis=1)
                rough = own[:, None] + squares[None, :] - 2 * part @ x.T
                rough[asked[start : start + step, None] == ids[None, :]] = np.inf
                # Rounding may swap close ones, so all within its reach are measured exactly.
                limit = np.partition(rough, min(k, len(x)) - 1, axis=1)[:, min(k, len(x)) - 1]
                limit = limit + 1e-9 * (own + squares.max())
                for row, (values, most) in enumerate(zip(rough, limit)):
                    near = np.flatnonzero((values <= most) & np.isfinite(values))
                    exact = np.sqrt(((x[near] - part[row]) ** 2).sum(axis=1))
                    best = np.lexsort((ids[near], exact))[:k]
                    out.append((np.full(len(best), asked[start + row]), ids[near][best], exact[best]))
        merged = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(merged, types)], names=["query_id", "vec_id", "score"])

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other rows found for every row of ``vectors`` that ``is_query`` selects.

    ``vectors`` has vec_id and embedding; further columns are ignored.
    Returns query_id, rank from 1, vec_id and score, the Euclidean distance
    in double precision; ties go to the smaller vec_id.  With fewer than
    ``k`` other rows, all of them are returned.

    Rows without an id, and vectors that are null, zero, or hold null or
    non-finite components take no part, nor do vectors whose length isn't the
    table's usual one.  A repeated row counts once.  An empty table gives no
    rows.
    """
    spark = vectors.sparkSession
    v = F.col("embedding").cast("array<double>")
    sound = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists(v, lambda c: c != 0)
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)))
    facts = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(is_query).alias("asked"), F.mode(F.size("embedding"), True).alias("size"))
    n, asked, size = facts.first()
    if not n:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.filter(F.size("embedding") == size)
    found = rows.select(F.col("vec_id").cast("bigint").alias("id"), v.alias("vector"))

    every = -(-n // SAMPLE_ROWS)
    sample = found.filter(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select("vector").toArrow()
    if not len(sample):
        sample = found.select("vector").limit(1).toArrow()
    index = spark.sparkContext.broadcast(fit_curves(_vectors(sample["vector"], size), k))

    # A range of keys is only as exact as the sample's keys allow.
    blocks = max(min(-(-n // BLOCK_ROWS), len(sample) // 16), 1)
    shares, lots = -(-n // (blocks * TASK_ROWS)), -(-asked // TASK_QUERIES)
    indexed = _in_blocks(found, index, size, blocks, queries=False).withColumns(
        {"share": F.pmod(F.xxhash64("id"), F.lit(shares)).cast("int"), "lot": F.explode(F.sequence(F.lit(0), F.lit(lots - 1)))}
    )
    queries = rows.filter(is_query).select(F.col("vec_id").cast("bigint").alias("id"), v.alias("vector"))
    searching = _in_blocks(queries, index, size, blocks, queries=True).withColumns(
        {"share": F.explode(F.sequence(F.lit(0), F.lit(shares - 1))), "lot": F.pmod(F.xxhash64("id"), F.lit(lots)).cast("int")}
    )
    keys = ["place", "share", "lot"]
    near = searching.groupBy(*keys).cogroup(indexed.groupBy(*keys)).applyInArrow(
        _nearest_in_block(k, size), "query_id bigint, vec_id bigint, score double"
    )
    near = spill(near, "near-vectors")
    pairs = near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, root: str, every: int = 100) -> DataFrame:
    """The ten nearest embeddings of each one whose id is divisible by ``every``."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % every == 0)
