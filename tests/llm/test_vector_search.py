"""Nearest neighbours along Hilbert curves against brute force."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlake.llm.vector_search import hilbert_keys, nearest_vectors

# "score" and "rank" clash with columns of the result.
SCHEMA = "vec_id bigint, embedding array<float>, score string, rank int"


def test_hilbert_curve_visits_every_cell_by_single_steps():
    for bits, dimensions in [(3, 2), (2, 3), (1, 4)]:
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)
        assert (steps == 1).all()


def brute_force(rows, k):
    sound = [(i, np.array(v, np.float64)) for i, v in rows if v is not None and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for i, v in sound:
        if i % 10 == 0:
            out[i] = sorted((float(np.sqrt(((w - v) ** 2).sum())), j) for j, w in sound if j != i)[:k]
    return out


@pytest.fixture(scope="module")
def vectors():
    """Clusters, one vector held by a third of all rows, and vectors that take no part."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 16))
    points = [centres[i % 20] + rng.normal(size=16) * 0.3 for i in range(2000)]
    points += [centres[0]] * 1000
    rows = [(i, np.float32(p).tolist()) for i, p in enumerate(points)]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    return rows + [(5000 + 10 * i, v) for i, v in enumerate(odd)]


def test_finds_nearest_vectors(spark, vectors):
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in vectors], SCHEMA).repartition(5)
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 10 == 0, 10).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(found.setdefault(r.query_id, [])) + 1
        found[r.query_id].append((r.score, r.vec_id))
    wanted = brute_force(vectors, 10)
    assert found.keys() == wanted.keys()
    hits = [len({j for _, j in found[q]} & {j for _, j in wanted[q]}) for q in wanted]
    assert sum(hits) / (10 * len(hits)) >= 0.9
    exact = {i: np.array(v) for i, v in vectors if i < 3000}
    for q, near in found.items():
        assert near == sorted(near)
        assert all(abs(np.linalg.norm(exact[q] - exact[j]) - score) < 1e-9 for score, j in near)
    # Copies of one vector are ties, which go to the smallest ids.
    assert [j for _, j in found[2500]] == list(range(2000, 2010))


def test_few_and_no_vectors(spark):
    one = [(10, [1.0, 2.0], "x", 1)]
    three = [*one, (11, [1.0, 2.0], "x", 1), (12, [4.0, 6.0], "x", 1)]
    query = F.col("vec_id") == 10
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), query).collect() == []
    assert nearest_vectors(spark.createDataFrame(one, SCHEMA), query).collect() == []
    found = nearest_vectors(spark.createDataFrame(three, SCHEMA), query).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(10, 1, 11, 0.0), (10, 2, 12, 5.0)]
