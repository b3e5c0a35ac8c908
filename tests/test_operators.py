"""Distributed operators against brute-force Python over small made-up rows.

Inputs are spread over several partitions and hold nulls, ties, repeated
rows and one hot key, so the partial aggregation and bucketing paths are
exercised rather than a single task.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from spendlake.operators import components as G
from spendlake.operators import flags as FL
from spendlake.operators import grouping as GR
from spendlake.operators import profile as P
from spendlake.operators import quantiles as QN
from spendlake.operators import sketches as SK


def numbers(n: int, seed: int) -> list[float | None]:
    rng = random.Random(seed)
    out: list[float | None] = []
    for _ in range(n):
        r = rng.random()
        if r < 0.05:
            out.append(None)
        elif r < 0.35:
            out.append(float(rng.choice([0, 1, 5, -3])))  # heavy ties
        else:
            out.append(round(rng.lognormvariate(3, 2), 2) * rng.choice([1, 1, 1, -1]))
    return out


def frame(spark, values, parts: int = 4):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double").repartition(parts)


def py_percentile(values, p):
    s = sorted(v for v in values if v is not None)
    pos = p * (len(s) - 1)
    i = math.floor(pos)
    j = min(i + 1, len(s) - 1)
    return s[i] + (pos - i) * (s[j] - s[i])


@pytest.mark.parametrize("bins", [2, 7, 4096])
def test_order_statistics_match_sorting(spark, bins):
    values = numbers(2000, seed=11)
    s = sorted(v for v in values if v is not None)
    ranks = [0, 1, len(s) // 2, len(s) - 2, len(s) - 1]
    got = QN.exact_order_statistics(frame(spark, values), "x", ranks, bins=bins)
    assert got == [s[r] for r in ranks]


@pytest.mark.parametrize("p", [0.0, 0.5, 0.9, 0.999, 1.0])
def test_exact_percentile_interpolates(spark, p):
    values = numbers(1500, seed=12)
    n, got = QN.exact_percentile(frame(spark, values), "x", p)
    assert n == sum(v is not None for v in values)
    assert got == pytest.approx(py_percentile(values, p), rel=1e-12, abs=1e-9)


def test_exact_percentile_of_nothing(spark):
    assert QN.exact_percentile(frame(spark, [None, None]), "x", 0.5) == (0, None)


def test_approx_percentile_rank_error(spark):
    values = numbers(5000, seed=13)
    accuracy = 100
    row = QN.approx_percentile(frame(spark, values), "x", 0.9, accuracy=accuracy).first()
    s = sorted(v for v in values if v is not None)
    assert row["n_values"] == len(s)
    lo = sum(v < row["threshold"] for v in s)
    hi = sum(v <= row["threshold"] for v in s)
    target = 0.9 * len(s)
    # The value's rank range must come within accuracy's rank error of the target.
    assert lo - len(s) / accuracy <= target <= hi + len(s) / accuracy


def union_find_groups(edges):
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = defaultdict(list)
    for k, v in edges:
        if k is not None and v is not None:
            find(k)
            by_value[v].append(k)
    for ks in by_value.values():
        for k in ks[1:]:
            a, b = find(ks[0]), find(k)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for k in parent:
        members[find(k)].append(k)
    return {k: (min(ms), len(ms)) for ms in members.values() if len(ms) > 1 for k in ms}


def test_connected_groups_match_union_find(spark):
    rng = random.Random(14)
    edges = [(f"S{rng.randint(0, 80):03d}", f"name {rng.randint(0, 120)}") for _ in range(400)]
    edges += [(f"S{k:03d}", "HOT NAME") for k in range(150, 190)]  # one value shared by many keys
    edges += [("S900", "b"), ("S901", "b"), ("S901", "c"), ("S902", "c"), ("S903", "c"), (None, "c"), ("S904", None)]
    edges += edges[:30]  # repeated edges
    df = spark.createDataFrame(edges, "code string, name string").repartition(5)
    got = {r["code"]: (r["group_id"], r["group_size"]) for r in G.connected_groups(df, "code", "name").collect()}
    assert got == union_find_groups(edges)


def test_frequent_values_exact_when_few(spark):
    rng = random.Random(15)
    values = [rng.choice(["a", "b", "c", "d", None]) for _ in range(1000)] + ["hot"] * 400
    df = spark.createDataFrame([(v,) for v in values], "c string").repartition(6)
    got = {(r["value"], r["approx_count"]) for r in SK.frequent_values(df, ["c"], k=3).collect()}
    truth = Counter(v for v in values if v is not None).most_common(3)
    assert got == set(truth)


def test_frequent_values_bounded_undercount(spark):
    rng = random.Random(16)
    values = [str(rng.randint(0, 5000)) for _ in range(6000)] + ["hot"] * 2000 + ["warm"] * 900
    df = spark.createDataFrame([(v,) for v in values], "c string").repartition(4)
    counters = 50
    got = {r["value"]: r["approx_count"] for r in SK.frequent_values(df, ["c"], k=2, counters=counters).collect()}
    truth = Counter(values)
    assert set(got) == {"hot", "warm"}
    for v, c in got.items():
        assert truth[v] - len(values) / (counters + 1) <= c <= truth[v]


def test_majority_vote_ties_take_smallest(spark):
    rows = [("k1", "b"), ("k1", "a"), ("k1", "b"), ("k2", "z"), ("k2", "y"), ("k3", None), ("k4", None), ("k4", "q")]
    rows += [("hot", f"v{i % 3}") for i in range(300)] + [("hot", "v1")]
    df = spark.createDataFrame(rows, "k string, v string").repartition(3)
    got = {r["k"]: r["v"] for r in GR.majority_vote(df, ["k"], "v").collect()}
    expected = {}
    for k in {k for k, _ in rows}:
        votes = Counter(v for kk, v in rows if kk == k and v is not None)
        if votes:
            expected[k] = min(votes, key=lambda v: (-votes[v], v))
    assert got == expected


@pytest.mark.parametrize("bucket_width", [1, 7, 1 << 16])
def test_rank_within_groups_matches_sorting(spark, bucket_width):
    rng = random.Random(17)
    rows = [(i, rng.choice(["g1", "g2", "g3"]) if i % 3 else "hot") for i in rng.sample(range(10_000), 600)]
    df = spark.createDataFrame(rows, "id long, g string").repartition(4)
    got = {r["id"]: (r["rk"], r["n"]) for r in GR.rank_within_groups(df, "g", "id", "rk", "n", bucket_width).collect()}
    by_group = defaultdict(list)
    for i, g in rows:
        by_group[g].append(i)
    expected = {i: (pos + 1, len(ids)) for ids in by_group.values() for pos, i in enumerate(sorted(ids))}
    assert got == expected


def test_flag_exact_duplicates(spark):
    rows = [(1, "x"), (2, "y"), (3, "x"), (4, "x"), (5, "z"), (6, "y"), (7, "w")]
    df = spark.createDataFrame(rows, "raw_row_id long, d string").repartition(3)
    got = {r["raw_row_id"]: (r["is_exact_duplicate"], r["dup_occurrence"], r["group_size"])
           for r in FL.flag_exact_duplicates(df, "d").collect()}
    assert got == {1: (True, 1, 3), 2: (True, 1, 2), 3: (True, 2, 3), 4: (True, 3, 3),
                   5: (False, 1, 1), 6: (True, 2, 2), 7: (False, 1, 1)}


PROFILE_ROWS = [("a", None, ""), ("b", None, " x"), ("a", None, "x"), (None, None, "x"), ("Z", None, "é")]


def test_profile_columns_match_python(spark):
    df = spark.createDataFrame(PROFILE_ROWS, "c1 string, c2 string, c3 string").repartition(2)
    got = {r["column_name"]: r.asDict() for r in P.profile_columns(df, ["c1", "c2", "c3"]).collect()}
    for j, c in enumerate(["c1", "c2", "c3"]):
        vals = [r[j] for r in PROFILE_ROWS]
        present = [v for v in vals if v is not None]
        row = got[c]
        assert row["non_null"] == len(present)
        assert row["null_count"] == len(vals) - len(present)
        assert row["null_pct"] == pytest.approx(100.0 * (len(vals) - len(present)) / len(vals))
        assert row["distinct"] == len(set(present))
        assert row["min_value"] == (min(present) if present else None)
        assert row["max_value"] == (max(present) if present else None)


def test_top_values_order(spark):
    df = spark.createDataFrame(PROFILE_ROWS, "c1 string, c2 string, c3 string")
    got = [(r["rank"], r["value"], r["count"]) for r in P.top_values(df, ["c3"], k=2).orderBy("rank").collect()]
    assert got == [(1, "x", 2), (2, "", 1)]


def test_duplicate_summary(spark):
    rows = [("a", "1"), ("a", "1"), ("a", "1"), ("b", None), ("b", None), ("c", "2"), (None, None)]
    df = spark.createDataFrame(rows, "p string, q string").repartition(3)
    r = P.duplicate_summary(df, ["p", "q"]).first()
    assert (r["rows"], r["duplicate_rows"], r["extra_copies"]) == (7, 5, 3)


def test_approx_distinct_exact_for_small_columns(spark):
    rows = [(str(i % 7), str(i) if i % 2 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "few string, many string").repartition(4)
    got = {r["column_name"]: r.asDict() for r in P.approx_distinct(df, ["few", "many"], exact_below=100).collect()}
    assert got["few"]["approx_distinct"] == 7
    assert got["many"]["non_null"] == 1500 and got["many"]["null_count"] == 1500
    assert abs(got["many"]["approx_distinct"] - 1500) <= 0.05 * 1500


def test_connected_groups_follow_long_chains(spark):
    """A chain of 300 codes, each sharing one name with the next, is one group."""
    links = [(f"c{k:03}", f"n{k + d}") for k in range(300) for d in (0, 1)]
    found = G.connected_groups(spark.createDataFrame(links, "code string, name string"), "code", "name").collect()
    assert {(r["group_id"], r["group_size"]) for r in found} == {("c000", 300)} and len(found) == 300
