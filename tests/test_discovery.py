"""Discovered dependencies and inclusions against a comparison of all rows and values."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F
from spendlake.operators.inclusions import column_inclusions


def all_dependencies(rows, names):
    """Minimal determinants by trying every set of columns on all rows."""
    found = set()
    for dependent, name in enumerate(names):
        held: list[set[int]] = []
        others = [i for i in range(len(names)) if i != dependent]
        for size in range(len(names)):
            for columns in itertools.combinations(others, size):
                if any(h <= set(columns) for h in held):
                    continue
                values: dict[tuple, object] = {}
                if all(values.setdefault(tuple(r[i] for i in columns), r[dependent]) == r[dependent] for r in rows):
                    held.append(set(columns))
                    found.add((name, ",".join(names[i] for i in columns), size))
    return found


def test_inclusions_across_tables(spark):
    one = spark.createDataFrame([("a", " b", 1), ("b ", "c", 2), (None, "", 3), ("x" * 50_000, None, 4)], "k string, v string, n int")
    two = spark.createDataFrame([("a",), ("b",), ("B",), ("b",)], "k string")
    found = {tuple(r) for r in column_inclusions({"one": one, "two": two}).collect()}
    assert found == {
        ("one.k", "one.v", 3, 1, False), ("one.v", "one.k", 2, 1, False),
        ("one.k", "two.k", 3, 2, False), ("two.k", "one.k", 3, 2, False),
        ("one.v", "two.k", 2, 1, False), ("two.k", "one.v", 3, 1, False),
    }
    part = column_inclusions({"one": two, "two": two.filter(F.col("k") != "B")}).filter("is_included").collect()
    assert [(r.child_column, r.parent_column) for r in part] == [("two.k", "one.k")]
