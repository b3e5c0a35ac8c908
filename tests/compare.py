"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_equal(spark_rows, duck_rows, columns=None):
    """Return (ok, message) comparing the two row lists as multisets."""
    a = Counter(tuple(norm(x) for x in (r if columns is None else [r[c] for c in columns])) for r in spark_rows)
    b = Counter(tuple(norm(x) for x in r) for r in duck_rows)
    if a == b:
        return True, ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, f"spark-only {sum((a - b).values())}: {only_a}\nduckdb-only {sum((b - a).values())}: {only_b}"
