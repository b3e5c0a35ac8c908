"""Exact and approximate percentiles that scale past one task's memory.

``F.percentile`` is exact but merges every distinct value into a single
buffer.  ``exact_order_statistics`` instead cuts the value range into a fixed
number of bins, counts them, and goes on within the bin that holds the wanted
rank until that bin is a single value.  Every pass is a grouped count with a
bounded number of groups, for inputs of any size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 4096
APPROX_ACCURACY = 10_000


def exact_order_statistics(values: DataFrame, col: str, ranks: list[int], bins: int = BINS) -> list[float]:
    """The values at 0-based ``ranks`` of the non-null ``col`` sorted ascending, as doubles.

    ``values`` must hold at least ``max(ranks) + 1`` non-null values.  Each
    pass narrows the range of a rank at least ``bins``-fold; ranks in the
    same range share a pass.
    """
    data = values.select(F.col(col).cast("double").alias("_v")).filter("_v is not null")
    passes: dict[tuple[float, float], list] = {}

    def counted(low: float, high: float) -> list:
        if (low, high) not in passes:
            place = F.floor((F.col("_v") - low) / (high - low) * bins)
            inside = data.filter(F.col("_v").between(low, high)).groupBy(place.alias("_bin"))
            found = inside.agg(F.min("_v").alias("low"), F.max("_v").alias("high"), F.count(F.lit(1)).alias("n"))
            passes[low, high] = sorted(found.select("low", "high", "n").collect())
        return passes[low, high]

    limits = data.agg(F.min("_v"), F.max("_v")).first()
    out = []
    for rank in ranks:
        low, high = limits
        while low < high:
            for low, high, n in counted(low, high):
                if rank < n:
                    break
                rank -= n
        out.append(low)
    return out


def exact_percentile(values: DataFrame, col: str, p: float) -> tuple[int, float | None]:
    """Linear-interpolation percentile at position ``p * (n - 1)``, as a double.

    Returns ``(n, value)``; the value is None when there are no non-null
    values.
    """
    n = values.filter(F.col(col).isNotNull()).count()
    if n == 0:
        return 0, None
    pos = p * (n - 1)
    i = math.floor(pos)
    f = pos - i
    if f == 0:
        (vi,) = exact_order_statistics(values, col, [i])
        return n, float(vi)
    vi, vj = exact_order_statistics(values, col, [i, min(i + 1, n - 1)])
    return n, float(vi + f * (vj - vi))


def approx_percentile(values: DataFrame, col: str, p: float, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One row: exact count of non-null values and a value within rank error 1/accuracy."""
    return values.agg(
        F.count(F.col(col)).alias("n_values"),
        F.percentile_approx(F.col(col).cast("double"), p, accuracy).alias("threshold"),
    )
