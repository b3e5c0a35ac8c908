"""Frequent values in bounded memory (Misra-Gries summaries).

Each task keeps at most ``counters`` (value, count) pairs per column: after
every Arrow batch the summary is merged with the batch's value counts and,
when it grows past ``counters``, every count is lowered by the
(counters+1)-th largest and non-positive ones are dropped.  A value's
summary count then undercounts its true count in that task by at most
``rows_in_task / (counters + 1)``.  Summaries of all tasks are added by a
Spark aggregation, so the total undercount stays below ``n / (counters + 1)``
and any value more frequent than that survives.  A column with no more
distinct values than ``counters`` is never reduced and is counted exactly.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ship this module's task code by value, so executors need not have the
# package installed to run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_SCHEMA = "column_name string, value string, approx_count bigint"


def _reduce(summary: pd.Series, counters: int) -> pd.Series:
    if len(summary) <= counters:
        return summary
    cut = summary.nlargest(counters + 1).iloc[-1]
    kept = summary[summary > cut] - cut
    return kept


def _summaries(cols: list[str], counters: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = {c: pd.Series(dtype="int64") for c in cols}
        for batch in batches:
            for c in cols:
                counts = batch[c].dropna().value_counts()
                if counts.empty:
                    continue
                merged = pd.concat([state[c], counts]).groupby(level=0, sort=False).sum()
                state[c] = _reduce(merged, counters)
        for c in cols:
            s = state[c]
            if len(s):
                yield pd.DataFrame({"column_name": c, "value": s.index.astype(str), "approx_count": s.values.astype("int64")})

    return run


def frequent_values(df: DataFrame, cols: list[str], k: int = 10, counters: int = 2000) -> DataFrame:
    """Up to ``k`` most frequent non-null values per column with estimated counts.

    Counts are within ``n / (counters + 1)`` of the truth (underestimates).
    """
    summaries = df.select(*cols).mapInPandas(_summaries(cols, counters), SUMMARY_SCHEMA)
    merged = summaries.groupBy("column_name", "value").agg(F.sum("approx_count").alias("approx_count"))
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy(F.col("approx_count").desc(), "value"))
    return (
        merged.withColumn("rank", rank.cast("int"))
        .filter(F.col("rank") <= k)
        .select("column_name", "rank", "value", F.col("approx_count").cast("bigint"))
    )
