"""Grouped operators that stay safe when one group is huge.

Every operator here aggregates partially on the map side before its
shuffle, or cuts a group into bounded buckets, so that a key holding a
third of all rows does not become a single straggler task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANK_BUCKET_WIDTH = 1 << 16


def majority_vote(df: DataFrame, keys: list[str], value: str, out: str | None = None) -> DataFrame:
    """Most frequent non-null ``value`` per key; ties take the smallest value.

    Counting (key, value) pairs aggregates partially before the shuffle,
    and the winner is the minimum of (-count, value), so a hot key costs
    one row per distinct value rather than one row per line.  String order
    is binary (code point) order.
    """
    out = out or value
    counted = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_votes"))
    )
    best = counted.groupBy(*keys).agg(
        F.min(F.struct((-F.col("_votes")).alias("neg_votes"), F.col(value).alias("v"))).alias("_best")
    )
    return best.select(*keys, F.col("_best.v").alias(out))


def majority_votes(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Vote each of ``cols`` separately per key in one pass.

    Returns the keys, one voted column per input column and
    ``<col>__distinct``, the number of distinct non-null values seen for it.
    Keys whose values are all null are absent.
    """
    stacked = df.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("v")) for c in cols])
        ).alias("_cell"),
    ).select(*keys, F.col("_cell.name").alias("_name"), F.col("_cell.v").alias("_v"))
    counted = (
        stacked.filter(F.col("_v").isNotNull())
        .groupBy(*keys, "_name", "_v")
        .agg(F.count(F.lit(1)).alias("_votes"))
    )
    per_col = counted.groupBy(*keys, "_name").agg(
        F.min(F.struct((-F.col("_votes")).alias("neg_votes"), F.col("_v").alias("v"))).alias("_best"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    aggs = []
    for c in cols:
        aggs.append(F.max(F.when(F.col("_name") == c, F.col("_best.v"))).alias(c))
        aggs.append(
            F.coalesce(F.max(F.when(F.col("_name") == c, F.col("_distinct"))), F.lit(0)).alias(f"{c}__distinct")
        )
    return per_col.groupBy(*keys).agg(*aggs)


def rank_within_groups(
    df: DataFrame,
    group: str,
    order_key: str,
    rank_col: str,
    size_col: str,
    bucket_width: int = RANK_BUCKET_WIDTH,
) -> DataFrame:
    """Add each row's 1-based rank by ``order_key`` in its group and the group size.

    ``order_key`` must be a unique integer (a row id).  Rows are cut into
    (group, id bucket) cells of at most ``bucket_width`` rows; a cell is
    numbered by its own window task and shifted by the row count of the
    group's earlier cells, taken from a table of per-cell counts.  A group
    holding most of the table is therefore spread over many tasks.
    """
    cell = F.floor(F.col(order_key) / F.lit(bucket_width)).cast("bigint")
    celled = df.withColumn("_cell", cell)
    counts = celled.groupBy(group, "_cell").agg(F.count(F.lit(1)).alias("_n"))
    by_group = Window.partitionBy(group)
    offsets = counts.select(
        group,
        "_cell",
        F.coalesce(
            F.sum("_n").over(by_group.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_n").over(by_group).alias(size_col),
    )
    ranked = celled.join(offsets, [group, "_cell"]).withColumn(
        rank_col,
        (
            F.col("_offset")
            + F.row_number().over(Window.partitionBy(group, "_cell").orderBy(order_key))
        ).cast("int"),
    )
    return ranked.drop("_cell", "_offset")
