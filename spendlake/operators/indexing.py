"""Dense numbering of rows without funnelling them through one task.

A plain ``row_number().over(Window.orderBy(key))`` moves every row into a
single partition.  Here the key range is cut into at most ``buckets``
fixed-width buckets; each bucket is numbered by its own window task and
shifted by the number of rows in earlier buckets, taken from a table of
per-bucket counts whose size is bounded by ``buckets``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 100_000


def with_sequential_id(
    df: DataFrame, key: str, out: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Add ``out`` = 1..n in ascending order of the unique integral ``key``.

    Keys must be unique and non-null (as row ids are).  Because keys are
    unique, a bucket of width ``w`` holds at most ``w`` rows, so no task
    sees more than ``range / buckets`` rows, whatever the skew.
    """
    bounds = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return df.withColumn(out, F.lit(None).cast("bigint")).limit(0)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    width = max(1, -(-(hi - lo + 1) // buckets))
    bucket = ((F.col(key) - F.lit(lo)) / F.lit(width)).cast("bigint")
    with_bucket = df.withColumn("_bucket", bucket)
    # At most `buckets` rows: safe to order in one task and to broadcast.
    offsets = (
        with_bucket.groupBy("_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_bucket", "_offset")
    )
    numbered = with_bucket.join(F.broadcast(offsets), "_bucket").withColumn(
        out,
        F.col("_offset") + F.row_number().over(Window.partitionBy("_bucket").orderBy(key)),
    )
    return numbered.drop("_bucket", "_offset")
