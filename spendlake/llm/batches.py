"""Arrow batches of bounded size for operators that read whole texts.

Spark fills an Arrow batch up to 10,000 rows or 64 MB.  Whole texts reach
tens of megabytes that way, which the executor's JVM and each of its Python
workers hold several times over, outside the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

BATCH_BYTES = 8 << 20
_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, whose session now hands Python at most about ``BATCH_BYTES`` at once.

    A single longer row is a batch of its own.  A limit that the session
    already sets stays as it is.
    """
    conf = df.sparkSession.conf
    if conf.get(_SETTING, None) is None:
        conf.set(_SETTING, str(BATCH_BYTES))
    return df
