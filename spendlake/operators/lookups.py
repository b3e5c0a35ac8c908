"""Joins of many lines with a lookup table, whatever the lookup's size and however skewed its keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000
SALTS = 32


def with_lookup(lines: DataFrame, lookup: DataFrame, key: str, how: str = "inner", most: int = BROADCAST_ROWS) -> DataFrame:
    """Add the columns of ``lookup`` to ``lines`` by ``key``, without moving lines where possible.

    A lookup of at most ``most`` rows is sent to every task.  A larger one is
    repeated under several salts, so that the lines of one frequent key are
    dealt out to as many tasks.  ``lookup`` is counted, so it should be a
    written table, with one row per key.
    """
    if lookup.limit(most + 1).count() <= most:
        return lines.join(F.broadcast(lookup), key, how)
    spread = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = lines.withColumn("_salt", (F.rand(7) * SALTS).cast("int"))
    return salted.join(spread.hint("merge"), [key, "_salt"], how).drop("_salt")
