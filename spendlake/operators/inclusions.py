"""Discovery of columns whose values all occur in another column.

Each distinct value is marked with the set of columns that hold it, as a
number with one bit per column.  Values with the same set are then counted
together, so pairs of columns are compared on a few counts and no two value
lists are ever joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake.functions.cleaning import strip_spaces

MOST_COLUMNS = 63


def column_inclusions(tables: dict[str, DataFrame]) -> DataFrame:
    """How many distinct values each string column shares with each other one, within and across ``tables``.

    One row per ordered pair of columns (``table.column``) with a common
    value: child_column, parent_column, child_values (distinct values of the
    child), shared_values (those found in the parent) and is_included (all of
    them are).  Values lose outer spaces; null and '' are left out.  At most
    63 columns.
    """
    cells, names = [], []
    for table, df in tables.items():
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        held = [
            F.struct(F.lit(1 << (len(names) + i)).cast("bigint").alias("bit"), strip_spaces(c).alias("value"))
            for i, c in enumerate(columns)
        ]
        names += [f"{table}.{c}" for c in columns]
        if columns:
            cells.append(df.select(F.explode(F.array(*held)).alias("cell")).select("cell.bit", "cell.value"))
    if len(names) > MOST_COLUMNS:
        raise ValueError(f"at most {MOST_COLUMNS} string columns, not {len(names)}")

    filled = reduce(DataFrame.unionAll, cells).filter("value != ''")
    # Long texts meet by digest; the aggregation combines repeated values before it shuffles.
    holders = filled.groupBy(F.sha2("value", 256).alias("value")).agg(F.bit_or("bit").alias("columns"))
    counts = holders.groupBy("columns").agg(F.count(F.lit(1)).alias("n"))
    every = F.array(*[F.lit(n) for n in names])
    listed = counts.select("n", F.filter(every, lambda _, i: F.getbit("columns", i) == 1).alias("held"))
    pairs = (
        listed.select("n", "held", F.explode("held").alias("child_column"))
        .select("n", "child_column", F.explode("held").alias("parent_column"))
        .groupBy("child_column", "parent_column")
        .agg(F.sum("n").alias("shared_values"))
    )
    own = pairs.filter("child_column = parent_column").select("child_column", F.col("shared_values").alias("child_values"))
    return pairs.filter("child_column != parent_column").join(own, "child_column").select(
        "child_column", "parent_column", "child_values", "shared_values",
        (F.col("child_values") == F.col("shared_values")).alias("is_included"),
    )
