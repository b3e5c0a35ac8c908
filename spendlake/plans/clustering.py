"""A copy of the fact laid out so that a query for a supplier, a period or both reads few files.

Suppliers and dates are cut into ranges that hold about equally many lines.
The bits of the two range numbers are interleaved into one key; sorting by it
keeps lines together that are close in both, so each file spans a narrow
range of suppliers and of dates, which readers see in the file's statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.sources.scratch import spill, write_table

BITS = 6
LINES_PER_FILE = 1_000_000
FEWEST_FILES = 16
SAMPLE_ROWS = 10_000


def _edges(sample: list, parts: int) -> list:
    """Values that cut the sorted ``sample`` into equal parts; a value that fills several parts is one edge."""
    return sorted({sample[i * len(sample) // parts] for i in range(1, parts)}) if sample else []


def _range_number(value: Column, edges: list, kind: str) -> Column:
    """How many edges lie at or below ``value``; null comes first."""
    bounds = F.array(*[F.lit(e) for e in edges]).cast(f"array<{kind}>")
    return F.coalesce(F.size(F.filter(bounds, lambda e: e <= value)), F.lit(0))


def clustering_key(df: DataFrame, supplier: str, day: str, seed: int = 1) -> Column:
    """The interleaved range numbers of ``supplier`` and ``day``.

    Ranges come from a sample of about ``SAMPLE_ROWS`` rows.
    """
    share = min(1.0, SAMPLE_ROWS / max(df.count(), 1))
    sample = df.select(supplier, day).sample(share, seed).collect()
    parts = 1 << BITS
    suppliers = _edges(sorted(r[0] for r in sample if r[0] is not None), parts)
    days = _edges(sorted(r[1] for r in sample if r[1] is not None), parts)
    x, y = _range_number(F.col(supplier), suppliers, "string"), _range_number(F.col(day), days, "date")
    key = F.lit(0)
    for bit in reversed(range(BITS)):
        for number in (x, y):
            key = key * 2 + F.getbit(number, F.lit(bit))
    return key


def write_clustered(fact: DataFrame, folder: str, files: int | None = None) -> DataFrame:
    """Write ``fact`` sorted by supplier and creation date together, and read it back.

    Within a key, lines are sorted by supplier and date, so that one huge
    supplier is cut by date into as many files as it needs.  Counting,
    sampling and sorting each read the lines, so these are written first.
    """
    fact = spill(fact, "unclustered-lines")
    order = ["_cluster", "supplier_code", "creation_date_key"]
    files = files or max(fact.count() // LINES_PER_FILE, FEWEST_FILES)
    keyed = fact.withColumn("_cluster", clustering_key(fact, "supplier_code", "creation_date_key"))
    return write_table(keyed.repartitionByRange(files, *order).sortWithinPartitions(*order).drop("_cluster"), folder)


def file_ranges(table: DataFrame) -> DataFrame:
    """Lines, suppliers and dates that each file of a written fact covers."""
    return table.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min("supplier_code").alias("first_supplier"), F.max("supplier_code").alias("last_supplier"),
        F.min("creation_date_key").alias("first_date"), F.max("creation_date_key").alias("last_date"),
    )
