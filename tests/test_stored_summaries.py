"""Votes, cells, versions and clustered files that later lines build upon."""

from __future__ import annotations

import os
import random
from datetime import date, timedelta

from pyspark.sql import functions as F
from spendlake.operators import lookups
from spendlake.plans import clustering, marts
from spendlake.sources.scratch import new_run_id, shared_folder, write_table

LINE = (
    "arrival_month date, supplier_code string, normalized_unspsc string, supplier_name string, commodity_title string, "
    "class_title string, family_title string, segment_title string"
)


def test_clustered_fact_reads_few_files(spark):
    """A third of all lines belong to one supplier."""
    rng = random.Random(6)
    days = [date(2013, 1, 1) + timedelta(i) for i in range(700)]
    rows = [(i, "hot" if i % 3 == 0 else f"s{rng.randint(100, 999)}", rng.choice(days)) for i in range(30_000)] + [(-1, None, None)]
    fact = spark.createDataFrame(rows, "raw_row_id bigint, supplier_code string, creation_date_key date")
    written = clustering.write_clustered(fact, os.path.join(shared_folder(spark, "test-clustered"), new_run_id()), files=64)
    assert written.count() == len(rows)
    files = clustering.file_ranges(written).collect()
    assert len(files) > 50

    def read(supplier=None, start=date.min, end=date.max):
        near = [f for f in files if f.last_date and f.first_date <= end and f.last_date >= start]
        return len([f for f in near if supplier is None or f.first_supplier <= supplier <= f.last_supplier]) / len(files)

    month = date(2013, 6, 1), date(2013, 6, 30)
    assert read("s500") < 0.35
    assert read(None, *month) < 0.35
    assert read("s500", *month) < 0.1
    assert read("hot", *month) < 0.1


def test_clustering_works_out_each_line_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def code(i: int) -> str:
        seen.add(1)
        return str(i % 7)

    lines = spark.range(500).select(F.udf(code)("id").alias("supplier_code"), F.lit(date(2014, 1, 1)).alias("creation_date_key"))
    written = clustering.write_clustered(lines, os.path.join(shared_folder(spark, "test-clustered"), new_run_id()))
    assert (written.count(), seen.value) == (500, 500)


def test_written_tables_are_compressed_well(spark, tmp_path):
    write_table(spark.range(10), str(tmp_path / "t"))
    files = list((tmp_path / "t").glob("*.parquet"))
    assert files and all(".zstd." in f.name for f in files)


def test_large_lookups_are_salted(spark):
    lines = spark.range(1000).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"))
    lookup = spark.range(500).select(F.col("id").alias("key"), (F.col("id") * 2).alias("double"))
    sent = lookups.with_lookup(lines, lookup, "key")
    salted = lookups.with_lookup(lines, lookup, "key", most=10)
    assert "Broadcast" not in salted._jdf.queryExecution().simpleString()
    assert sorted(map(tuple, sent.collect())) == sorted(map(tuple, salted.collect()))


def test_purchase_date_key_keeps_calendar_dates(spark):
    rows = spark.createDataFrame([(date(1999, 12, 31),), (date(2000, 1, 1),), (date(2016, 7, 1),), (None,)], "purchase_date date")
    assert [r[0] for r in rows.select(marts.purchase_date_key()).collect()] == [None, date(2000, 1, 1), None, None]
