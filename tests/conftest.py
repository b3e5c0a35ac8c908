"""Shared fixtures: one local Spark session and DuckDB over the test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["po_raw", "po_export_files", "po_column_map", "po_small_orders"]


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("spendlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        # Local mode runs the executors inside this JVM.
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spendlake-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def root() -> str:
    # SPENDLAKE_TEST_SCALE picks another folder, such as "odd" (nulls and repeats).
    return data_root(os.environ.get("SPENDLAKE_TEST_SCALE", "sf0.01"))


@pytest.fixture(scope="session")
def duck(root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    yield con
    con.close()
