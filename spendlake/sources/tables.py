"""Reading the source tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLE = "po_raw"
EXPORT_FILES_TABLE = "po_export_files"
COLUMN_MAP_TABLE = "po_column_map"
SMALL_ORDERS_TABLE = "po_small_orders"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    """The raw purchase-line table: ``raw_row_id`` plus 32 verbatim text columns."""
    return spread(read_table(spark, root, RAW_TABLE))


def spread(df: DataFrame) -> DataFrame:
    """Deal out the rows of a table that is no larger than one scan split.

    Such a table may be a single row group, which one task would scan and
    parse alone.  At most one split's bytes are ever shuffled; every larger
    table passes untouched, however many cores there are.
    """
    spark = df.sparkSession
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    split = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes")
    )
    return df.repartition(spark.sparkContext.defaultParallelism) if size <= split else df
