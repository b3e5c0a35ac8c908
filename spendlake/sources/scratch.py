"""Shared scratch space: the session's checkpoint folder and written tables.

Intermediate results that several later passes read are written once as
Parquet under the checkpoint folder, which on a cluster is shared storage
every executor can reach.  Reading them back gives short plans, column
pruning and pushed-down filters, and a lost executor only re-reads files
instead of recomputing the upstream work.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, the cluster's shared scratch space.

    Taken from ``spark.checkpoint.dir`` when set; a local session without
    one gets a fresh temporary folder.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
        elif spark.sparkContext.master.startswith("local"):
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spendlake-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        base = spark.sparkContext.getCheckpointDir()
    return base


def shared_folder(spark: SparkSession, name: str) -> str:
    """A folder named ``name`` under the shared checkpoint directory."""
    return os.path.join(ensure_checkpoint_dir(spark), name)


def new_run_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing what was there, and read it back.

    Zstandard halves the size of text columns against the default codec.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def spill(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder ``name/<run id>`` of the scratch space and read it back."""
    return write_table(df, os.path.join(shared_folder(df.sparkSession, name), new_run_id()))


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the current version of the table in ``folder`` and read it back.

    Versions lie side by side, so whoever still reads the one before isn't
    disturbed.
    """
    run = new_run_id()
    written = write_table(df, os.path.join(folder, "versions", run))
    df.sparkSession.createDataFrame([(run,)], "version string").write.mode("append").parquet(os.path.join(folder, "current"))
    return written


def current_table(spark: SparkSession, folder: str) -> DataFrame:
    """The version that ``replace_table`` wrote last."""
    latest = spark.read.parquet(os.path.join(folder, "current")).selectExpr("max(version)").first()[0]
    return spark.read.parquet(os.path.join(folder, "versions", latest))
