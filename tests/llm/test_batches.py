"""Texts reach Python in batches of bounded size, whole and in full number."""

from __future__ import annotations

import pyarrow as pa
import pytest

from spendlake.llm.batches import BATCH_BYTES, in_small_batches

SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def limit(spark):
    """The session's configuration, with its batch limit put back afterwards."""
    before = spark.conf.get(SETTING, None)
    spark.conf.unset(SETTING)
    yield spark.conf
    spark.conf.unset(SETTING)
    if before is not None:
        spark.conf.set(SETTING, before)


def test_batches_are_bounded_and_whole(spark, limit):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"rows": pa.array([batch.num_rows]), "bytes": pa.array([batch.nbytes])})

    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat('x', if(id = 7, 20000000, 10000)) AS text")
    found = in_small_batches(texts).mapInArrow(sizes, "rows bigint, bytes bigint").collect()
    assert sum(r["rows"] for r in found) == 3000
    assert sum(r["bytes"] for r in found) >= 2999 * 10_000 + 20_000_000
    assert sum(r["bytes"] > BATCH_BYTES * 1.1 for r in found) == 1  # only the one with the very long text


def test_a_limit_of_the_session_stays(spark, limit):
    limit.set(SETTING, "1000000")
    in_small_batches(spark.range(1))
    assert limit.get(SETTING) == "1000000"
