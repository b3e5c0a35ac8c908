"""Exact duplicates among documents, found without gathering any group.

Digests are counted first: each task combines its own rows, a salt spreads
what is left of a digest over many tasks, and the salts' winners meet last.
Only texts whose digest occurs more than once are then compared in full, by
the same three steps with the text itself as part of the key.  A text held
by a third of all rows therefore costs one row per task and salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.sources.scratch import spill
from spendlake.sources.tables import read_table

SALTS = 32
# A digest's copies meet their groups in one more task for so many rows.
ROWS_PER_SALT = 1000


def _combine(rows: DataFrame, keys: list[str], salt: Column) -> DataFrame:
    """Size and largest doc_id per key: within tasks, then per salt, then over all salts."""
    by_salt = rows.groupBy(*keys, salt.alias("_salt")).agg(
        F.count(F.lit(1)).alias("_size"), F.max("doc_id").alias("_keep")
    )
    return by_salt.groupBy(*keys).agg(F.sum("_size").alias("group_size"), F.max("_keep").alias("keep_id"))


def exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per document with the duplicate group that it belongs to.

    Returns doc_id, keep_id (the largest doc_id among equal texts),
    group_size, kept and text_sha256.  Texts are equal when every character
    is; null counts as empty, so all null and empty texts form one group.
    ``doc_id`` should be unique; rows that repeat an id and its text count
    one by one, and each reports ``kept`` for the id.
    """
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("text_sha256"))
    digests = spill(_combine(rows.drop("text"), ["text_sha256"], salt), "exact-digests")
    repeated = digests.filter("group_size > 1").select("text_sha256", F.col("group_size").alias("_copies"))
    marked = rows.join(repeated, "text_sha256", "left")

    # Texts of repeated digests are compared in full; one digest may then give several groups.
    copies = spill(marked.filter("_copies is not null"), "exact-copies")
    spread = F.least(F.ceil(F.col("_copies") / ROWS_PER_SALT), F.lit(salts)).cast("int")
    keys = ["text_sha256", "_copies", "text"]
    groups = _combine(copies, keys, salt).withColumn("_salt", F.explode(F.sequence(F.lit(0), spread - 1)))
    grouped = copies.withColumn("_salt", F.pmod(F.xxhash64("doc_id"), spread).cast("int")).join(groups, [*keys, "_salt"])
    single = digests.filter("group_size = 1")
    columns = ["doc_id", "keep_id", "group_size", "text_sha256"]
    return (
        grouped.select(*columns)
        .unionByName(single.select(F.col("keep_id").alias("doc_id"), "keep_id", "group_size", "text_sha256"))
        .select("doc_id", "keep_id", "group_size", F.equal_null("doc_id", "keep_id").alias("kept"), "text_sha256")
    )


def deduplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of identical texts; the largest id of a group is kept."""
    return exact_duplicates(read_table(spark, root, "documents"))
