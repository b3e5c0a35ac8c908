"""Benchmark passages in documents, found by winnowed fingerprints.

A text's fingerprints are the smallest hash of every six consecutive
five-word grams.  Two texts that share ten words in a row share six such
grams and so at least one fingerprint: no long enough passage is missed,
though most grams are never compared.  Documents that share a fingerprint
with a benchmark item are then compared with the items' ten-word windows
word by word, and overlapping hits extend to the whole shared span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.sources.scratch import spill
from spendlake.sources.tables import read_table

WINDOW = 10
GRAM = 5
GRAMS = WINDOW - GRAM + 1
BLOCK_WORDS = 4096
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-case words: runs of digits, letters and non-ASCII characters; none for null."""
    found = F.array_remove(F.split(F.translate(text, UPPER, LOWER), NO_WORD), "")
    return F.coalesce(found, F.array().cast("array<string>"))


def _runs(items: str, length: int, make) -> Column:
    """``make`` of every ``length`` consecutive elements of an array column."""
    starts = F.sequence(F.lit(1), F.size(items) - length + 1)
    return F.when(F.size(items) >= length, F.transform(starts, lambda at: make(F.slice(items, at, length))))


def _windows(text: DataFrame, lengths: list[int]) -> DataFrame:
    """(doc_id, _length, _at, _window): every run of each length of words, joined by spaces.

    Texts are cut into overlapping blocks first, so that no row holds all
    windows of a very long one.
    """
    block = F.slice("_words", F.col("_from") + 1, BLOCK_WORDS + max(lengths) - 1)
    blocks = text.withColumn("_from", F.explode(F.sequence(F.lit(0), F.size("_words"), F.lit(BLOCK_WORDS)))).select(
        "doc_id", "_from", block.alias("_block")
    )
    runs = F.array(
        *[
            F.struct(
                F.lit(n).alias("length"),
                F.slice(_runs("_block", n, lambda run: F.array_join(run, " ")), 1, BLOCK_WORDS).alias("windows"),
            )
            for n in lengths
        ]
    )
    return (
        blocks.select("doc_id", "_from", F.explode(runs).alias("_run"))
        .select("doc_id", "_from", F.col("_run.length").alias("_length"), F.posexplode("_run.windows").alias("_at", "_window"))
        .withColumn("_at", F.col("_from") + F.col("_at"))
        .drop("_from")
    )


def _fingerprints(table: DataFrame, key: str) -> DataFrame:
    """(key, _print): the distinct winnowed fingerprints of texts with at least ten words."""
    return (
        table.select(key, _runs("_words", GRAM, F.xxhash64).alias("_grams"))
        .select(key, F.explode(F.array_distinct(_runs("_grams", GRAMS, F.array_min))).alias("_print"))
    )


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_hit, items) of documents that hold a window of a benchmark item.

    A window is ten consecutive words of an item, or all words of a shorter
    one.  n_hit counts the document's words inside any occurrence of a
    window; items lists the ids of the items found, sorted as strings.
    """
    text = docs.select(F.col("doc_id"), words(F.col("text")).alias("_words"))
    items = spill(
        benchmark.select(F.col("item_id").cast("string").alias("_item"), words(F.col("text")).alias("_words"))
        .filter(F.size("_words") > 0)
        .distinct(),
        "benchmark-words",
    )
    length = F.least(F.size("_words"), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.size("_words") - length + 1)
    windows = spill(
        items.select(
            "_item",
            length.alias("_length"),
            F.explode(F.transform(starts, lambda at: F.array_join(F.slice("_words", at, length), " "))).alias("_window"),
        ).distinct(),
        "benchmark-windows",
    )
    prints = spill(_fingerprints(items, "_item").select("_print").distinct(), "benchmark-prints")
    likely = _fingerprints(text, "doc_id").join(prints, "_print").select("doc_id")
    # Items of fewer than ten words have one window, too short to share a fingerprint.
    lengths = sorted(r["_length"] for r in windows.select("_length").distinct().collect())
    if short := [n for n in lengths if n < WINDOW]:
        whole = windows.filter(F.col("_length") < WINDOW).select("_length", "_window").distinct()
        likely = likely.unionByName(_windows(text, short).join(whole, ["_length", "_window"]).select("doc_id"))
    likely = spill(likely.distinct(), "likely-contaminated")

    found = text.join(likely, "doc_id", "left_semi")
    hits = spill(
        _windows(found, lengths or [WINDOW])
        .join(windows, ["_length", "_window"])
        .select("doc_id", "_at", "_length", "_item"),
        "benchmark-hits",
    )
    covered = (
        hits.select("doc_id", "_at", "_length")
        .distinct()
        .select("doc_id", F.explode(F.sequence("_at", F.col("_at") + F.col("_length") - 1)).alias("_word"))
        .distinct()
        .groupBy("doc_id")
        .agg(F.count("_word").alias("n_hit"))
    )
    named = hits.groupBy("doc_id").agg(F.sort_array(F.collect_set("_item")).alias("items"))
    return covered.join(named, "doc_id")


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document with the benchmark passages that it holds.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 and contaminated.
    items_sha256 is the SHA-256 of the found item ids, sorted as strings and
    joined by commas.  Null texts have no words.  Items with a null id mark
    words but aren't counted; repeated items count once.  Rows that share a
    doc_id are judged together; without one they never count as hit.
    """
    hits = spill(benchmark_hits(docs, benchmark), "contaminated")
    n_words = F.size(F.array_remove(F.split("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), ""))
    return (
        docs.select("doc_id", F.greatest(F.coalesce(n_words, F.lit(0)), F.lit(0)).cast("bigint").alias("n_words"))
        .join(hits, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
            F.when(F.col("items").isNull(), 0).otherwise(F.size("items")).cast("bigint").alias("n_items"),
            F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def decontaminate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the benchmark passages that it holds."""
    return find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
