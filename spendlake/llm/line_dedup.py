"""Removal of boilerplate lines that spread over many sites, and of repeated long lines.

How widely a line spreads is the number of distinct sites that carry it.  A
small HyperLogLog sketch per line hash estimates that; sketches merge by
aggregation, so a line that a third of all documents carry costs one sketch
per task.  Lines whose estimate lies near the threshold get an exact count.  A
line of more than 50 words doesn't recur by chance, so it counts as repeated
from the second document on, whatever the sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.sources.scratch import spill
from spendlake.sources.tables import read_table

LEAST_SITES = 5
# Longer lines go from the second document on.
LONG_WORDS = 50
SKETCH_SIZE_LOG2 = 8
# Four standard errors of a sketch of that size.
MARGIN = 4 * 1.04 / 2 ** (SKETCH_SIZE_LOG2 / 2)
HASHES = ["_hash", "_hash2"]


def _lines(docs: DataFrame) -> DataFrame:
    """(_id, _site, _at, _long, two hashes) of every line that holds more than white space.

    Outer spaces and a carriage return at the end don't count.
    """
    line = F.ltrim(F.rtrim("_line", F.lit(" \r")))
    return (
        docs.select(
            F.col("doc_id").alias("_id"),
            F.coalesce("source", F.lit("")).alias("_site"),
            F.posexplode(F.split("text", "\n")).alias("_at", "_line"),
        )
        .filter(line.rlike(r"\S"))
        .select(
            "_id",
            "_site",
            "_at",
            line.rlike(rf"^(?:\S++\s++){{{LONG_WORDS}}}\S").alias("_long"),
            F.xxhash64(line).alias("_hash"),
            F.xxhash64(F.lit(1), line).alias("_hash2"),
        )
    )


def spread_lines(docs: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """Hashes of the lines on at least ``least_sites`` sites, with where each occurs first.

    Lines of more than ``LONG_WORDS`` words are among them from two documents on.
    """
    sketches = _lines(docs).groupBy(*HASHES).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("_site", F.lit(SKETCH_SIZE_LOG2))).alias("_sites"),
        F.min(F.when(F.col("_id").isNotNull(), F.struct("_id", "_at"))).alias("_first"),
        # The smallest and the largest id differ from the second document on.
        F.coalesce(F.max("_long") & (F.min("_id") != F.max("_id")), F.lit(False)).alias("_repeated"),
    )
    likely = spill(sketches.filter(F.col("_repeated") | (F.col("_sites") >= least_sites * (1 - MARGIN))), "spread-lines")
    sure = F.col("_repeated") | (F.col("_sites") > least_sites * (1 + MARGIN))
    near = likely.filter(~sure).select(*HASHES)
    exact = (
        _lines(docs)
        .join(near, HASHES)
        .groupBy(*HASHES, "_site")
        .agg(F.lit(1).alias("_one"))
        .groupBy(*HASHES)
        .agg(F.count("_one").alias("_exact"))
        .filter(F.col("_exact") >= least_sites)
        .select(*HASHES)
    )
    return likely.filter(sure).select(*HASHES, "_first").unionByName(
        likely.filter(~sure).join(exact, HASHES).select(*HASHES, "_first")
    )


def remove_spread_lines(docs: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """All rows and columns of ``docs``, without lines that ``least_sites`` sites or more carry.

    Lines of more than 50 words go as soon as two documents carry them, also
    on one site.  Adds n_removed, the number of lines taken out.  A line stays
    where it occurs first (smallest doc_id), so no content is lost.  Lines
    are compared without their outer spaces and line ends; empty ones stay.  ``docs`` needs doc_id, text and
    source; a null source is a site of its own.  Null texts stay null, and
    rows with a null doc_id stay as they are.
    """
    spread = spill(spread_lines(docs, least_sites), "boilerplate-lines")
    removed = spill(
        _lines(docs)
        .join(spread, HASHES)
        .filter((F.col("_id") != F.col("_first._id")) | (F.col("_at") != F.col("_first._at")))
        .groupBy("_id")
        .agg(F.collect_set("_at").alias("_removed")),
        "removed-lines",
    )
    kept = F.filter(F.split("text", "\n"), lambda _, at: ~F.array_contains("_removed", at))
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    columns = [F.col(f"`{c}`") if c != "text" else text.alias("text") for c in docs.columns if c != "n_removed"]
    # The documents that lose lines grow with the corpus, so they are never broadcast.
    return docs.join(removed.hint("merge"), docs["doc_id"] == removed["_id"], "left").select(
        *columns, F.coalesce(F.size("_removed"), F.lit(0)).alias("n_removed")
    )


def remove_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without boilerplate and repeated long lines, and how many lines went."""
    return remove_spread_lines(read_table(spark, root, "documents")).select("doc_id", "source", "text", "n_removed")
