"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, root) and gives the documents that go on, with
the columns of the documents table; the last gives the packed sequences.
``run`` writes each stage's result to the shared scratch space and reads it
back as the next one's input, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.decontamination import benchmark_hits
from spendlake.llm.line_dedup import remove_spread_lines
from spendlake.llm.near_dedup import near_duplicates
from spendlake.llm.packing import pack
from spendlake.llm.quality import score_quality, train_quality
from spendlake.sources.scratch import spill
from spendlake.sources.tables import read_table

LEAST_QUALITY = 0.5


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, train_quality(docs, labels))
    return scored.filter(F.col("quality_score") >= LEAST_QUALITY).select(docs.columns)


def remove_boilerplate_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without boilerplate lines; those that held nothing else go."""
    cleaned = remove_spread_lines(docs).filter("n_removed = 0 or trim(text) != ''")
    return cleaned.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each class of near duplicates, the document with the smallest id."""
    dropped = near_duplicates(docs).filter("doc_id != class_id")
    # They grow with the corpus, so they are never broadcast.
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of a benchmark."""
    hits = benchmark_hits(docs, read_table(spark, root, "benchmark"))
    return docs.join(hits.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place of every remaining document's tokens in the training sequences."""
    return pack(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_boilerplate_lines),
    ("near dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table of ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = spill(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
