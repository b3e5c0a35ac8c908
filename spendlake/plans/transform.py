"""Transform layer: quality flags, canonical suppliers and commodity codes.

All functions take the staged table (typed, trimmed, repaired accepted
rows) and return DataFrames; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.operators import flags as FL
from spendlake.operators.grouping import majority_vote, majority_votes
from spendlake.plans.staging import ROW_DIGEST
from spendlake.schema import FISCAL_START_MONTH

ENRICHED_COLUMNS = [
    "raw_row_id",
    "is_credit",
    "is_zero_price",
    "is_price_outlier",
    "price_consistency_flag",
    "is_exact_duplicate",
    "dup_occurrence",
    "fiscal_year_mismatch",
    "purchase_date_out_of_range",
]


def with_row_flags(staged: DataFrame) -> DataFrame:
    """Staged rows plus the five flags that a line's own values decide (no shuffle)."""
    return staged.select(
        "*",
        FL.credit_flag("total_price").alias("is_credit"),
        FL.zero_price_flag("total_price").alias("is_zero_price"),
        FL.price_inconsistency_flag("quantity", "unit_price", "total_price").alias("price_consistency_flag"),
        FL.fiscal_year_mismatch_flag("creation_date", "fiscal_year", FISCAL_START_MONTH).alias(
            "fiscal_year_mismatch"
        ),
        FL.date_out_of_range_flag("purchase_date", "creation_date").alias("purchase_date_out_of_range"),
    )


def with_quality_flags(staged_with_digest: DataFrame, outlier_threshold: float | None) -> DataFrame:
    """Staged rows plus the eight flags and ``group_size``.

    The only shuffle is the duplicate grouping on the row digest; the
    outlier threshold arrives as one scalar.
    """
    flagged = with_row_flags(staged_with_digest).withColumn(
        "is_price_outlier", FL.outlier_flag("total_price", outlier_threshold)
    )
    return FL.flag_exact_duplicates(flagged, ROW_DIGEST).drop(ROW_DIGEST)


def supplier_canonical(staged: DataFrame) -> DataFrame:
    """One name per supplier code: the most frequent, ties to the smallest."""
    voters = staged.filter(F.col("supplier_code").isNotNull() & F.col("supplier_name").isNotNull())
    return majority_vote(voters, ["supplier_code"], "supplier_name")


def code_fragments(codes: Column) -> Column:
    """Distinct non-empty LF-separated fragments, each without outer spaces."""
    parts = F.transform(F.split(F.trim(codes), "\n"), lambda x: F.trim(x))
    return F.array_distinct(F.filter(parts, lambda x: x != F.lit("")))


def po_classification(staged: DataFrame) -> DataFrame:
    """One row per accepted line and distinct code of its code list (no shuffle)."""
    return staged.select(
        "raw_row_id", F.explode(code_fragments(F.col("classification_codes_raw"))).alias("unspsc_code")
    )


def code_hierarchy(code: Column) -> dict[str, Column]:
    """Length, full-code test and zero-padded segment/family/class prefixes."""
    full = code.rlike(r"\A[0-9]{8}\z")
    return {
        "code_length": F.length(code).cast("int"),
        "is_full_code": full,
        "segment_code": F.when(full, F.rpad(F.substring(code, 1, 2), 8, "0")),
        "family_code": F.when(full, F.rpad(F.substring(code, 1, 4), 8, "0")),
        "class_code": F.when(full, F.rpad(F.substring(code, 1, 6), 8, "0")),
    }


TITLE_COLUMNS = ["commodity_title", "class_title", "family_title", "segment_title"]


def unspsc_codes(staged: DataFrame) -> DataFrame:
    """The code universe: main codes with voted titles, plus code-only list codes."""
    main = staged.filter(F.col("normalized_unspsc").isNotNull()).withColumnRenamed(
        "normalized_unspsc", "unspsc_code"
    )
    main_codes = main.select("unspsc_code").distinct()
    votes = majority_votes(main, ["unspsc_code"], TITLE_COLUMNS)
    unanimous = F.lit(True)
    for t in TITLE_COLUMNS:
        unanimous = unanimous & (F.coalesce(F.col(f"{t}__distinct"), F.lit(0)) <= 1)
    from_main = main_codes.join(votes, "unspsc_code", "left").select(
        "unspsc_code",
        *TITLE_COLUMNS,
        F.lit("from_normalized").alias("title_source"),
        unanimous.alias("title_has_majority"),
    )
    listed = po_classification(staged).select("unspsc_code").distinct()
    code_only = listed.join(main_codes, "unspsc_code", "left_anti").select(
        "unspsc_code",
        *[F.lit(None).cast("string").alias(t) for t in TITLE_COLUMNS],
        F.lit("code_only").alias("title_source"),
        F.lit(None).cast("boolean").alias("title_has_majority"),
    )
    codes = from_main.unionByName(code_only)
    h = code_hierarchy(F.col("unspsc_code"))
    return codes.select(
        "unspsc_code",
        h["code_length"].alias("code_length"),
        h["is_full_code"].alias("is_full_code"),
        h["segment_code"].alias("segment_code"),
        h["family_code"].alias("family_code"),
        h["class_code"].alias("class_code"),
        *TITLE_COLUMNS,
        "title_source",
        "title_has_majority",
    )
