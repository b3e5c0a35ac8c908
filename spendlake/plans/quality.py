"""Warehouse-wide checks, reconciliation and the rule-outcome report.

Every function takes a ``SpendModel`` (or its tables) and returns a small
DataFrame of counts.  Guarding functions (``assert_*``) run the check and
raise ``CheckFailed`` so that a refresh stops before publishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions import cleaning as C
from spendlake.functions.cleaning import fiscal_year_label
from spendlake.operators import checks as K
from spendlake.plans.model import SpendModel
from spendlake.plans.staging import CHECK_FAILED, HARD_CHECKS, REJECTED_FLAG, REPAIRED, repair_inputs
from spendlake.plans.transform import ENRICHED_COLUMNS, code_hierarchy
from spendlake.schema import COVERAGE_END, COVERAGE_START, FLAG_COLUMNS


# Child table and key, parent table and key.
RELATIONS: list[tuple[str, str, str, str]] = [
    ("rejected_rows", "raw_row_id", "po_raw", "raw_row_id"),
    ("purchase_orders_enriched", "raw_row_id", "purchase_orders", "raw_row_id"),
    ("po_classification", "raw_row_id", "purchase_orders", "raw_row_id"),
    ("fact_purchase_orders", "raw_row_id", "purchase_orders", "raw_row_id"),
    ("fact_purchase_orders", "supplier_code", "dim_supplier", "supplier_code"),
    ("fact_purchase_orders", "department_key", "dim_department", "department_key"),
    ("fact_purchase_orders", "unspsc_code", "dim_unspsc", "unspsc_code"),
    ("fact_purchase_orders", "creation_date_key", "dim_date", "date_key"),
    ("fact_purchase_orders", "purchase_date_key", "dim_date", "date_key"),
    ("bridge_po_classification", "raw_row_id", "fact_purchase_orders", "raw_row_id"),
    ("bridge_po_classification", "unspsc_code", "dim_unspsc", "unspsc_code"),
]


def foreign_key_report(t: dict[str, DataFrame], raw: DataFrame) -> DataFrame:
    """Orphan counts for every parent-child relation among the tables in ``t`` and the raw table."""
    t = dict(t, po_raw=raw)
    present = [r for r in RELATIONS if r[0] in t and r[2] in t]
    return K.orphan_rows([(t[c], [ck], t[p], [pk], f"{c}.{ck}") for c, ck, p, pk in present])


def fact_orphan_report(fact: DataFrame, m: SpendModel) -> DataFrame:
    """Orphan counts for the keys of the written ``fact``.

    The dimensions' keys are enough for that: suppliers with a name, and all
    codes on the lines.
    """
    keys = {
        "fact_purchase_orders": fact,
        "dim_supplier": m.staged.dropna(subset=["supplier_code", "supplier_name"]).select("supplier_code").distinct(),
        "dim_department": m.dim_department,
        "dim_unspsc": m.staged.select(F.col("normalized_unspsc").alias("unspsc_code")).dropna().distinct(),
        "dim_date": m.dim_date,
    }
    found = [r for r in RELATIONS if r[0] == "fact_purchase_orders" and r[2] in keys]
    return K.orphan_rows([(fact, [ck], keys[p], [pk], f"{c}.{ck}") for c, ck, p, pk in found])


UNIQUE_KEYS: list[tuple[str, list[str]]] = [
    ("po_raw", ["raw_row_id"]),
    ("rejected_rows", ["raw_row_id"]),
    ("supplier_canonical", ["supplier_code"]),
    ("unspsc_codes", ["unspsc_code"]),
    ("po_classification", ["raw_row_id", "unspsc_code"]),
    ("dim_date", ["date_key"]),
    ("dim_department", ["department_key"]),
    ("dim_department", ["department_name"]),
    ("dim_supplier", ["supplier_code"]),
    ("dim_unspsc", ["unspsc_code"]),
    ("fact_purchase_orders", ["raw_row_id"]),
    ("bridge_po_classification", ["raw_row_id", "unspsc_code"]),
]


def unique_key_report(t: dict[str, DataFrame], raw: DataFrame) -> DataFrame:
    """Repeated keys of the raw table and of every table in ``t`` that has a key."""
    tables = dict(t, po_raw=raw)
    return K.repeated_keys([(tables[name], keys, name) for name, keys in UNIQUE_KEYS if name in tables])


_CODE_REQUIRED = ["unspsc_code", "code_length", "is_full_code", "title_source"]


def required_columns(t: dict[str, DataFrame]) -> list[tuple[str, list[str]]]:
    """The columns that each table in ``t`` must fill."""
    calendar = t["dim_date"].columns if "dim_date" in t else []
    required = [
        ("purchase_orders", ["raw_row_id", "creation_date", "calcard"]),
        ("purchase_orders_enriched", list(ENRICHED_COLUMNS)),
        ("fact_purchase_orders", ["raw_row_id", "department_key", "creation_date_key", *FLAG_COLUMNS]),
        ("supplier_canonical", ["supplier_code", "supplier_name"]),
        ("unspsc_codes", _CODE_REQUIRED),
        ("dim_date", list(calendar)),
        ("dim_department", ["department_key", "department_name"]),
        ("dim_supplier", ["supplier_code", "supplier_name"]),
        ("dim_unspsc", _CODE_REQUIRED),
    ]
    return [(name, columns) for name, columns in required if name in t]


def required_column_report(t: dict[str, DataFrame]) -> DataFrame:
    return K.union_all([K.null_rows(t[name], cols, name) for name, cols in required_columns(t)])


def functional_dependency_report(t: dict[str, DataFrame]) -> DataFrame:
    staged, dim = t["purchase_orders"], t["dim_unspsc"]
    deps = [
        (dim, "family_code", "family_title", "dim_unspsc.family_code->family_title"),
        (dim, "segment_code", "segment_title", "dim_unspsc.segment_code->segment_title"),
        (staged, "family", "family_title", "staging.family->family_title"),
        (staged, "segment", "segment_title", "staging.segment->segment_title"),
        (staged, "class", "class_title", "staging.class->class_title"),
        (staged, "normalized_unspsc", "commodity_title", "staging.normalized_unspsc->commodity_title"),
        (staged, "supplier_code", "supplier_name", "staging.supplier_code->supplier_name"),
    ]
    return K.union_all([K.functional_dependency(df, k, v, name) for df, k, v, name in deps])


def reconcile_counts(m: SpendModel) -> DataFrame:
    """One row of layer counts; ``balanced`` when no raw row is lost or doubled."""
    routed = m.parsed.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~F.col(REJECTED_FLAG)).alias("accepted_rows"),
        F.count_if(F.col(REJECTED_FLAG)).alias("rejected_rows"),
    )
    # The fact holds the enriched lines that have a department.
    enriched = m.flagged.agg(
        F.count(F.lit(1)).alias("enriched_rows"), F.count("department_name").alias("fact_rows")
    )
    row = routed.crossJoin(enriched)
    balanced = (F.col("raw_rows") == F.col("accepted_rows") + F.col("rejected_rows")) & (
        F.col("enriched_rows") == F.col("accepted_rows")
    )
    return row.select(
        *[F.col(c).cast("bigint") for c in ["raw_rows", "accepted_rows", "rejected_rows", "enriched_rows", "fact_rows"]],
        balanced.alias("balanced"),
        (F.col("accepted_rows") - F.col("fact_rows")).cast("bigint").alias("fact_loss"),
    )


def assert_balanced(counts: DataFrame) -> dict:
    row = counts.first().asDict()
    if not row["balanced"]:
        raise K.CheckFailed(f"layer counts do not reconcile: {row}")
    return row


REPAIRED_TEXT = ["supplier_name", "item_name", "item_description", "commodity_title"]


def audit_columns() -> dict[str, Column]:
    """What the report needs of each raw row beside its parsed values."""
    extra = {"remove_amerisource": F.col("remove_amerisource")}
    for c, x in repair_inputs().items():
        fixed = F.col(REPAIRED + c)
        extra[f"_changed_{c}"] = fixed != x
        extra[f"_marked_{c}"] = C.has_mojibake_marker(fixed)
    return extra


def quality_report(m: SpendModel) -> DataFrame:
    """Outcome of every cleaning and quality rule as (rule, row_count).

    ``m`` parses its rows with ``audit_columns``, so that raw text is read once.
    """
    audit = m.parsed
    accepted = ~F.col(REJECTED_FLAG)
    changed = sum((F.count_if(accepted & F.col(f"_changed_{c}")) for c in REPAIRED_TEXT), F.lit(0))
    marked = sum((F.count_if(accepted & F.col(f"_marked_{c}")) for c in REPAIRED_TEXT), F.lit(0))
    routing = audit.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(accepted).alias("accepted_rows"),
        F.count_if(~accepted).alias("rejected_rows"),
        *[F.count_if(F.col(CHECK_FAILED + c)).alias(f"rejected_{c}") for c, _, _ in HARD_CHECKS],
        F.count(F.col("remove_amerisource")).alias("dropped_column_values"),
        changed.alias("repaired_values"),
        marked.alias("unrepairable_values"),
    )
    flags = m.flagged.agg(
        F.count_if("is_credit").alias("credit_lines"),
        F.count_if("is_zero_price").alias("zero_price_lines"),
        F.count_if("is_price_outlier").alias("outlier_lines"),
        F.count_if("price_consistency_flag").alias("inconsistent_lines"),
        F.count_if("is_exact_duplicate").alias("duplicate_lines"),
        F.count_if(F.col("dup_occurrence") > 1).alias("extra_copies"),
        F.count_if("fiscal_year_mismatch").alias("fiscal_mismatch_lines"),
        F.count_if("purchase_date_out_of_range").alias("date_out_of_range_lines"),
        F.count_if(F.col("department_name").isNull()).alias("fact_loss"),
    )
    wide = routing.crossJoin(flags)
    rules = [
        "raw_rows",
        "accepted_rows",
        "rejected_rows",
        *[f"rejected_{c}" for c, _, _ in HARD_CHECKS],
        "credit_lines",
        "zero_price_lines",
        "outlier_lines",
        "inconsistent_lines",
        "duplicate_lines",
        "extra_copies",
        "fiscal_mismatch_lines",
        "date_out_of_range_lines",
        "fact_loss",
        "dropped_column_values",
        "repaired_values",
        "unrepairable_values",
    ]
    cells = [F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("row_count")) for r in rules]
    return wide.select(F.explode(F.array(*cells)).alias("r")).select("r.*")


def creation_date_coverage(staged: DataFrame, start: str = COVERAGE_START, end: str = COVERAGE_END) -> DataFrame:
    """Accepted lines created outside the fiscal years the extract covers."""
    d = F.col("creation_date")
    outside = (d < F.lit(start).cast("date")) | (d > F.lit(end).cast("date"))
    return staged.filter(outside).select("raw_row_id", "creation_date", fiscal_year_label(d).alias("fiscal_year"))


def _outcome(left, right):
    return (
        F.when(left.isNull() & right.isNull(), "both_null")
        .when(left.isNull(), "left_null")
        .when(right.isNull(), "right_null")
        .when(left == right, "equal")
        .otherwise("differ")
    )


def column_agreement(staged: DataFrame) -> DataFrame:
    """Counts of equal, differing and null-sided values for columns that should agree."""
    h = code_hierarchy(F.col("normalized_unspsc"))
    pairs = [
        ("location_zip", F.col("location_zip"), F.col("supplier_zip_code_raw")),
        ("class", F.col("class"), h["class_code"]),
        ("family", F.col("family"), h["family_code"]),
        ("segment", F.col("segment"), h["segment_code"]),
    ]
    cells = F.array(*[F.struct(F.lit(name).alias("pair"), _outcome(a, b).alias("outcome")) for name, a, b in pairs])
    return (
        staged.select(F.explode(cells).alias("c"))
        .groupBy("c.pair", "c.outcome")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def dependency_audit(staged: DataFrame) -> DataFrame:
    """How far one-to-one assumptions hold: zip to coordinates, name to code, code to qualifications."""
    coords = F.when(
        F.col("location_lat").isNotNull() & F.col("location_lon").isNotNull(),
        F.struct("location_lat", "location_lon"),
    )
    deps = [
        ("location_zip->coordinates", staged.select(F.col("location_zip").alias("k"), coords.alias("v"))),
        ("supplier_name->supplier_code", staged.select(F.col("supplier_name").alias("k"), F.col("supplier_code").alias("v"))),
        (
            "supplier_code->supplier_qualifications",
            staged.select(F.col("supplier_code").alias("k"), F.col("supplier_qualifications").alias("v")),
        ),
    ]
    return K.union_all(
        [
            K.dependency_counts(df, "k", "v").select(
                F.lit(name).alias("dependency"),
                F.col("keys").alias("determinants"),
                F.col("violating_keys").alias("violating"),
                "max_values",
            )
            for name, df in deps
        ]
    )

