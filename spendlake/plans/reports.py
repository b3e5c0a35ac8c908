"""The dataset report of a raw export: one long table of findings.

Every section comes from the profiling operators; the report is a single
DataFrame of (section, column_name, metric, value) rows so that it can be
written, queried or rendered by any front end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.operators import profile as P

REPORT_SCHEMA = "section string, column_name string, metric string, value string"


def _long(df: DataFrame, section: str, key: str | None, metrics: list[str]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value")) for m in metrics])
    name = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(F.lit(section).alias("section"), name.alias("column_name"), F.explode(cells).alias("c")).select(
        "section", "column_name", "c.metric", "c.value"
    )


def dataset_report(records: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Counts, column profiles, top values, anomalies, date formats, prices, variants, duplicates."""
    cols = list(records.columns)
    counts = P.value_counts(records, cols)
    sections = [
        _long(records.agg(F.count(F.lit(1)).alias("rows"), F.lit(len(cols)).alias("columns")), "dataset", None, ["rows", "columns"]),
        _long(P.profile_columns(records, cols, counts), "column_profile", "column_name",
              ["non_null", "null_count", "null_pct", "distinct", "min_value", "max_value"]),
        P.top_values(records, cols, 10, counts).select(
            F.lit("top_values").alias("section"),
            "column_name",
            F.concat(F.lit("rank_"), F.col("rank").cast("string")).alias("metric"),
            F.to_json(F.struct("value", "count")).alias("value"),
        ),
        P.column_anomalies(records, cols).select(
            F.lit("anomalies").alias("section"), "column_name", F.col("kind").alias("metric"), F.col("value_count").cast("string").alias("value")
        ),
        _long(P.date_format_census(records, cols), "date_formats", "column_name",
              ["m_d_yyyy", "m_d_yyyy_time", "iso", "unrecognised", "mixed"]),
    ]
    prices = [c for c in ("unit_price", "total_price") if c in cols]
    if prices:
        sections.append(_long(P.price_sanity(records, prices), "price_sanity", "column_name",
                              ["non_null", "unparseable", "zero", "negative", "min_value", "max_value"]))
    if "supplier_code" in cols and "supplier_name" in cols:
        variants = P.name_variants(records, "supplier_code", "supplier_name", 5)
        sections.append(_long(variants.withColumn("worst", F.to_json("worst")), "supplier_name_variants", None,
                              ["codes_total", "codes_with_variants", "worst"]))
    sections.append(_long(P.duplicate_summary(records, cols), "duplicates", None,
                          ["rows", "duplicate_rows", "extra_copies", "duplicate_pct"]))
    if lines is not None:
        totals = lines.agg(
            F.sum("physical_lines").alias("physical_lines"),
            F.sum("logical_records").alias("logical_records"),
            F.count_if(~F.col("lines_agree")).alias("files_with_inner_line_breaks"),
        )
        sections.append(_long(totals, "lines", None, ["physical_lines", "logical_records", "files_with_inner_line_breaks"]))
    return reduce(lambda a, b: a.unionByName(b), sections)
