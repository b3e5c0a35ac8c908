"""Lines of smaller orders, typed and cleaned, with the supplier details valid on their date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions import cleaning as C

HISTORY_COLUMNS = ["supplier_name", "supplier_zip5"]
TEXT_COLUMNS = ["department_name", "supplier_code", "purchase_order_number", "acquisition_method"]


def parse_small_orders(lines: DataFrame) -> DataFrame:
    """Typed lines with ``reason``, which names every failed check and is null if there is none."""
    repaired = C.with_mojibake_repaired(
        lines.withColumns({"_item_name": F.col("item_name"), "_item_description": F.col("item_description")}),
        ["_item_name", "_item_description"],
    )
    created, total = C.parse_us_date("creation_date"), C.parse_money("total_price")

    def failure(failed: Column, column: str) -> Column:
        return F.when(failed, F.concat(F.lit(f"{column} unparseable: "), F.coalesce(column, F.lit("<null>"))))

    reason = F.concat_ws(
        "; ", failure(created.isNull(), "creation_date"), failure(F.col("total_price").isNotNull() & total.isNull(), "total_price")
    )
    return repaired.select(
        "small_line_id", created.alias("creation_date"), *[C.strip_spaces(c).alias(c) for c in TEXT_COLUMNS],
        C.strip_spaces("normalized_unspsc").alias("unspsc_code"), C.collapse_whitespace(F.col("_item_name")).alias("item_name"),
        C.collapse_whitespace(F.col("_item_description")).alias("item_description"), total.alias("total_price"),
        F.nullif(reason, F.lit("")).alias("reason"),
    )


def supplier_details(staged: DataFrame, days: DataFrame) -> DataFrame:
    """Latest known name and ZIP code of a supplier on each of ``days`` (supplier_code, creation_date).

    Lines are first reduced to one row per supplier and day, whose value is
    that of the largest raw_row_id.  The latest one is then carried forward
    over a supplier's days, which are few however many lines it has.
    """
    known = staged.filter(F.col("supplier_code").isNotNull()).groupBy("supplier_code", "creation_date").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("raw_row_id"))).alias(c) for c in HISTORY_COLUMNS]
    )
    asked = days.dropna().distinct().withColumn("asked", F.lit(True))
    both = known.join(asked, ["supplier_code", "creation_date"], "full")
    so_far = Window.partitionBy("supplier_code").orderBy("creation_date")
    carried = both.select("supplier_code", "creation_date", "asked", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in HISTORY_COLUMNS])
    return carried.filter("asked").drop("asked")


def stage_small_orders(parsed: DataFrame, staged: DataFrame) -> DataFrame:
    """Accepted lines of ``parsed`` with the supplier's name and ZIP code as of their date.

    ``staged`` are the accepted lines of the large export; rows that were
    created later than a line never change it.  Lines meet the history by
    supplier and day, so a large supplier is spread over its days.
    """
    accepted = parsed.filter("reason is null").drop("reason")
    days = ["supplier_code", "creation_date"]
    return accepted.join(supplier_details(staged, accepted.select(*days)), days, "left").select(
        "small_line_id", "creation_date", "department_name", "supplier_code", *HISTORY_COLUMNS, "purchase_order_number",
        "acquisition_method", "unspsc_code", "item_name", "item_description", "total_price",
    )


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason is not null").select("small_line_id", "reason")
