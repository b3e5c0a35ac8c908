"""Orders that look like one purchase split to stay under a purchasing limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions import cleaning as C
from spendlake.schema import SPEND_TYPE

PAIR = ["department_name", "supplier_code"]
ORDER = [*PAIR, "purchase_order_number"]


def orders(lines: DataFrame) -> DataFrame:
    """One row per order of raw purchase lines, with its first date and net total.

    Lines with an unreadable date or total, or without a department,
    supplier or order number, are left out.
    """
    parsed = lines.select(
        *[C.strip_spaces(c).alias(c) for c in ORDER],
        C.parse_us_date("creation_date").alias("_date"),
        C.parse_money("total_price").alias("_total"),
        F.col("total_price").isNull().alias("_no_total"),
    )
    readable = parsed.filter("_date is not null and (_no_total or _total is not null)").dropna(subset=ORDER)
    return readable.groupBy(*ORDER).agg(F.min("_date").alias("order_date"), F.sum("_total").alias("total_spend"))


def split_order_candidates(lines: DataFrame, limit: int = 10_000, lower: int = 9_000, gap_days: int = 5) -> DataFrame:
    """Runs of two or more orders just under ``limit``, each within ``gap_days`` of the one before.

    Orders of one department and supplier are first grouped by day, so the
    window that finds the gaps sees at most one row per calendar day, however
    many orders the pair has.
    """
    near = orders(lines).filter((F.col("total_spend") >= lower) & (F.col("total_spend") < limit))
    days = near.groupBy(*PAIR, "order_date").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("total_spend").alias("_spend"),
        F.collect_list("purchase_order_number").alias("_numbers"),
    )
    by_date = Window.partitionBy(*PAIR).orderBy("order_date")
    starts = F.coalesce(F.date_diff("order_date", F.lag("order_date").over(by_date)) > gap_days, F.lit(True))
    return (
        days.withColumn("_starts", starts.cast("int"))
        .withColumn("_run", F.sum("_starts").over(by_date))
        .groupBy(*PAIR, "_run")
        .agg(
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            F.sum("_orders").alias("order_count"),
            F.sum("_spend").cast(SPEND_TYPE).alias("total_spend"),
            F.array_sort(F.flatten(F.collect_list("_numbers"))).alias("order_numbers"),
        )
        .filter("order_count > 1")
        .drop("_run")
    )
