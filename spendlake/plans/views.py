"""Spend views over the star schema.

Spend is ``sum(total_price)``: net of credits, repeated lines included,
null totals skipped (null when all are null); ``line_count`` counts every
line.  Fixed-size dimensions (the calendar) are broadcast; lines are
aggregated to dimension grain before any join whose other side is not
bounded, so the join sees one row per key rather than one per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.schema import SPEND_TYPE

UNCLASSIFIED = "(unclassified)"
# A year's suppliers are ranked in so many parts first.
SHARES = 64


def _spend() -> Column:
    return F.sum("total_price").cast(SPEND_TYPE).alias("total_spend")


def _lines() -> Column:
    return F.count(F.lit(1)).alias("line_count")


def spend_by_department_quarter(lines: DataFrame, calendar: DataFrame, departments: DataFrame | None = None) -> DataFrame:
    """Spend per department and quarter.

    ``lines`` carry the department's name, or its key if ``departments`` is
    given; names then join the grouped rows, not the lines.
    """
    dates = F.broadcast(calendar.select("date_key", "year", "quarter", "quarter_label"))
    department = "department_name" if departments is None else "department_key"
    grouped = (
        lines.select(department, "creation_date_key", "total_price")
        .join(dates, F.col("creation_date_key") == F.col("date_key"))
        .groupBy(department, "year", "quarter", "quarter_label")
        .agg(_spend(), _lines())
    )
    named = grouped if departments is None else grouped.join(departments, "department_key")
    return named.select("department_name", "year", "quarter", "quarter_label", "total_spend", "line_count")


def spend_by_fiscal_year(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    dates = F.broadcast(calendar.select("date_key", "fiscal_year"))
    return (
        fact.select("creation_date_key", "total_price")
        .join(dates, F.col("creation_date_key") == F.col("date_key"))
        .groupBy("fiscal_year")
        .agg(_spend(), _lines())
    )


def _order_by_spend(df: DataFrame, *tie_break: str) -> DataFrame:
    return df.orderBy(F.col("total_spend").desc_nulls_last(), *tie_break)


def top_suppliers(fact: DataFrame, suppliers: DataFrame) -> DataFrame:
    """All suppliers by spend, with lines and distinct order numbers.

    Lines are first reduced to (supplier, order) cells, so the supplier
    join and the distinct count work on cells, and a supplier holding most
    lines still aggregates partially on every map task.
    """
    cells = (
        fact.filter(F.col("supplier_code").isNotNull())
        .groupBy("supplier_code", "purchase_order_number")
        .agg(F.sum("total_price").alias("_spend"), F.count(F.lit(1)).alias("_lines"))
    )
    per_supplier = cells.groupBy("supplier_code").agg(
        F.sum("_spend").cast(SPEND_TYPE).alias("total_spend"),
        F.sum("_lines").cast("bigint").alias("line_count"),
        F.count("purchase_order_number").alias("po_count"),
    )
    joined = per_supplier.join(suppliers.select("supplier_code", "supplier_name"), "supplier_code")
    return _order_by_spend(
        joined.select("supplier_code", "supplier_name", "total_spend", "line_count", "po_count"),
        "supplier_code",
    )


def spend_by_acquisition_method(fact: DataFrame) -> DataFrame:
    """Spend per method (null is its own group) and its share of all spend."""
    grouped = fact.groupBy("acquisition_method").agg(_spend(), _lines())
    grand = F.sum("total_spend").over(Window.partitionBy())
    share = F.when(grand != 0, F.col("total_spend").cast("double") / grand.cast("double"))
    return _order_by_spend(
        grouped.select("acquisition_method", "total_spend", "line_count", share.alias("spend_share")),
        "acquisition_method",
    )


def spend_by_unspsc_segment(fact: DataFrame, commodities: DataFrame) -> DataFrame:
    """Spend per segment title of the line's main code; no title is '(unclassified)'."""
    per_code = fact.groupBy("unspsc_code").agg(
        F.sum("total_price").alias("_spend"), F.count(F.lit(1)).alias("_lines")
    )
    titled = per_code.join(commodities.select("unspsc_code", "segment_title"), "unspsc_code", "left")
    grouped = titled.groupBy(F.coalesce("segment_title", F.lit(UNCLASSIFIED)).alias("segment_title")).agg(
        F.sum("_spend").cast(SPEND_TYPE).alias("total_spend"), F.sum("_lines").cast("bigint").alias("line_count")
    )
    return _order_by_spend(grouped, "segment_title")


def supplier_spend_by_fiscal_year(fact: DataFrame, suppliers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per supplier and fiscal year: spend, lines and distinct orders."""
    dates = F.broadcast(calendar.select("date_key", "fiscal_year"))
    cells = (
        fact.filter(F.col("supplier_code").isNotNull())
        .select("supplier_code", "creation_date_key", "purchase_order_number", "total_price")
        .join(dates, F.col("creation_date_key") == F.col("date_key"))
        .groupBy("supplier_code", "fiscal_year", "purchase_order_number")
        .agg(F.sum("total_price").alias("_spend"), F.count(F.lit(1)).alias("_lines"))
    )
    per = cells.groupBy("supplier_code", "fiscal_year").agg(
        F.sum("_spend").cast(SPEND_TYPE).alias("total_spend"),
        F.sum("_lines").cast("bigint").alias("line_count"),
        F.count("purchase_order_number").alias("po_count"),
    )
    return per.join(suppliers.select("supplier_code", "supplier_name"), "supplier_code").select(
        "supplier_code", "fiscal_year", "supplier_name", "total_spend", "line_count", "po_count"
    )


def spend_by_supplier_certification(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per fiscal year, spend with suppliers holding each certification, and its share of the year's spend.

    A line counts in full under each of its certifications, so shares may add
    up to more than 1; lines that list none have a null certification.  Lines
    are grouped by their whole list first, so only lists are exploded.
    """
    dates = F.broadcast(calendar.select("date_key", "fiscal_year"))
    lists = (
        lines.join(dates, F.col("creation_date_key") == F.col("date_key"))
        .groupBy("fiscal_year", "supplier_qualifications")
        .agg(F.sum("total_price").alias("_spend"), F.count(F.lit(1)).alias("_lines"))
        .withColumn("_year", F.sum("_spend").over(Window.partitionBy("fiscal_year")))
    )
    held = F.array_distinct(F.filter(F.split("supplier_qualifications", " "), lambda c: c != ""))
    share = F.when(F.col("_year") != 0, F.col("total_spend").cast("double") / F.col("_year").cast("double"))
    return (
        lists.select("*", F.explode_outer(held).alias("certification"))
        .groupBy("fiscal_year", "certification")
        .agg(
            F.sum("_spend").cast(SPEND_TYPE).alias("total_spend"),
            F.sum("_lines").alias("line_count"),
            F.first("_year").alias("_year"),
        )
        .select("fiscal_year", "certification", "total_spend", "line_count", share.alias("spend_share"))
    )


def department_quality_summary(fact: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department: spend, lines, flagged-line counts and repeat spend."""
    per_key = fact.groupBy("department_key").agg(
        _spend(),
        _lines(),
        F.count_if("is_credit").alias("credit_lines"),
        F.count_if("is_zero_price").alias("zero_price_lines"),
        F.count_if("is_price_outlier").alias("outlier_lines"),
        F.count_if("price_consistency_flag").alias("inconsistent_lines"),
        F.count_if("is_exact_duplicate").alias("duplicate_lines"),
        F.count_if("fiscal_year_mismatch").alias("fiscal_mismatch_lines"),
        F.count_if("purchase_date_out_of_range").alias("date_out_of_range_lines"),
        F.sum(F.when(F.col("dup_occurrence") > 1, F.col("total_price"))).cast(SPEND_TYPE).alias("duplicate_spend"),
    )
    counts = [
        "line_count",
        "credit_lines",
        "zero_price_lines",
        "outlier_lines",
        "inconsistent_lines",
        "duplicate_lines",
        "fiscal_mismatch_lines",
        "date_out_of_range_lines",
    ]
    return departments.join(per_key, "department_key", "left").select(
        "department_name",
        "total_spend",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts[:1]],
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts[1:]],
        "duplicate_spend",
    )


def supplier_concentration(yearly: DataFrame, top: int = 10) -> DataFrame:
    """Per fiscal year, how much of the spend its ``top`` suppliers hold, and the Herfindahl index.

    ``yearly`` has one row per supplier and year.  Suppliers whose credits
    cancel their spend in a year are left out of that year.
    """
    spend = yearly.filter(F.col("total_spend") > 0)
    amount = F.col("total_spend").cast("double")
    totals = spend.groupBy("fiscal_year").agg(
        F.count(F.lit(1)).alias("supplier_count"),
        F.sum("total_spend").cast(SPEND_TYPE).alias("supplier_spend"),
        F.sum(amount * amount).alias("_squares"),
    )
    # Each share of a year's suppliers sends on its largest ones only.
    largest = spend.select("fiscal_year", "supplier_code", "total_spend", F.pmod(F.xxhash64("supplier_code"), F.lit(SHARES)).alias("_share"))
    for keys in (["fiscal_year", "_share"], ["fiscal_year"]):
        order = Window.partitionBy(*keys).orderBy(F.col("total_spend").desc(), "supplier_code")
        largest = largest.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= top).drop("_rank")
    tops = largest.groupBy("fiscal_year").agg(F.sum("total_spend").cast("double").alias("_top"))
    return (
        totals.join(tops, "fiscal_year")
        .select(
            "fiscal_year",
            "supplier_count",
            "supplier_spend",
            (F.col("_top") / F.col("supplier_spend").cast("double")).alias("top_share"),
            (F.col("_squares") / F.pow(F.col("supplier_spend").cast("double"), 2)).alias("herfindahl"),
        )
    )


def _median(rows: DataFrame, keys: list[str], value: str, weight: str, out: str) -> DataFrame:
    """Exact median of ``value`` per key, each value counting ``weight`` times.

    Works on distinct values with their counts, so a hot key costs one row
    per distinct value.
    """
    ordered = Window.partitionBy(*keys).orderBy(value)
    placed = rows.withColumns(
        {"_end": F.sum(weight).over(ordered), "_n": F.sum(weight).over(Window.partitionBy(*keys))}
    )
    start, middle = F.col("_end") - F.col(weight), [F.floor((F.col("_n") + k) / 2) for k in (1, 2)]
    at = [F.max(F.when((start < m) & (F.col("_end") >= m), F.col(value))) for m in middle]
    return placed.groupBy(*keys).agg(((at[0] + at[1]) / 2).cast("decimal(20,6)").alias(out))


def unit_price_lines(lines: DataFrame) -> DataFrame:
    """Fact lines that tell a commodity's price: with a code, a supplier and a price above zero."""
    told = lines.filter("unspsc_code is not null and supplier_code is not null and unit_price > 0")
    return told.select("raw_row_id", "unspsc_code", "supplier_code", "unit_price")


def unit_price_spread(priced: DataFrame, factor: int = 3) -> tuple[DataFrame, DataFrame]:
    """Spread of suppliers' usual prices per commodity code, and the lines far above the usual price.

    A supplier's price is the median of its lines, a code's usual price the
    median of its suppliers' prices.  Lines above ``factor`` times that are
    listed with raw_row_id, unit_price and median_price.
    """
    values = priced.groupBy("unspsc_code", "supplier_code", "unit_price").agg(F.count(F.lit(1)).alias("_lines"))
    suppliers = _median(values, ["unspsc_code", "supplier_code"], "unit_price", "_lines", "_price")
    prices = suppliers.groupBy("unspsc_code", "_price").agg(F.count(F.lit(1)).alias("_suppliers"))
    spread = prices.groupBy("unspsc_code").agg(
        F.sum("_suppliers").alias("supplier_count"), F.min("_price").alias("min_price"), F.max("_price").alias("max_price")
    ).join(_median(prices, ["unspsc_code"], "_price", "_suppliers", "median_price"), "unspsc_code")
    high = F.col("unit_price") > F.col("median_price") * factor
    counted = (
        values.join(spread.select("unspsc_code", "median_price"), "unspsc_code")
        .groupBy("unspsc_code")
        .agg(F.sum("_lines").alias("line_count"), F.coalesce(F.sum(F.when(high, F.col("_lines"))), F.lit(0)).alias("high_lines"))
    )
    report = spread.join(counted, "unspsc_code").select(
        "unspsc_code", "supplier_count", "line_count", "min_price", "median_price", "max_price", "high_lines"
    )
    listed = priced.join(spread.select("unspsc_code", "median_price"), "unspsc_code").filter(high)
    return report, listed.select("raw_row_id", "unit_price", "median_price")
