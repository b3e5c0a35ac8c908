"""Star schema: date, department, supplier and commodity dimensions,
the purchase-line fact and the line-to-code bridge.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.functions.cleaning import fiscal_quarter, fiscal_year_label
from spendlake.operators.grouping import majority_vote
from spendlake.operators.lookups import with_lookup
from spendlake.plans.transform import po_classification
from spendlake.schema import CALENDAR_END, CALENDAR_START, FACT_COLUMNS, FISCAL_START_MONTH


def dim_date(
    spark: SparkSession,
    start: str = CALENDAR_START,
    end: str = CALENDAR_END,
    start_month: int = FISCAL_START_MONTH,
) -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included."""
    days = (date.fromisoformat(end) - date.fromisoformat(start)).days + 1
    d = F.col("date_key")
    return (
        spark.range(days)
        .select(F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("date_key"))
        .select(
            "date_key",
            F.year(d).alias("year"),
            F.quarter(d).alias("quarter"),
            F.format_string("%d-Q%d", F.year(d), F.quarter(d)).alias("quarter_label"),
            F.month(d).alias("month"),
            F.date_format(d, "MMMM").alias("month_name"),
            F.dayofmonth(d).alias("day"),
            (F.dayofweek(d) - 1).alias("day_of_week"),
            F.date_format(d, "EEEE").alias("day_name"),
            F.dayofweek(d).isin(1, 7).alias("is_weekend"),
            fiscal_year_label(d, start_month).alias("fiscal_year"),
            fiscal_quarter(d, start_month).alias("fiscal_quarter"),
        )
    )


def dim_department(staged: DataFrame) -> DataFrame:
    """Distinct non-null department names, keyed 1..n in binary name order.

    The numbering window runs on the distinct names only, a dimension of a
    few hundred rows at most, never on line rows.
    """
    names = staged.select("department_name").filter(F.col("department_name").isNotNull()).distinct()
    return names.select(
        F.row_number().over(Window.orderBy("department_name")).cast("int").alias("department_key"),
        "department_name",
    )


def dim_supplier(staged: DataFrame, canonical: DataFrame) -> DataFrame:
    """Canonical name plus zip, foreign flag and coordinates, each collapsed alone."""
    attrs = (
        staged.filter(F.col("supplier_code").isNotNull())
        .groupBy("supplier_code")
        .agg(
            F.max("supplier_zip5").alias("supplier_zip5"),
            F.bool_or("is_foreign_zip").alias("is_foreign_zip"),
            F.max("location_lat").alias("location_lat"),
            F.max("location_lon").alias("location_lon"),
        )
    )
    return canonical.join(attrs, "supplier_code").select(
        "supplier_code", "supplier_name", "supplier_zip5", "is_foreign_zip", "location_lat", "location_lon"
    )


def dim_unspsc(staged: DataFrame, codes: DataFrame) -> DataFrame:
    """Commodity dimension; family and segment titles re-voted at their own level.

    The source family (segment) column is voted per value and matched to
    the derived code exactly, so code-only codes inherit titles too.
    """
    fam = majority_vote(
        staged.filter(F.col("family").isNotNull()), ["family"], "family_title", "voted_family_title"
    ).withColumnRenamed("family", "family_code")
    seg = majority_vote(
        staged.filter(F.col("segment").isNotNull()), ["segment"], "segment_title", "voted_segment_title"
    ).withColumnRenamed("segment", "segment_code")
    joined = codes.drop("family_title", "segment_title").join(fam, "family_code", "left").join(
        seg, "segment_code", "left"
    )
    return joined.select(
        "unspsc_code",
        "code_length",
        "is_full_code",
        "segment_code",
        F.col("voted_segment_title").alias("segment_title"),
        "family_code",
        F.col("voted_family_title").alias("family_title"),
        "class_code",
        "class_title",
        "commodity_title",
        "title_source",
        "title_has_majority",
    )


def purchase_date_key(start: str = CALENDAR_START, end: str = CALENDAR_END) -> Column:
    """The purchase date if the calendar has it."""
    date_ = F.col("purchase_date")
    return F.when(date_.between(F.lit(start).cast("date"), F.lit(end).cast("date")), date_)


def fact_purchase_orders(
    flagged: DataFrame,
    departments: DataFrame,
    calendar_start: str = CALENDAR_START,
    calendar_end: str = CALENDAR_END,
) -> DataFrame:
    """One row per flagged accepted line with a department.

    ``flagged`` is the staged table carrying its quality flags, so no join
    back to the flags is needed.  ``departments`` is a written table: it is
    sent to every task while it is small, so lines stay where they are.
    Lines without a department drop out and are counted as fact loss; the
    purchase-date key is a range test against the fixed calendar.
    """
    lines = flagged.filter(F.col("department_name").isNotNull()).withColumns(
        {
            "unspsc_code": F.col("normalized_unspsc"),
            "creation_date_key": F.col("creation_date"),
            "purchase_date_key": purchase_date_key(calendar_start, calendar_end),
        }
    )
    return with_lookup(lines, departments, "department_name").select(*FACT_COLUMNS)


def spend_lines(staged: DataFrame, *more: str) -> DataFrame:
    """The fact's rows with what the spend views read: no flags, and the department by name.

    Every named department has a dimension row, so lines with a name are
    exactly the fact's rows, and no line is joined to learn that.  ``more``
    names further columns to keep.
    """
    return staged.filter(F.col("department_name").isNotNull()).select(
        "raw_row_id",
        "department_name",
        "supplier_code",
        F.col("normalized_unspsc").alias("unspsc_code"),
        F.col("creation_date").alias("creation_date_key"),
        purchase_date_key().alias("purchase_date_key"),
        "lpa_number",
        "supplier_qualifications",
        "acquisition_method",
        "purchase_order_number",
        "unit_price",
        "total_price",
        *more,
    )


def bridge_po_classification(staged: DataFrame) -> DataFrame:
    """Line-to-code pairs of the lines that reach the fact, which are those with a department."""
    return po_classification(staged.filter(F.col("department_name").isNotNull()))
