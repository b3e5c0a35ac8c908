"""Quality flags on purchase lines.

Flags never hide a line: they mark it.  Each flag is non-null, and a
missing input gives false.  All are projections except the duplicate
marks, which need one grouped pass (see ``flag_exact_duplicates``).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.cleaning import fiscal_year_label
from spendlake.operators.grouping import rank_within_groups


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def credit_flag(amount: str) -> Column:
    return _false_if_null(F.col(amount) < 0)


def zero_price_flag(amount: str) -> Column:
    return _false_if_null(F.col(amount) == 0)


def outlier_flag(amount: str, threshold: float | None) -> Column:
    """Strictly above ``threshold`` (upper tail only); no threshold gives false."""
    if threshold is None:
        return F.lit(False)
    return _false_if_null(F.col(amount).cast("double") > F.lit(float(threshold)))


def price_inconsistency_flag(
    qty: str, unit: str, total: str, abs_tol: str = "0.01", rel_tol: str = "0.005"
) -> Column:
    """True when ``|qty * unit - total| > abs_tol + rel_tol * |total|``, in exact decimals.

    decimal(18,4) times decimal(18,4) is an exact decimal(37,8), and the
    tolerances are decimal literals, so no product is rounded.
    """
    product = F.col(qty) * F.col(unit)
    gap = F.abs(product - F.col(total))
    limit = F.lit(Decimal(abs_tol)) + F.lit(Decimal(rel_tol)) * F.abs(F.col(total))
    return _false_if_null(gap > limit)


def fiscal_year_mismatch_flag(date: str, label: str, start_month: int = 7) -> Column:
    """Stated label (outer spaces removed) differs from the date's fiscal-year label."""
    return _false_if_null(F.trim(F.col(label)) != fiscal_year_label(date, start_month))


def date_out_of_range_flag(date: str, anchor: str, floor: str = "2000-01-01", months_after: int = 12) -> Column:
    """Before ``floor``, or later than ``anchor`` plus ``months_after`` calendar months."""
    d = F.col(date)
    too_early = d < F.lit(floor).cast("date")
    too_late = d > F.add_months(F.col(anchor), months_after)
    return _false_if_null(too_early | too_late)


def flag_exact_duplicates(df: DataFrame, digest: str, order_key: str = "raw_row_id") -> DataFrame:
    """Add ``is_exact_duplicate``, ``dup_occurrence`` and ``group_size``.

    Rows are copies when their ``digest`` (of all verbatim columns) is
    equal.  Every member of a group of two or more is marked; occurrence is
    the 1-based rank by ``order_key``.
    """
    ranked = rank_within_groups(df, digest, order_key, "dup_occurrence", "group_size")
    return ranked.withColumn("is_exact_duplicate", F.col("group_size") > 1)
