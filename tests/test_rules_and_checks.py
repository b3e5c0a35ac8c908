"""Cleaning rules in SQL and integrity checks, on small invented rows with the results worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from spendlake.functions.sql_functions import register_cleaning_functions
from spendlake.plans import quality
from spendlake.plans.quality import creation_date_coverage


@pytest.mark.parametrize(
    ("call", "values"),
    [
        ("safe_numeric", {" 12.5 ": Decimal("12.5"), "-3": Decimal(-3), "1e3": None, ".5": None, "5.": None, "": None, None: None}),
        ("parse_money", {"$1,234.56 ": Decimal("1234.56"), "($25.00)": Decimal(-25), "$(5)": Decimal(5), "N/A": None, None: None}),
        # Deliberately garbled for the test: UTF-8 read as Latin-1, once and twice.
        ("repair_mojibake", {"CafÃ©": "Café", "Café".encode().decode("latin-1").encode().decode("latin-1"): "Café", "Café": "Café"}),
        ("collapse_whitespace", {"  a \t\n b ": "a b", "   ": None, None: None}),
    ],
)
def test_sql_functions(spark, call, values):
    assert call in register_cleaning_functions(spark)
    spark.createDataFrame([(v,) for v in values], "s string").createOrReplaceTempView("written")
    found = {r.s: r.cleaned for r in spark.sql(f"SELECT s, {call}(s) AS cleaned FROM written").collect()}
    assert found == values


def test_coverage_reports_lines_outside_the_fiscal_years(spark):
    days = [date(2012, 6, 30), date(2012, 7, 1), date(2015, 6, 30), date(2015, 7, 1), None]
    lines = spark.createDataFrame(list(enumerate(days)), "raw_row_id bigint, creation_date date")
    found = {r.raw_row_id: r.fiscal_year for r in creation_date_coverage(lines).collect()}
    assert found == {0: "2011-2012", 3: "2015-2016"}


def shuffles(df) -> int:
    return df.select("*")._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_key_checks_share_one_grouping(spark):
    ids = spark.createDataFrame([(1,), (2,), (2,), (3,)], "raw_row_id bigint")
    lines = spark.createDataFrame([(1, "a"), (2, None), (9, "b"), (9, "b"), (9, "")], "raw_row_id bigint, unspsc_code string")
    codes = spark.createDataFrame([("a",), (None,), (None,)], "unspsc_code string")
    tables = {
        "purchase_orders": ids, "rejected_rows": ids.filter("false"), "po_classification": lines, "bridge_po_classification": lines, "dim_unspsc": codes,
    }
    orphans = quality.foreign_key_report(tables, ids)
    assert {tuple(r) for r in orphans.collect()} == {
        ("rejected_rows.raw_row_id", 0), ("po_classification.raw_row_id", 3), ("bridge_po_classification.unspsc_code", 3),
    }
    repeated = quality.unique_key_report(tables, ids)
    assert {tuple(r) for r in repeated.collect()} == {
        ("po_raw", "raw_row_id", 1), ("rejected_rows", "raw_row_id", 0), ("po_classification", "raw_row_id,unspsc_code", 1),
        ("dim_unspsc", "unspsc_code", 1), ("bridge_po_classification", "raw_row_id,unspsc_code", 1),
    }
    # Keys, then counts, however many tables are checked.
    assert shuffles(orphans) == shuffles(repeated) == 2
