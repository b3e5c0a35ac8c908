"""Each job's result equals the same result computed by DuckDB from its SQL."""

from __future__ import annotations

import pytest

from spendlake import jobs
from spendlake.plans import analysis_sql as A
from spendlake.plans import duckdb_sql as Q

from compare import rows_equal

CASES = {
    "trim_text_columns": Q.TRIM_TEXT_COLUMNS,
    "parse_order_dates": Q.PARSE_ORDER_DATES,
    "parse_calcard": Q.PARSE_CALCARD,
    "parse_quantity": Q.PARSE_QUANTITY,
    "parse_money_columns": Q.PARSE_MONEY_COLUMNS,
    "repair_mojibake_text": Q.REPAIR_MOJIBAKE_TEXT,
    "collapse_item_whitespace": Q.COLLAPSE_ITEM_WHITESPACE,
    "normalize_supplier_zip": Q.NORMALIZE_SUPPLIER_ZIP,
    "split_location": Q.SPLIT_LOCATION,
    "enrich_purchase_orders": Q.ENRICH_PURCHASE_ORDERS,
    "flag_exact_duplicates": Q.FLAG_EXACT_DUPLICATES,
    "price_outlier_threshold": Q.PRICE_OUTLIER_THRESHOLD,
    "supplier_canonical": Q.SUPPLIER_CANONICAL,
    "unspsc_codes": Q.UNSPSC_CODES,
    "po_classification": Q.PO_CLASSIFICATION,
    "dim_date": Q.DIM_DATE,
    "dim_department": Q.DIM_DEPARTMENT,
    "dim_supplier": Q.DIM_SUPPLIER,
    "dim_unspsc": Q.DIM_UNSPSC,
    "fact_purchase_orders": Q.FACT_PURCHASE_ORDERS,
    "bridge_po_classification": Q.BRIDGE_PO_CLASSIFICATION,
    "spend_by_department_quarter": Q.SPEND_BY_DEPARTMENT_QUARTER,
    "spend_by_fiscal_year": Q.SPEND_BY_FISCAL_YEAR,
    "top_suppliers": Q.TOP_SUPPLIERS,
    "spend_by_acquisition_method": Q.SPEND_BY_ACQUISITION_METHOD,
    "spend_by_unspsc_segment": Q.SPEND_BY_UNSPSC_SEGMENT,
    "supplier_spend_by_fiscal_year": Q.SUPPLIER_SPEND_BY_FISCAL_YEAR,
    "department_quality_summary": Q.DEPARTMENT_QUALITY_SUMMARY,
    "off_agreement_spend": A.OFF_AGREEMENT_SPEND,
    "peak_open_orders": A.PEAK_OPEN_ORDERS,
    "split_spend_over_codes": A.SPLIT_SPEND_OVER_CODES,
    "spend_completeness_by_month": A.SPEND_COMPLETENESS_BY_MONTH,
    "track_voted_names_by_month": A.TRACK_VOTED_NAMES_BY_MONTH,
    "discover_column_inclusions": A.DISCOVER_COLUMN_INCLUSIONS,
    "stage_small_orders": A.STAGE_SMALL_ORDERS,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb(name, spark, root, duck):
    expected = duck.execute(CASES[name]).fetchall()
    cols = [d[0] for d in duck.description]
    got = getattr(jobs, name)(spark, root).collect()
    ok, msg = rows_equal(got, expected, cols)
    assert ok, msg


def test_quarantine_matches_duckdb(spark, root, duck):
    expected = duck.execute(Q.QUARANTINE_REJECTED_ROWS).fetchall()
    got = jobs.quarantine_rejected_rows(spark, root).collect()
    ok, msg = rows_equal(got, expected, ["id", "raw_row_id", "reason"])
    assert ok, msg


def test_spend_cube_matches_duckdb(spark, root, duck):
    """Spend and lines exactly; orders within 5%, and exactly up to 100."""
    expected = {r[:3]: r[3:] for r in duck.execute(A.SPEND_CUBE).fetchall()}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.spend_cube(spark, root).collect()}
    assert {k: v[:2] for k, v in found.items()} == {k: v[:2] for k, v in expected.items()}
    for cell, (_, _, orders) in expected.items():
        assert abs(found[cell][2] - orders) <= (0.05 * orders if orders > 100 else 0)
