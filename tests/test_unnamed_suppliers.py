"""Lines without a supplier code or name never stop the warehouse from being published."""

from __future__ import annotations

from datetime import datetime

import pytest

from spendlake import jobs
from spendlake.schema import EXPORT_COLUMNS, EXPORT_HEADERS

# Made up for the test: a named supplier, one without any name, and a name without a code.
SUPPLIERS = [("100", "Acme"), ("200", None), (None, "Bolt")]


def line(code: str | None, name: str | None) -> list[str | None]:
    filled = {
        "creation_date": "7/1/2014", "calcard": "NO", "department_name": "Parks", "total_price": "$5.00",
        "supplier_code": code, "supplier_name": name,
    }
    return [filled.get(c) for c in EXPORT_COLUMNS]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    out = tmp_path_factory.mktemp("unnamed")
    lines = [line(*s) for s in SUPPLIERS]
    text = ", ".join(f"{c} string" for c in EXPORT_COLUMNS)
    raw = [(i, "one.csv", datetime(2014 + i, 1, 1), *v) for i, v in enumerate(lines + lines)]
    header = ",".join(h for h, _ in EXPORT_HEADERS)
    content = "\n".join([header, *[",".join(v or "" for v in values) for values in lines]])
    columns = [(i, h, c) for i, (h, c) in enumerate(EXPORT_HEADERS)]
    tables = {
        "po_raw": (raw, f"raw_row_id bigint, extract_file string, extracted_at timestamp_ntz, {text}"),
        "po_export_files": ([(1, "one.csv", content)], "file_id bigint, file_name string, content string"),
        "po_column_map": (columns, "position int, csv_header string, column_name string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(out / f"{name}.parquet"))
    return str(out)


def test_build_marts(spark, folder):
    counts = {r.table_name: r.row_count for r in jobs.build_marts(spark, folder).collect()}
    assert (counts["fact_purchase_orders"], counts["dim_supplier"]) == (6, 1)


def test_compare_versions(spark, folder):
    rows = jobs.compare_warehouse_versions(spark, folder).filter("table_name = 'fact_purchase_orders' and change = 'added'").collect()
    assert sorted((r.row_key, r.change) for r in rows) == [(str(i), "added") for i in range(2, 6)]


def test_rebuild_from_exports(spark, folder):
    counts = {(r.layer, r.table_name): r.row_count for r in jobs.rebuild_warehouse_from_exports(spark, folder).collect()}
    assert (counts["raw", "purchase_orders"], counts["marts", "fact_purchase_orders"], counts["marts", "dim_supplier"]) == (3, 3, 1)


def test_reconcile_views(spark, folder):
    missing = {r.view_name: r.missing_lines for r in jobs.reconcile_published_views(spark, folder).collect()}
    assert (missing["top_suppliers"], missing["spend_by_acquisition_method"]) == (4, 0)


def test_refresh(spark, folder):
    counts = {r.table_name: r.row_count for r in jobs.refresh_warehouse(spark, folder).collect()}
    assert (counts["purchase_orders"], counts["rejected_rows"], counts["supplier_canonical"]) == (6, 0, 1)


def test_update_with_new_extracts(spark, folder):
    changes = {r.table_name: r for r in jobs.update_warehouse_with_new_extracts(spark, folder).collect()}
    fact = changes["fact_purchase_orders"]
    assert (fact.rows_before, fact.added_rows, fact.rows_after) == (2, 4, 6)
