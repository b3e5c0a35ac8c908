"""Publishing from export files, updating with late extracts and reconciling the published views."""

from __future__ import annotations

import pytest
from spendlake.plans import warehouse as W
from spendlake.sources.tables import read_raw


def test_update_with_late_extracts(spark, root, tmp_path):
    raw, folder = read_raw(spark, root), str(tmp_path)
    W.refresh_warehouse(spark, raw.filter("extracted_at < timestamp_ntz'2015-07-01'"), folder)
    changes = {r.table_name: r for r in W.update_warehouse(spark, raw, folder).collect()}
    assert all(r.rows_after == r.rows_before + r.added_rows for r in changes.values())
    assert changes["fact_purchase_orders"].added_rows > 0
    updated = W.published_tables(spark, folder)
    W.refresh_warehouse(spark, raw, str(tmp_path / "whole"))
    for name, whole in W.published_tables(spark, str(tmp_path / "whole")).items():
        if name != "rejected_rows":  # carries the time of the run
            assert updated[name].exceptAll(whole).isEmpty() and whole.exceptAll(updated[name]).isEmpty(), name
    again = W.update_warehouse(spark, raw, folder).collect()
    assert all(r.added_rows == r.changed_rows == 0 for r in again)

    views = {r.view_name: r for r in W.reconcile_published_views(spark, folder).collect()}
    assert len(views) == 5
    for name in ("spend_by_acquisition_method", "spend_by_unspsc_segment"):
        assert (views[name].missing_lines, views[name].missing_spend) == (0, 0)
    dims = {n: updated[n] for n in ("fact_purchase_orders", "dim_supplier")}
    unnamed = dims["fact_purchase_orders"].join(dims["dim_supplier"], "supplier_code", "left_anti").count()
    assert views["top_suppliers"].missing_lines == unnamed
