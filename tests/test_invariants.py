"""Whole-warehouse invariants and plan shape over the test tables.

Counts reconcile across layers, keys are unique, no child key is orphaned,
the spend views add up to the same total, flags agree with the threshold
they use, and the physical plans keep Python out of the hot path.
"""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendlake import jobs
from spendlake.plans import classify as CL
from spendlake.plans import warehouse as W
from spendlake.plans.model import SpendModel
from spendlake.schema import FLAG_COLUMNS
from spendlake.sources.scratch import current_table, shared_folder
from spendlake.sources.tables import read_raw

from test_operators import union_find_groups


@pytest.fixture(scope="module")
def model(spark, root):
    return SpendModel(read_raw(spark, root), materialize=True)


def test_layer_counts_reconcile(spark, root, model):
    row = jobs.reconcile_stage_counts(spark, root).first()
    assert row["balanced"]
    assert row["raw_rows"] == read_raw(spark, root).count()
    # Only accepted lines without a department fall out of the fact.
    no_department = model.staged.filter(F.col("department_name").isNull()).count()
    assert row["fact_loss"] == no_department == row["accepted_rows"] - model.fact.count()


def _unnamed_supplier_lines(model) -> int:
    """Fact lines whose supplier code carries no non-null name on any accepted line."""
    named = model.staged.filter(F.col("supplier_name").isNotNull()).select("supplier_code").distinct()
    coded = model.fact.filter(F.col("supplier_code").isNotNull())
    return coded.join(named, "supplier_code", "left_anti").count()


def test_keys_unique_and_orphans_explained(spark, root, model):
    assert [r.asDict() for r in jobs.check_unique_keys(spark, root).filter("repeated_keys > 0").collect()] == []
    orphans = {r["relation"]: r["orphan_rows"] for r in jobs.check_foreign_keys(spark, root).filter("orphan_rows > 0").collect()}
    unnamed = _unnamed_supplier_lines(model)
    assert orphans == ({"fact_purchase_orders.supplier_code": unnamed} if unnamed else {})


def test_required_columns_filled(spark, root):
    assert [r.asDict() for r in jobs.check_required_columns(spark, root).filter("null_rows > 0").collect()] == []


def _total(df) -> Decimal:
    return df.agg(F.sum("total_spend")).first()[0] or Decimal(0)


def test_views_add_up(model):
    fact_total = model.fact.agg(F.sum("total_price")).first()[0]
    lines = model.fact.count()
    for view in [model.spend_by_fiscal_year(), model.spend_by_department_quarter(),
                 model.spend_by_acquisition_method(), model.spend_by_unspsc_segment()]:
        assert _total(view) == fact_total
        assert view.agg(F.sum("line_count")).first()[0] == lines
    # Suppliers cover the lines whose code has a dimension row.
    known = model.fact.join(model.dim_supplier.select("supplier_code"), "supplier_code", "left_semi")
    assert _total(model.top_suppliers()) == known.agg(F.sum("total_price")).first()[0]


def test_spend_lines_are_the_fact_without_flags(model):
    lines = model.spend_lines.drop("department_name")
    fact = model.fact.select(*lines.columns)
    assert lines.count() == fact.count()
    assert lines.exceptAll(fact).isEmpty() and fact.exceptAll(lines).isEmpty()


def test_outlier_flags_follow_threshold(model):
    n, threshold = model.outlier_stats
    staged = model.staged
    assert n == staged.filter(F.col("total_price").isNotNull()).count()
    above = staged.filter(F.col("total_price").cast("double") > threshold).count()
    assert model.flagged.filter("is_price_outlier").count() == above
    s = sorted(float(r[0]) for r in staged.select("total_price").dropna().collect())
    pos = 0.999 * (len(s) - 1)
    i = int(pos)
    j = min(i + 1, len(s) - 1)
    assert threshold == pytest.approx(s[i] + (pos - i) * (s[j] - s[i]))


def test_approx_threshold_within_rank_error(spark, root, model):
    est = jobs.approx_price_outlier_threshold(spark, root).first()
    s = sorted(float(r[0]) for r in model.staged.select("total_price").dropna().collect())
    rank = sum(v <= est["threshold"] for v in s)
    assert abs(rank - 0.999 * len(s)) <= len(s) / 10_000 + 1


def test_supplier_groups_match_union_find(spark, root, model):
    got = {r["supplier_code"]: (r["group_id"], r["group_size"]) for r in jobs.supplier_code_name_groups(spark, root).collect()}
    pairs = [(r[0], r[1]) for r in model.staged.select("supplier_code", "supplier_name").distinct().collect()]
    assert got == union_find_groups(pairs)


def test_segment_model_beats_majority_guess(model):
    scores = CL.holdout_accuracy(model.staged)
    assert scores["n"] > 0 and scores["accuracy"] > scores["baseline"]


def test_segment_suggestions_cover_every_uncoded_line(spark, root, model):
    got = jobs.predict_unclassified_segment(spark, root)
    assert got.count() == got.select("raw_row_id").distinct().count() == CL.unclassified_lines(model.staged).count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]


@pytest.mark.parametrize(
    "name",
    ["stage_purchase_orders", "enrich_purchase_orders", "fact_purchase_orders", "spend_by_department_quarter",
     "spend_by_fiscal_year", "top_suppliers", "spend_by_acquisition_method", "spend_by_unspsc_segment",
     "profile_columns", "quality_report"],
)
def test_hot_path_has_no_python(spark, root, name):
    plan = _plan(getattr(jobs, name)(spark, root))
    assert not [n for n in PYTHON_NODES if n in plan]


@pytest.mark.parametrize("name", ["spend_by_fiscal_year", "spend_by_acquisition_method", "top_suppliers"])
def test_flag_free_views_skip_flag_work(spark, root, name):
    # No duplicate ranking or department numbering (both row_number windows over lines or names),
    # and the scan takes pushed-down filters.
    plan = _plan(getattr(jobs, name)(spark, root))
    assert "row_number" not in plan
    assert "PushedFilters" in plan


def test_row_windows_are_partitioned(model):
    assert "SinglePartition" not in _plan(model.enriched)


def test_fact_moves_no_line_for_its_department(spark, model):
    """Lines move once, to find exact copies; the bridge moves none and needs no flag."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact, bridge = _plan(model.fact), _plan(model.bridge)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert not [line for line in fact.splitlines() if "hashpartitioning(department" in line]
    assert "Exchange" not in bridge


def test_refresh_reports_what_it_wrote(spark, root, model):
    """Lines of a supplier without any name are reported as orphans and don't stop a refresh."""
    report = {r["table_name"]: r["row_count"] for r in jobs.refresh_warehouse(spark, root).collect()}
    tables = model.tables()
    for name, n in report.items():
        assert n == tables[name].count(), name
    orphans = {r.relation: r.orphan_rows for r in W.orphan_report(spark, jobs._warehouse(spark)).collect()}
    assert orphans.pop("fact_purchase_orders.supplier_code") == _unnamed_supplier_lines(model)
    assert not any(orphans.values())


def test_tables_replace_those_of_earlier_runs(spark, root):
    folder = os.path.join(shared_folder(spark, "spendlake-tables"), "supplier_canonical")
    first, second = jobs.supplier_canonical(spark, root), jobs.supplier_canonical(spark, root)
    assert current_table(spark, folder).inputFiles() == second.inputFiles()
    assert first.exceptAll(second).isEmpty()  # whoever reads the earlier version still can
    jobs.fact_purchase_orders(spark, root)
    orphans = current_table(spark, os.path.join(shared_folder(spark, "spendlake-tables"), "fact_orphans"))
    assert orphans.count() == 5


def test_register_views_serve_sql(spark, root):
    counts = {r["view_name"]: r["row_count"] for r in jobs.register_sql_views(spark, root).collect()}
    assert counts["fact_purchase_orders"] == spark.table("fact_purchase_orders").count()
    assert counts["v_spend_by_fiscal_year"] == spark.sql("SELECT * FROM v_spend_by_fiscal_year").count() > 0


def test_export_round_trip(spark, root, model):
    report = jobs.export_marts(spark, root).collect()
    assert {r["format"] for r in report} == {"parquet", "csv"}
    for r in report:
        assert r["row_count"] == model.tables()[r["table_name"]].count()
        reader = spark.read.option("header", True) if r["format"] == "csv" else spark.read
        assert reader.format(r["format"]).load(r["path"]).count() == r["row_count"], r["path"]
