"""Exporting the star schema writes its own tables and no others."""

from spendlake import jobs
from spendlake.plans import model
from spendlake.plans.warehouse import MART_TABLES


def test_export_writes_only_star_schema_tables(spark, root, monkeypatch):
    written = []
    spill = model.spill
    monkeypatch.setattr(model, "spill", lambda df, name: written.append(name) or spill(df, name))
    report = jobs.export_marts(spark, root).collect()
    assert sorted((r.format, r.table_name) for r in report) == sorted((f, t) for f in ("csv", "parquet") for t in MART_TABLES)
    assert all(r.row_count > 0 for r in report)
    assert set(written) == {"spendlake-parsed", "spendlake-departments", *(f"spendlake-{t}" for t in MART_TABLES)}
