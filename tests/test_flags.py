"""Jobs that mark single lines give the same flags as the enriched table."""

from __future__ import annotations

import os

from spendlake import jobs

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_single_flags_match_enriched_lines(spark):
    enriched = {r.raw_row_id: r.asDict() for r in jobs.enrich_purchase_orders(spark, FOLDER).collect()}
    for job in (
        jobs.flag_credits_and_zero_totals,
        jobs.flag_price_inconsistency,
        jobs.flag_fiscal_year_mismatch,
        jobs.flag_purchase_date_out_of_range,
        jobs.flag_exact_duplicates,
        jobs.flag_price_outliers,
    ):
        table = job(spark, FOLDER)
        flags = [c for c in table.columns if c in next(iter(enriched.values())) and c != "raw_row_id"]
        found = {r.raw_row_id: [r[c] for c in flags] for r in table.collect()}
        assert flags and found == {k: [r[c] for c in flags] for k, r in enriched.items()}, job.__name__


def test_row_flags_shuffle_no_lines(spark):
    plan = jobs.flag_credits_and_zero_totals(spark, FOLDER)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "Join" not in plan
