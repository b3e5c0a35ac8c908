"""Supplier concentration and unit-price spread against plain Python, on made-up purchase lines."""

from __future__ import annotations

import random
from decimal import Decimal
from statistics import median

from spendlake.plans.views import supplier_concentration, unit_price_spread


def test_concentration(spark):
    rows = [("2013-2014", f"s{k:02}", Decimal(k * k - 4)) for k in range(15)] + [("2014-2015", "a", Decimal(5))]
    table = spark.createDataFrame(rows, "fiscal_year string, supplier_code string, total_spend decimal(28,4)")
    found = {r.fiscal_year: r for r in supplier_concentration(table).collect()}
    for year in ("2013-2014", "2014-2015"):
        spend = sorted((float(x) for y, _, x in rows if y == year and x > 0), reverse=True)
        row = found[year]
        assert row.supplier_count == len(spend) and float(row.supplier_spend) == sum(spend)
        assert abs(row.top_share - sum(spend[:10]) / sum(spend)) < 1e-12
        assert abs(row.herfindahl - sum((x / sum(spend)) ** 2 for x in spend)) < 1e-12


def test_price_spread(spark):
    rng = random.Random(4)
    rows = [(k, f"c{rng.randint(0, 4)}", f"s{rng.randint(0, 5)}", Decimal(rng.choice([1, 2, 3, 5, 40]))) for k in range(300)]
    table = spark.createDataFrame(rows, "raw_row_id bigint, unspsc_code string, supplier_code string, unit_price decimal(20,4)")
    report, high = unit_price_spread(table)
    listed = {r.raw_row_id for r in high.collect()}
    for row in report.collect():
        mine = [r for r in rows if r[1] == row.unspsc_code]
        prices = [median(r[3] for r in mine if r[2] == s) for s in {r[2] for r in mine}]
        dear = {r[0] for r in mine if r[3] > 3 * median(prices)}
        expected = (row.unspsc_code, len(prices), len(mine), min(prices), median(prices), max(prices), len(dear))
        assert tuple(row) == expected
        assert dear == listed & {r[0] for r in mine}
