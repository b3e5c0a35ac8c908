"""Split-order runs and certification spend against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

from spendlake.plans.split_orders import split_order_candidates
from spendlake.plans.views import spend_by_supplier_certification

LINE = (
    "creation_date string, department_name string, supplier_code string, purchase_order_number string, total_price string"
)


def test_runs_of_orders_under_the_limit(spark):
    # Made-up order lines, some unreadable, some split over two lines.
    rng = random.Random(3)
    rows, orders = [], defaultdict(list)
    for k in range(400):
        day = date(2014, 1, 1) + timedelta(rng.randint(0, 120))
        key = (rng.choice(["Parks", "Roads"]), rng.choice("ab"), f"PO{k}")
        total = rng.choice([8999, 9000, 9500, 9999, 10000])
        for part in (4000, total - 4000):
            rows.append((f"{day.month}/{day.day}/{day.year}", f" {key[0]}", key[1], key[2], f"${part:,}.00 "))
        orders[key[:2]].append((day, key[2], total))
    rows += [("2014-01-01", "Parks", "a", "PO1", "$9,000.00"), ("1/1/2014", "Parks", "a", "PO1", "TBD")]
    rows += [(None, "Parks", "a", "PO1", "$1.00"), ("1/1/2014", None, "a", "PO1", "$1.00")]
    rows.append((rows[0][0], rows[0][1], rows[0][2], rows[0][3], None))
    expected = set()
    for pair, placed in orders.items():
        runs: list[list] = []
        for order in sorted(o for o in placed if 9000 <= o[2] < 10000):
            if runs and (order[0] - runs[-1][-1][0]).days <= 5:
                runs[-1].append(order)
            else:
                runs.append([order])
        for r in runs:
            if len(r) > 1:
                numbers = tuple(sorted(o[1] for o in r))
                expected.add((*pair, r[0][0], r[-1][0], len(r), Decimal(sum(o[2] for o in r)), numbers))
    found = split_order_candidates(spark.createDataFrame(rows, LINE)).collect()
    assert len(found) == len(expected) > 5
    assert {(*r[:6], tuple(r.order_numbers)) for r in found} == expected


def test_spend_by_certification(spark):
    day, late = date(2014, 1, 1), date(2050, 1, 1)
    rows = [(day, "SB  DVBE", 10), (day, "SB SB", 5), (day, None, 1), (day, " ", None), (day, "WB", None), (late, "SB", 9)]
    lines = spark.createDataFrame(rows, "creation_date_key date, supplier_qualifications string, total_price int")
    lines = lines.withColumn("total_price", lines.total_price.cast("decimal(18,4)"))
    calendar = spark.createDataFrame([(day, "2013-2014")], "date_key date, fiscal_year string")
    found = {r.certification: tuple(r)[2:] for r in spend_by_supplier_certification(lines, calendar).collect()}
    assert found == {"SB": (15, 2, 15 / 16), "DVBE": (10, 1, 10 / 16), None: (1, 2, 1 / 16), "WB": (None, 1, None)}
