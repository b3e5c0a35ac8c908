"""Profiles and audits of the raw table against plain Python over the same values."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

import pytest

from spendlake import jobs
from spendlake.operators.profile import column_anomalies
from spendlake.plans.reports import dataset_report
from spendlake.plans.staging import HARD_CHECKS
from spendlake.schema import EXPORT_COLUMNS

ASCII_FLOAT = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
FORMATS = {
    "m_d_yyyy": r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",
    "m_d_yyyy_time": r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}",
    "iso": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


@pytest.fixture(scope="module")
def raw(duck):
    rows = duck.execute(f"SELECT {', '.join(EXPORT_COLUMNS)} FROM po_raw").fetchall()
    return {c: [r[i] for r in rows] for i, c in enumerate(EXPORT_COLUMNS)}


@pytest.fixture(scope="module")
def staged(spark, root):
    return [r.asDict() for r in jobs.stage_purchase_orders(spark, root).collect()]


def anomalies(column: str, value: str) -> list[str]:
    found = ["whitespace"] * (value != value.strip()) + ["newline"] * ("\n" in value or "\r" in value)
    found += ["mojibake"] * any(c in value for c in "ÃÂâ")
    if column in ("quantity", "unit_price", "total_price"):
        found += ["currency"] * ("$" in value or "," in value)
        found += ["paren_negative"] * (value.startswith("(") and value.endswith(")"))
    return found


def test_column_anomalies(spark, root, raw):
    expected = Counter((c, kind) for c, values in raw.items() for v in values if v is not None for kind in anomalies(c, v))
    found = {(r.column_name, r.kind): r.value_count for r in jobs.column_anomalies(spark, root).collect()}
    assert found == expected
    # The export pads its prices, so a parenthesised one needs a row of its own.
    prices = spark.createDataFrame([("($5)", "(5)"), ("($5) ", "5")], "total_price string, calcard string")
    found = {tuple(r) for r in column_anomalies(prices, prices.columns).collect()}
    assert found == {("total_price", "whitespace", 1), ("total_price", "currency", 2), ("total_price", "paren_negative", 1)}


def test_date_format_census(spark, root, raw):
    found = {r.column_name: r.asDict() for r in jobs.date_format_census(spark, root).collect()}
    assert found.keys() == {"creation_date", "purchase_date"}
    for column, row in found.items():
        values = [v for v in raw[column] if v is not None]
        counts = {name: sum(re.fullmatch(shape, v) is not None for v in values) for name, shape in FORMATS.items()}
        other = len(values) - sum(counts.values())
        mixed = other > 0 or sum(n > 0 for n in counts.values()) > 1
        assert row == {"column_name": column, **counts, "unrecognised": other, "mixed": mixed}


def money(text: str) -> float | None:
    text = text.strip()
    bare = re.sub(r"[()$,]", "", text)
    if not re.fullmatch(ASCII_FLOAT, bare):
        return None
    return -float(bare) if text.startswith("(") and text.endswith(")") else float(bare)


def test_price_sanity(spark, root, raw):
    for row in jobs.price_sanity(spark, root).collect():
        values = [v for v in raw[row.column_name] if v is not None]
        prices = [p for p in map(money, values) if p is not None]
        expected = (len(values), len(values) - len(prices), prices.count(0), sum(p < 0 for p in prices), min(prices), max(prices))
        assert tuple(row)[1:] == expected


def name_variants(raw):
    names = defaultdict(set)
    for code, name in zip(raw["supplier_code"], raw["supplier_name"]):
        if code is not None and name is not None:
            names[code].add(name)
    worst = sorted((c for c in names if len(names[c]) > 1), key=lambda c: (-len(names[c]), c))
    return len(names), len(worst), [(c, len(names[c]), sorted(names[c])) for c in worst[:5]]


def test_supplier_name_variants(spark, root, raw):
    row = jobs.supplier_name_variants(spark, root).first()
    assert (row.codes_total, row.codes_with_variants, [tuple(w) for w in row.worst]) == name_variants(raw)


def test_dataset_report(spark, root, raw):
    """The report holds the same values as the single profiles, as text."""
    report = defaultdict(dict)
    for r in dataset_report(jobs._raw_export(spark, root)).collect():
        report[r.section, r.column_name][r.metric] = r.value
    rows = len(raw["calcard"])
    assert report["dataset", None] == {"rows": str(rows), "columns": "32"}
    for column, values in raw.items():
        filled = Counter(v for v in values if v is not None)
        profile = report["column_profile", column]
        assert int(profile["non_null"]) == filled.total() and int(profile["distinct"]) == len(filled)
        assert (profile["min_value"], profile["max_value"]) == (min(filled, default=None), max(filled, default=None))
        top = sorted(filled.items(), key=lambda x: (-x[1], x[0]))[:10]
        found = report["top_values", column]
        assert [json.loads(found[f"rank_{i + 1}"]) for i in range(len(top))] == [{"value": v, "count": n} for v, n in top]
        expected = Counter(kind for v in values if v is not None for kind in anomalies(column, v))
        assert report["anomalies", column] == {kind: str(n) for kind, n in expected.items()}
    total, several, worst = name_variants(raw)
    variants = report["supplier_name_variants", None]
    assert (variants["codes_total"], variants["codes_with_variants"]) == (str(total), str(several))
    assert [tuple(w.values()) for w in json.loads(variants["worst"])] == worst
    copies = Counter(zip(*raw.values()))
    assert report["duplicates", None]["extra_copies"] == str(rows - len(copies))


def test_column_agreement(spark, root, staged):
    expected: Counter = Counter()
    for r in staged:
        code = r["normalized_unspsc"]
        full = code is not None and re.fullmatch("[0-9]{8}", code)
        derived = {c: code[:n] + "0" * (8 - n) if full else None for c, n in (("class", 6), ("family", 4), ("segment", 2))}
        for pair, other in {"location_zip": r["supplier_zip_code_raw"], **derived}.items():
            left = r[pair]
            if left is None or other is None:
                outcome = "both_null" if left is other else "left_null" if left is None else "right_null"
            else:
                outcome = "equal" if left == other else "differ"
            expected[pair, outcome] += 1
    assert {(r[0], r[1]): r[2] for r in jobs.check_column_agreement(spark, root).collect()} == expected


def test_dependency_audit(spark, root, staged):
    def several(key, value):
        seen = defaultdict(set)
        for r in staged:
            if r[key] is not None:
                seen[r[key]].update({value(r)} - {None})
        sizes = [len(v) for v in seen.values()]
        return len(sizes), sum(n > 1 for n in sizes), max(sizes)

    def place(r):
        return None if None in (r["location_lat"], r["location_lon"]) else (r["location_lat"], r["location_lon"])

    found = {r[0]: tuple(r)[1:] for r in jobs.dependency_audit(spark, root).collect()}
    assert found == {
        "location_zip->coordinates": several("location_zip", place),
        "supplier_name->supplier_code": several("supplier_name", lambda r: r["supplier_code"]),
        "supplier_code->supplier_qualifications": several("supplier_code", lambda r: r["supplier_qualifications"]),
    }


def test_quality_report(spark, root, duck, raw):
    found = {r["rule"]: r["row_count"] for r in jobs.quality_report(spark, root).collect()}
    rejected = jobs.quarantine_rejected_rows(spark, root).collect()
    fact = jobs.enrich_purchase_orders(spark, root).toPandas()
    assert found["raw_rows"] == len(raw["calcard"]) == found["accepted_rows"] + found["rejected_rows"]
    assert found["rejected_rows"] == len(rejected) and found["accepted_rows"] == len(fact)
    for column, _, message in HARD_CHECKS:
        assert found[f"rejected_{column}"] == sum(message in r.reason for r in rejected)
    flags = {
        "credit_lines": "is_credit", "zero_price_lines": "is_zero_price", "outlier_lines": "is_price_outlier",
        "inconsistent_lines": "price_consistency_flag", "duplicate_lines": "is_exact_duplicate",
        "fiscal_mismatch_lines": "fiscal_year_mismatch", "date_out_of_range_lines": "purchase_date_out_of_range",
    }
    assert {rule: found[rule] for rule in flags} == {rule: int(fact[flag].sum()) for rule, flag in flags.items()}
    assert found["extra_copies"] == int((fact["dup_occurrence"] > 1).sum())
    assert found["repaired_values"] > found["unrepairable_values"]
