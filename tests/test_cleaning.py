"""Cleaning expressions against plain-Python statements of the same rules.

Each rule is written a second time below as ordinary Python over one
string, the way the export's documentation states it, and both versions
run over hand-picked edge cases plus a few hundred random strings drawn
from the characters that matter to the rule.  All values are made up for
the test.
"""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from spendlake.functions import cleaning as C
from spendlake.plans import staging
from spendlake.sources.tables import read_raw

NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?")
US_DATE = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")
MARKERS = "ÃÂâ"


def exact(text: str, places: int, limit: int) -> Decimal | None:
    if not NUMBER.fullmatch(text):
        return None
    d = Decimal(text).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return None if abs(d) >= limit else d


def py_quantity(s):
    return None if s is None else exact(s.strip(" "), 4, 10**14)


def py_money(s):
    if s is None:
        return None
    t = s.strip(" ")
    wrapped = t.startswith("(") and t.endswith(")")
    d = exact(re.sub(r"[()$,]", "", t), 4, 10**14)
    return None if d is None else (-d if wrapped else d)


def py_date(s):
    m = US_DATE.fullmatch(s) if s is not None else None
    if not m:
        return None
    month, day, year = (int(g) for g in m.groups())
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def py_yes_no(s):
    return {"YES": True, "NO": False}.get(s)


def py_repair(s):
    if s is None:
        return None
    for _ in range(5):
        if not any(ch in s for ch in MARKERS) or any(ord(ch) > 0xFF for ch in s):
            break
        try:
            t = s.encode("latin-1").decode("utf-8")
        except UnicodeDecodeError:
            break
        if t == s:
            break
        s = t
    return s


def py_collapse(s):
    if s is None:
        return None
    t = re.sub(r"[ \t\n\x0b\f\r]+", " ", s.strip(" "))
    return t or None


def py_zip5(s):
    if s is None:
        return None
    head = s.strip(" ")[:5]
    return head if len(head) == 5 and all(ch in "0123456789" for ch in head) else None


def py_foreign(s):
    if s is None:
        return False
    return not re.fullmatch(r"[0-9]{5}(-[0-9]{4})?", s.strip(" "))


def py_location(s):
    if s is None:
        return None, None, None
    first, has_lf, rest = s.partition("\n")
    second = (rest if has_lf else "").replace("(", "").replace(")", "")
    lat, has_comma, lon = second.partition(",")

    def coord(x):
        return exact(x.strip(" "), 6, 1000)

    return (first or None), coord(lat), (coord(lon) if has_comma else None)


def mangle(text: str, times: int = 1) -> str:
    """UTF-8 text read back as Latin-1, ``times`` times over."""
    for _ in range(times):
        text = text.encode("utf-8").decode("latin-1")
    return text


def random_strings(alphabet: list[str], n: int, max_len: int, seed: int) -> list[str | None]:
    rng = random.Random(seed)
    out: list[str | None] = [None, ""]
    for _ in range(n):
        out.append("".join(rng.choice(alphabet) for _ in range(rng.randint(0, max_len))))
    return out


def evaluate(spark, values: list, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", expr(F.col("v")).alias("out")).collect()
    return {r["i"]: r["out"] for r in rows}


def check(spark, values, expr, reference):
    got = evaluate(spark, values, expr)
    bad = [(v, got[i], reference(v)) for i, v in enumerate(values) if got[i] != reference(v)]
    assert not bad, bad[:10]


MONEY_CASES = ["($1,234.56) ", "-$5", "(-5)", "$(5)", "$1,2,3", "$ 5", "", "N/A", "0", "$0.00", "1.23456",
               "0.00005", "-0.00005", "99999999999999.9999", "100000000000000", "()", "(", "$", "5.", ".5", "+5"]
QUANTITY_CASES = [" -3.5 ", "+5", ".5", "5.", "1e3", "1,000", "", "1\n", "\t1", "12.34565", "007", "-0"]
DATE_CASES = ["9/1/2013", "09/01/2013", " 9/1/2013", "2013-09-01", "9/1/2013 0:00", "2/30/2013", "1/1/0000",
              "1/1/1911", "12/31/6070", "2/29/2012", "2/29/2013", "9/1/2013\n", "13/1/2013", "0/1/2013", "1/0/2013"]


def test_money_rules(spark):
    values = MONEY_CASES + random_strings(list("0123456789$,()-. x"), 400, 9, seed=1)
    check(spark, values, C.parse_money, py_money)


def test_money_examples(spark):
    got = evaluate(spark, ["($1,234.56) ", "(-5)", "$(5)", "$1,2,3", "$ 5"], C.parse_money)
    assert [got[i] for i in range(5)] == [Decimal("-1234.56"), 5, 5, 123, None]


def test_quantity_rules(spark):
    values = QUANTITY_CASES + random_strings(list("0123456789-.+e, \n"), 400, 8, seed=2)
    check(spark, values, C.parse_decimal_text, py_quantity)


def test_date_rules(spark):
    values = DATE_CASES + random_strings(list("0123456789/ -"), 400, 11, seed=3)
    check(spark, values, C.parse_us_date, py_date)


def test_yes_no(spark):
    check(spark, ["YES", "NO", "yes", " YES", "NO ", "", None, "Y"], C.parse_yes_no, py_yes_no)


def test_mojibake_repair(spark):
    words = ["café", "Château", "naïve", "Müller – Söhne", "x Â", "â€™", "plain", "€ sign"]
    cases = [w for word in words for w in (word, mangle(word), mangle(word, 2), mangle(word, 3))]
    cases += ["cafÃ© €", "Ã", "Ã\x80", "Ã©Ā"]
    alphabet = list("aÃÂâ©\x80\xa9\x82\xac\xa0 é€")
    values = cases + random_strings(alphabet, 400, 6, seed=4)
    check(spark, values, C.repair_mojibake, py_repair)
    assert evaluate(spark, [mangle("café", 2)], C.repair_mojibake)[0] == "café"


def test_mojibake_repair_by_rounds_matches_fold(spark):
    alphabet = list("aÃÂâ©\x80\xa9\x82\xac\xa0 é€")
    values = [mangle("café", k) for k in range(6)] + random_strings(alphabet, 300, 6, seed=5)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rounds = C.with_mojibake_repaired(df.withColumn("r", F.col("v")), ["r"])
    got = {r["i"]: r["r"] for r in rounds.collect()}
    assert all(got[i] == py_repair(v) for i, v in enumerate(values))


def test_repair_is_idempotent_without_markers(spark):
    values = random_strings(list("aÃÂâ©\x80\xa9 é"), 300, 6, seed=6)
    once = evaluate(spark, values, C.repair_mojibake)
    twice = evaluate(spark, [once[i] for i in range(len(values))], C.repair_mojibake)
    for i in range(len(values)):
        if once[i] is not None and not any(ch in once[i] for ch in MARKERS):
            assert twice[i] == once[i]


def test_collapse_whitespace(spark):
    cases = [" a \n b ", "a\n", "\n", " ", "", "a b", "A\t\tB", "x\r\ny", "\x0b\f"]
    values = cases + random_strings(list("ab \t\n\r\x0b\f "), 300, 7, seed=7)
    check(spark, values, C.collapse_whitespace, py_collapse)


def test_zip_rules(spark):
    cases = ["01545-4197", "n6b1y8", "123456", " 95814 ", "9581", "95814-", "95814-12345", "", None, "1234５"]
    values = cases + random_strings(list("0123456789- ab"), 300, 11, seed=8)
    check(spark, values, C.zip5, py_zip5)
    check(spark, values, C.is_foreign_zip, py_foreign)


@pytest.mark.parametrize("part", ["location_zip", "location_lat", "location_lon"])
def test_location_rules(spark, part):
    index = ["location_zip", "location_lat", "location_lon"].index(part)
    cases = ["95814\n(38.5816, -121.4944)", "n6b1y8\n", "95814", "\n(1,2)", "", "95814\n(38.5,)", "x\n( 1.0000005 , -2 )",
             "x\n(1;2)", "a\nb\nc", None]
    values = cases + random_strings(list("0123456789\n(), .-"), 300, 14, seed=9)
    check(spark, values, lambda c: C.location_parts(c)[part], lambda s: py_location(s)[index])


def test_parse_is_split_into_methods_that_get_compiled(spark, root):
    staging.parse_export(read_raw(spark, root))
    # The just-in-time compiler skips methods above 8000 bytes.
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_repair_takes_one_projection_for_all_rounds(spark):
    df = spark.range(1).select(F.col("id").cast("string").alias("a"), F.lit(1).alias("b"))

    def projections(rounds: int) -> int:
        plan = C.with_mojibake_repaired(df, ["a"], rounds)._jdf.queryExecution().optimizedPlan().toString()
        return plan.count("Project [")

    # Every projection copies all columns of a row.
    assert projections(5) == projections(1)
