"""Column profiling of all-text tables as Spark jobs.

Cheap statistics (counts, minimum, maximum, pattern counts) come from one
wide global aggregation: each task folds its rows into a few numbers per
column and only those partial results are shuffled.  Only exact distinct
counts and top values need a (column, value) count table, built by one
unpivot and a partially aggregated shuffle of distinct pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Unicode white space (Java's White_Space property) plus the separators
# U+001C to U+001F, which Python's str.strip also removes.
UNICODE_SPACE = r"[\s\x{1C}-\x{1F}]"
OUTER_SPACE = rf"(?U)\A{UNICODE_SPACE}|{UNICODE_SPACE}\z"
OUTER_SPACE_RUN = rf"(?U)\A{UNICODE_SPACE}+|{UNICODE_SPACE}+\z"

# Date text shapes counted by the date census, whole value, ASCII digits.
DATE_SHAPES: list[tuple[str, str]] = [
    ("m_d_yyyy", r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"),
    ("m_d_yyyy_time", r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}\z"),
    ("iso", r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
]

# Lenient float text: optional sign, digits on either side of the dot, exponent.
LENIENT_FLOAT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _stack(df: DataFrame, cols: list[str], name: str = "column_name", value: str = "value") -> DataFrame:
    return df.unpivot([], cols, name, value) if cols else df.select(F.lit(None).alias(name), F.lit(None).alias(value)).limit(0)


def _numbers_to_rows(wide: DataFrame, cols: list[str], fields: list[str]) -> DataFrame:
    """Turn one wide row of ``<col>__<field>`` aggregates into one row per column."""
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{f}").alias(f) for f in fields])
                    for c in cols
                ]
            )
        ).alias("r")
    ).select("r.*")


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, count) for every distinct non-null value of each column."""
    return (
        _stack(df, cols)
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def profile_columns(df: DataFrame, cols: list[str], counts: DataFrame | None = None) -> DataFrame:
    """Per column: non-null and null counts, null percentage, exact distinct, min and max.

    Min and max are in binary (code point) order.  All-null columns still
    get a row.  ``counts`` may pass a precomputed ``value_counts`` table.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        aggs += [
            F.count(F.col(c)).alias(f"{c}__non_null"),
            F.min(F.col(c)).alias(f"{c}__min_value"),
            F.max(F.col(c)).alias(f"{c}__max_value"),
        ]
    wide = df.agg(*aggs)
    basic = _numbers_to_rows(wide, cols, ["non_null", "min_value", "max_value"]).crossJoin(
        wide.select("_rows")
    )
    counts = counts if counts is not None else value_counts(df, cols)
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct"))
    null_count = F.col("_rows") - F.col("non_null")
    return basic.join(distinct, "column_name", "left").select(
        "column_name",
        F.col("non_null").cast("bigint").alias("non_null"),
        null_count.cast("bigint").alias("null_count"),
        F.when(F.col("_rows") > 0, null_count * 100.0 / F.col("_rows")).otherwise(F.lit(0.0)).alias("null_pct"),
        F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
        "min_value",
        "max_value",
    )


def top_values(df: DataFrame, cols: list[str], k: int = 10, counts: DataFrame | None = None) -> DataFrame:
    """The ``k`` most frequent non-null values per column, ties by value.

    Written as ``row_number() <= k`` so Spark inserts a per-partition group
    limit before the window's shuffle.
    """
    counts = counts if counts is not None else value_counts(df, cols)
    rank = F.row_number().over(
        Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    )
    return (
        counts.withColumn("rank", rank.cast("int"))
        .filter(F.col("rank") <= k)
        .select("column_name", "rank", "value", F.col("count").cast("bigint").alias("count"))
    )


def _is_money_column(name: str) -> bool:
    lname = name.lower()
    return "price" in lname or lname == "quantity"


ANOMALY_KINDS = ["whitespace", "newline", "mojibake", "currency", "paren_negative"]


def _anomaly_tests(name: str) -> dict[str, Column]:
    v = F.col(name)
    tests = {
        "whitespace": v.rlike(OUTER_SPACE),
        "newline": v.rlike(r"[\r\n]"),
        "mojibake": v.rlike("[ÃÂâ]"),
    }
    if _is_money_column(name):
        tests["currency"] = v.rlike("[$,]")
        tests["paren_negative"] = v.startswith("(") & v.endswith(")")
    return tests


def column_anomalies(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, kind, value_count) for every kind found at least once."""
    aggs = []
    for c in cols:
        for kind, test in _anomaly_tests(c).items():
            aggs.append(F.count_if(test).alias(f"{c}__{kind}"))
    wide = df.agg(*aggs)
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("kind"), F.col(f"{c}__{kind}").alias("value_count"))
        for c in cols
        for kind in _anomaly_tests(c)
    ]
    return (
        wide.select(F.explode(F.array(*cells)).alias("r"))
        .select("r.*")
        .filter(F.col("value_count") > 0)
        .withColumn("value_count", F.col("value_count").cast("bigint"))
    )


def date_format_census(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per date-like column: counts of each known date shape and of the rest."""
    date_cols = [c for c in cols if "date" in c.lower()]
    aggs = []
    for c in date_cols:
        v = F.col(c)
        aggs.append(F.count(v).alias(f"{c}__non_null"))
        for label, shape in DATE_SHAPES:
            aggs.append(F.count_if(v.rlike(shape)).alias(f"{c}__{label}"))
    if not date_cols:
        return df.sparkSession.createDataFrame(
            [], "column_name string, m_d_yyyy bigint, m_d_yyyy_time bigint, iso bigint, unrecognised bigint, mixed boolean"
        )
    labels = [label for label, _ in DATE_SHAPES]
    rows = _numbers_to_rows(df.agg(*aggs), date_cols, ["non_null", *labels])
    matched = sum((F.col(label) for label in labels), F.lit(0))
    formats_seen = sum((F.when(F.col(label) > 0, 1).otherwise(0) for label in labels), F.lit(0))
    unrecognised = F.col("non_null") - matched
    return rows.select(
        "column_name",
        *[F.col(label).cast("bigint").alias(label) for label in labels],
        unrecognised.cast("bigint").alias("unrecognised"),
        ((formats_seen > 1) | (unrecognised > 0)).alias("mixed"),
    )


def lenient_money(c: Column) -> Column:
    """Float value of money text, lenient: ``1e3``, ``.5`` and ``+5`` parse.

    Outer Unicode white space is removed; parentheses around the whole value
    negate it; ``(``, ``)``, ``$`` and ``,`` are dropped before parsing.
    """
    stripped = F.regexp_replace(c, OUTER_SPACE_RUN, "")
    negative = stripped.startswith("(") & stripped.endswith(")")
    cleaned = F.translate(stripped, "()$,", "")
    magnitude = F.when(cleaned.rlike(LENIENT_FLOAT), cleaned.try_cast("double"))
    return F.when(negative, -magnitude).otherwise(magnitude)


def price_sanity(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per price column: non-null, unparseable, zero and negative counts, parsed range."""
    aggs = []
    for c in cols:
        v = F.col(c)
        x = lenient_money(v)
        aggs += [
            F.count(v).alias(f"{c}__non_null"),
            F.count_if(v.isNotNull() & x.isNull()).alias(f"{c}__unparseable"),
            F.count_if(x == 0).alias(f"{c}__zero"),
            F.count_if(x < 0).alias(f"{c}__negative"),
            F.min(x).alias(f"{c}__min_value"),
            F.max(x).alias(f"{c}__max_value"),
        ]
    fields = ["non_null", "unparseable", "zero", "negative", "min_value", "max_value"]
    rows = _numbers_to_rows(df.agg(*aggs), cols, fields)
    return rows.select(
        "column_name",
        *[F.col(f).cast("bigint").alias(f) for f in fields[:4]],
        F.col("min_value").cast("double"),
        F.col("max_value").cast("double"),
    )


def name_variants(df: DataFrame, key: str, name: str, top_n: int = 5) -> DataFrame:
    """Codes with several distinct names: how many, out of how many, and the worst.

    Works on distinct (code, name) pairs; only the ``top_n`` worst codes'
    name lists are collected into the one result row.
    """
    pairs = df.filter(F.col(key).isNotNull() & F.col(name).isNotNull()).select(key, name).distinct()
    per_key = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("variant_count"))
    summary = per_key.agg(
        F.count(F.lit(1)).alias("codes_total"),
        F.count_if(F.col("variant_count") > 1).alias("codes_with_variants"),
    )
    worst_keys = (
        per_key.filter(F.col("variant_count") > 1)
        .withColumn("_r", F.row_number().over(Window.orderBy(F.col("variant_count").desc(), F.col(key))))
        .filter(F.col("_r") <= top_n)
    )
    worst = (
        worst_keys.join(pairs, key)
        .groupBy(key, "variant_count", "_r")
        .agg(F.sort_array(F.collect_list(name)).alias("names"))
        .agg(
            F.transform(
                F.sort_array(F.collect_list(F.struct("_r", F.col(key).alias("supplier_code"), "variant_count", "names"))),
                lambda s: F.struct(
                    s["supplier_code"].alias("supplier_code"),
                    s["variant_count"].cast("bigint").alias("variant_count"),
                    s["names"].alias("names"),
                ),
            ).alias("worst")
        )
    )
    return summary.crossJoin(worst).select(
        F.col("codes_total").cast("bigint"),
        F.col("codes_with_variants").cast("bigint"),
        F.coalesce(
            "worst",
            F.array().cast("array<struct<supplier_code:string,variant_count:bigint,names:array<string>>>"),
        ).alias("worst"),
    )


def duplicate_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows in groups of equal rows (first copies included) and extra copies."""
    digest = F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256))
    groups = df.select(digest.alias("_d")).groupBy("_d").agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("extra_copies"),
    ).select(
        "rows",
        "duplicate_rows",
        "extra_copies",
        F.when(F.col("rows") > 0, F.col("duplicate_rows") * 100.0 / F.col("rows")).otherwise(F.lit(0.0)).alias(
            "duplicate_pct"
        ),
    )


def approx_distinct(df: DataFrame, cols: list[str], rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Per column: exact non-null and null counts and an estimated distinct count.

    One HyperLogLog++ sketch per column (fixed size, merged across tasks)
    gives the estimate in one pass over the unpivoted values.  Columns whose
    estimate is under ``exact_below`` are recounted exactly in a second
    pass, which is cheap because they are small.
    """
    rows = df.count()
    sketched = (
        _stack(df, cols)
        .groupBy("column_name")
        .agg(F.count("value").alias("non_null"), F.approx_count_distinct("value", rsd).alias("approx"))
        .collect()
    )
    found = {r["column_name"]: (r["non_null"], r["approx"]) for r in sketched}
    small = [c for c in cols if found.get(c, (0, 0))[1] < exact_below]
    exact: dict[str, int] = {}
    if small:
        for r in value_counts(df, small).groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect():
            exact[r["column_name"]] = r["n"]
    data = []
    for c in cols:
        nn, est = found.get(c, (0, 0))
        data.append((c, nn, rows - nn, exact.get(c, 0) if c in small else est))
    return df.sparkSession.createDataFrame(
        data, "column_name string, non_null bigint, null_count bigint, approx_distinct bigint"
    )
