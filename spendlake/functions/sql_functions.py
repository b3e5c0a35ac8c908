"""The cleaning rules as SQL functions for ad hoc queries.

Each function is a Spark SQL function with a SQL body, so a query such as
``SELECT parse_money(unit_price) FROM po_raw`` runs the same native
expressions as the DataFrame code (no Python in the row path).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Function name, signature and SQL body.  Raw string literals (r'...') keep
# regular-expression backslashes as written.
CLEANING_FUNCTIONS: list[tuple[str, str, str]] = [
    (
        "safe_numeric",
        "(s STRING) RETURNS DECIMAL(18,4)",
        r"CASE WHEN trim(s) RLIKE r'\A-?[0-9]+(\.[0-9]+)?\z' THEN try_cast(trim(s) AS DECIMAL(18,4)) END",
    ),
    (
        "parse_money",
        "(s STRING) RETURNS DECIMAL(18,4)",
        r"CASE WHEN translate(trim(s), '()$,', '') RLIKE r'\A-?[0-9]+(\.[0-9]+)?\z' THEN "
        r"CASE WHEN startswith(trim(s), '(') AND endswith(trim(s), ')') "
        r"THEN -try_cast(translate(trim(s), '()$,', '') AS DECIMAL(18,4)) "
        r"ELSE try_cast(translate(trim(s), '()$,', '') AS DECIMAL(18,4)) END END",
    ),
    (
        "repair_mojibake",
        "(s STRING) RETURNS STRING",
        r"CASE WHEN s RLIKE '[ÃÂâ]' THEN aggregate(sequence(1, 5), s, (acc, i) -> "
        r"CASE WHEN acc RLIKE '[ÃÂâ]' AND NOT acc RLIKE r'[^\x00-\xFF]' "
        r"THEN coalesce(try_validate_utf8(CAST(encode(acc, 'ISO-8859-1') AS STRING)), acc) ELSE acc END) "
        r"ELSE s END",
    ),
    (
        "collapse_whitespace",
        "(s STRING) RETURNS STRING",
        r"nullif(regexp_replace(trim(s), r'[ \t\n\x0B\f\r]+', ' '), '')",
    ),
]


def register_cleaning_functions(spark: SparkSession) -> list[str]:
    """Create the cleaning functions as temporary SQL functions; returns their names."""
    for name, signature, body in CLEANING_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{signature} RETURN {body}")
    return [name for name, _, _ in CLEANING_FUNCTIONS]
