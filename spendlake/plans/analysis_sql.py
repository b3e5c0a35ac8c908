"""Purchasing reports and stored summaries restated as plain SQL for DuckDB.

Like ``duckdb_sql``, these are naive statements over the source tables that
tests compare with the Spark jobs of the same names.
"""

from __future__ import annotations

from spendlake.plans.duckdb_sql import WAREHOUSE_CTES, _date, _money, _trim
from spendlake.schema import EXPORT_COLUMNS

OFF_AGREEMENT_SPEND = (
    WAREHOUSE_CTES
    + """, lines AS (
  SELECT d.department_name, c.fiscal_year, f.unspsc_code, coalesce(f.total_price, 0) AS spend, coalesce(f.lpa_number <> '', false) AS under
  FROM fact f JOIN dim_department d USING (department_key) JOIN dim_date c ON c.date_key = f.creation_date_key),
marked AS (SELECT *, NOT under AND EXISTS (
  SELECT 1 FROM lines o WHERE o.under AND o.fiscal_year = l.fiscal_year AND o.unspsc_code = l.unspsc_code) AS avoidable FROM lines l)
SELECT department_name, fiscal_year, CAST(sum(spend) AS DECIMAL(28,4)) AS total_spend,
  CAST(sum(CASE WHEN under THEN spend ELSE 0 END) AS DECIMAL(28,4)) AS agreement_spend,
  CAST(sum(CASE WHEN avoidable THEN spend ELSE 0 END) AS DECIMAL(28,4)) AS avoidable_spend,
  count(*) FILTER (WHERE avoidable) AS avoidable_lines
FROM marked GROUP BY 1, 2"""
)

PEAK_OPEN_ORDERS = (
    WAREHOUSE_CTES
    + """, orders AS (
  SELECT department_name, purchase_order_number, min(least(creation_date_key, purchase_date_key)) AS opened,
    max(greatest(creation_date_key, purchase_date_key)) AS closed
  FROM fact JOIN dim_department USING (department_key)
  WHERE purchase_order_number IS NOT NULL AND purchase_date_key IS NOT NULL AND NOT purchase_date_out_of_range GROUP BY 1, 2),
days AS (SELECT a.department_name, a.opened AS day, count(DISTINCT b.purchase_order_number) AS n
  FROM (SELECT DISTINCT department_name, opened FROM orders) a
  JOIN orders b ON a.department_name = b.department_name AND a.opened BETWEEN b.opened AND b.closed GROUP BY 1, 2)
SELECT department_name, (SELECT count(*) FROM orders o WHERE o.department_name = days.department_name) AS order_count,
  max(n) AS peak_orders, arg_max(day, (n, -epoch(day))) AS peak_date
FROM days GROUP BY 1"""
)

SPLIT_SPEND_OVER_CODES = (
    WAREHOUSE_CTES
    + """, parts AS (
  SELECT f.raw_row_id, p.unspsc_code, f.total_price, row_number() OVER w - 1 AS place, count(*) OVER (PARTITION BY f.raw_row_id) AS n
  FROM fact f LEFT JOIN pairs p USING (raw_row_id) WINDOW w AS (PARTITION BY f.raw_row_id ORDER BY p.unspsc_code)),
units AS (SELECT *, CAST(abs(total_price) * 10000 AS BIGINT) AS u FROM parts)
SELECT raw_row_id, unspsc_code,
  CAST(sign(total_price) * (u // n + CASE WHEN place < u % n THEN 1 ELSE 0 END) * 0.0001 AS DECIMAL(18,4)) AS allocated_spend
FROM units"""
)

SPEND_COMPLETENESS_BY_MONTH = (
    WAREHOUSE_CTES
    + """, months AS (SELECT DISTINCT CAST(date_trunc('month', extracted_at) AS DATE) AS arrival_month FROM po_raw),
lines AS (SELECT c.fiscal_year, f.total_price, CAST(date_trunc('month', r.extracted_at) AS DATE) AS arrived
  FROM fact f JOIN po_raw r USING (raw_row_id) JOIN dim_date c ON c.date_key = f.creation_date_key),
final AS (SELECT fiscal_year, sum(total_price) AS total FROM lines GROUP BY 1)
SELECT m.arrival_month, l.fiscal_year, CAST(sum(l.total_price) AS DECIMAL(28,4)) AS total_spend, count(*) AS line_count,
  CASE WHEN any_value(final.total) <> 0 THEN CAST(sum(l.total_price) AS DOUBLE) / CAST(any_value(final.total) AS DOUBLE) END AS known_share
FROM months m JOIN lines l ON l.arrived <= m.arrival_month JOIN final USING (fiscal_year) GROUP BY 1, 2"""
)

# Exact order counts; the job's are estimates.
SPEND_CUBE = (
    WAREHOUSE_CTES
    + """SELECT department_name, fiscal_year, segment_title, CAST(sum(total_price) AS DECIMAL(28,4)) AS total_spend,
  count(*) AS line_count, count(DISTINCT purchase_order_number) AS order_count
FROM (SELECT d.department_name, c.fiscal_year, coalesce(u.segment_title, '(unclassified)') AS segment_title, f.total_price, f.purchase_order_number
  FROM fact f JOIN dim_department d USING (department_key) JOIN dim_date c ON c.date_key = f.creation_date_key LEFT JOIN dim_unspsc u USING (unspsc_code))
GROUP BY CUBE (department_name, fiscal_year, segment_title)"""
)

_ELECTIONS = [
    ("supplier_name", "supplier_code"),
    ("commodity_title", "normalized_unspsc"),
    ("class_title", "normalized_unspsc"),
    ("family_title", "normalized_unspsc"),
    ("segment_title", "normalized_unspsc"),
]
TRACK_VOTED_NAMES_BY_MONTH = (
    WAREHOUSE_CTES
    + ", ballots AS ("
    + " UNION ALL ".join(
        f"SELECT CAST(date_trunc('month', r.extracted_at) AS DATE) AS arrived, '{a}' AS attribute, s.{c} AS code, s.{a} AS value "
        f"FROM staged s JOIN po_raw r USING (raw_row_id) WHERE s.{c} IS NOT NULL AND s.{a} IS NOT NULL"
        for a, c in _ELECTIONS
    )
    + """), months AS (SELECT DISTINCT arrived AS month FROM ballots),
counts AS (SELECT month, attribute, code, value, count(*) AS votes FROM months JOIN ballots ON arrived <= month GROUP BY ALL),
winners AS (SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY month, attribute, code ORDER BY votes DESC, value) = 1),
compared AS (SELECT *, lag(value) OVER (PARTITION BY attribute, code ORDER BY month) AS old_value FROM winners)
SELECT month AS arrival_month, attribute, code, old_value, value AS new_value, votes FROM compared WHERE old_value IS DISTINCT FROM value"""
)

DISCOVER_COLUMN_INCLUSIONS = "WITH cells AS (" + " UNION ".join(
    f"SELECT '{t}.{c}' AS col, {_trim(c)} AS value FROM {t} WHERE {_trim(c)} <> ''"
    for t, columns in [
        ("po_raw", ["extract_file", *EXPORT_COLUMNS]),
        ("po_small_orders", ["creation_date", "department_name", "supplier_code", "purchase_order_number", "acquisition_method", "item_name", "item_description", "total_price", "normalized_unspsc"]),
    ]
    for c in columns
) + """), sizes AS (SELECT col, count(*) AS n FROM cells GROUP BY 1)
SELECT a.col AS child_column, b.col AS parent_column, any_value(n) AS child_values, count(*) AS shared_values, any_value(n) = count(*) AS is_included
FROM cells a JOIN cells b ON a.value = b.value AND a.col <> b.col JOIN sizes ON sizes.col = a.col GROUP BY 1, 2"""

# Item text is compared by its own job; here it is left out.
STAGE_SMALL_ORDERS = (
    WAREHOUSE_CTES
    + f""", small AS (SELECT small_line_id, {_date('creation_date')} AS creation_date, {_trim('department_name')} AS department_name,
    {_trim('supplier_code')} AS supplier_code, {_trim('purchase_order_number')} AS purchase_order_number,
    {_trim('acquisition_method')} AS acquisition_method, {_trim('normalized_unspsc')} AS unspsc_code, {_money('total_price')} AS total_price,
    total_price IS NOT NULL AND {_money('total_price')} IS NULL AS unreadable FROM po_small_orders)
SELECT small_line_id, creation_date, department_name, supplier_code,
  (SELECT arg_max(s.supplier_name, (s.creation_date, s.raw_row_id)) FROM staged s
   WHERE s.supplier_code = small.supplier_code AND s.creation_date <= small.creation_date AND s.supplier_name IS NOT NULL) AS supplier_name,
  (SELECT arg_max(s.supplier_zip5, (s.creation_date, s.raw_row_id)) FROM staged s
   WHERE s.supplier_code = small.supplier_code AND s.creation_date <= small.creation_date AND s.supplier_zip5 IS NOT NULL) AS supplier_zip5,
  purchase_order_number, acquisition_method, unspsc_code, total_price
FROM small WHERE creation_date IS NOT NULL AND NOT unreadable"""
)

BUYING_SESSIONS = (
    WAREHOUSE_CTES
    + """, marked AS (SELECT *, CASE WHEN creation_date - lag(creation_date) OVER w <= 7 THEN 0 ELSE 1 END AS starts
  FROM staged WHERE department_name IS NOT NULL AND supplier_code IS NOT NULL
  WINDOW w AS (PARTITION BY department_name, supplier_code ORDER BY creation_date, raw_row_id)),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY department_name, supplier_code ORDER BY creation_date, raw_row_id) AS run FROM marked)
SELECT department_name, supplier_code, min(creation_date) AS first_date, max(creation_date) AS last_date, count(*) AS line_count,
  count(DISTINCT purchase_order_number) AS order_count, CAST(sum(total_price) AS DECIMAL(28,4)) AS total_spend
FROM runs GROUP BY department_name, supplier_code, run"""
)
