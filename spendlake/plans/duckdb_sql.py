"""The warehouse's results restated as plain SQL for DuckDB.

Each constant is one SELECT over the source tables registered under their
own names (``po_raw``), computing the same result as the Spark job of the
same name with a different engine.  Tests run both and compare; the SQL is
deliberately naive (windows over whole tables, exact percentiles) because
it only has to be right on test-sized data.
"""

from __future__ import annotations

from spendlake.schema import EXPORT_COLUMNS, TRIMMED_TEXT_COLUMNS

_NUM = r"-?[0-9]+(\.[0-9]+)?"
_DATE = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"


def _trim(x: str) -> str:
    return f"trim({x}, ' ')"


def _date(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '{_DATE}') AND {x} NOT LIKE '%/0000' "
        f"THEN CAST(try_strptime({x}, '%m/%d/%Y') AS DATE) END"
    )


def _number(x: str, dtype: str = "DECIMAL(18,4)") -> str:
    t = _trim(x)
    return f"CASE WHEN regexp_full_match({t}, '{_NUM}') THEN TRY_CAST({t} AS {dtype}) END"


def _money(x: str) -> str:
    t = _trim(x)
    cleaned = f"translate({t}, '()$,', '')"
    sign = f"CASE WHEN starts_with({t}, '(') AND ends_with({t}, ')') THEN -1 ELSE 1 END"
    return (
        f"CAST(CASE WHEN regexp_full_match({cleaned}, '{_NUM}') "
        f"THEN {sign} * TRY_CAST({cleaned} AS DECIMAL(18,4)) END AS DECIMAL(18,4))"
    )


def _mojibake_round(x: str) -> str:
    latin1 = r"[^\x{00}-\x{FF}]"
    reread = (
        f"try(decode(from_hex(list_aggregate(list_transform(string_split({x}, ''), "
        f"lambda c: printf('%02x', unicode(c))), 'string_agg', ''))))"
    )
    return (
        f"CASE WHEN regexp_matches({x}, '[ÃÂâ]') AND NOT regexp_matches({x}, '{latin1}') "
        f"THEN coalesce({reread}, {x}) ELSE {x} END"
    )


def _collapse(x: str) -> str:
    return f"nullif(regexp_replace({_trim(x)}, '[ \\t\\n\\v\\f\\r]+', ' ', 'g'), '')"


_REPAIRED = ["supplier_name", "item_name", "item_description", "commodity_title"]


def _repair_ctes() -> str:
    """Five CTEs, one repair round each, over the four repaired columns."""
    first = (
        "m0 AS (SELECT raw_row_id, trim(supplier_name, ' ') AS supplier_name, item_name, "
        "item_description, trim(commodity_title, ' ') AS commodity_title FROM po_raw)"
    )
    ctes = [first]
    for i in range(1, 6):
        cols = ", ".join(f"{_mojibake_round(c)} AS {c}" for c in _REPAIRED)
        ctes.append(f"m{i} AS (SELECT raw_row_id, {cols} FROM m{i - 1})")
    return ",\n".join(ctes)


_CHECKS = [
    ("creation_date", True, "creation_date unparseable: "),
    ("purchase_date", False, "purchase_date unparseable: "),
    ("calcard", True, "calcard not in {YES,NO}: "),
    ("quantity", False, "quantity unparseable: "),
    ("unit_price", False, "unit_price unparseable: "),
    ("total_price", False, "total_price unparseable: "),
]


def _parsed_cte() -> str:
    trimmed = ", ".join(f"{_trim('r.' + c)} AS t_{c}" for c in TRIMMED_TEXT_COLUMNS)
    second_line = (
        "translate(CASE WHEN strpos(r.location, chr(10)) > 0 "
        "THEN substr(r.location, strpos(r.location, chr(10)) + 1) ELSE '' END, '()', '')"
    )
    lon_text = f"CASE WHEN instr({second_line}, ',') > 0 THEN substr({second_line}, instr({second_line}, ',') + 1) END"
    return f"""p0 AS (
  SELECT r.*, {trimmed},
    {_date('r.creation_date')} AS p_creation_date,
    {_date('r.purchase_date')} AS p_purchase_date,
    CASE WHEN r.calcard = 'YES' THEN true WHEN r.calcard = 'NO' THEN false END AS p_calcard,
    {_number('r.quantity')} AS p_quantity,
    {_money('r.unit_price')} AS p_unit_price,
    {_money('r.total_price')} AS p_total_price,
    m5.supplier_name AS p_supplier_name,
    m5.commodity_title AS p_commodity_title,
    {_collapse('m5.item_name')} AS p_item_name,
    {_collapse('m5.item_description')} AS p_item_description,
    {_trim('r.supplier_zip_code')} AS p_zip_raw,
    CASE WHEN regexp_matches({_trim('r.supplier_zip_code')}, '^[0-9]{{5}}') THEN substr({_trim('r.supplier_zip_code')}, 1, 5) END AS p_zip5,
    coalesce(r.supplier_zip_code IS NOT NULL AND NOT regexp_full_match({_trim('r.supplier_zip_code')}, '[0-9]{{5}}(-[0-9]{{4}})?'), false) AS p_foreign,
    nullif(split_part(r.location, chr(10), 1), '') AS p_location_zip,
    {_number(f"split_part({second_line}, ',', 1)", 'DECIMAL(9,6)')} AS p_lat,
    {_number(lon_text, 'DECIMAL(9,6)')} AS p_lon
  FROM po_raw r JOIN m5 USING (raw_row_id)
),
p AS (
  SELECT p0.*,
    {' OR '.join(_failed(c, nf) for c, nf, _ in _CHECKS)} AS is_rejected,
    concat_ws('; ', {', '.join(f"CASE WHEN {_failed(c, nf)} THEN '{msg}' || coalesce({c}, '<null>') END" for c, nf, msg in _CHECKS)}) AS reason
  FROM p0
)"""


def _failed(c: str, null_fails: bool) -> str:
    if null_fails:
        return f"(p_{c} IS NULL)"
    return f"({c} IS NOT NULL AND p_{c} IS NULL)"


_STAGED_COLS = f"""raw_row_id, p_creation_date AS creation_date, p_purchase_date AS purchase_date,
    t_fiscal_year AS fiscal_year, t_lpa_number AS lpa_number, t_purchase_order_number AS purchase_order_number,
    t_requisition_number AS requisition_number, t_acquisition_type AS acquisition_type,
    t_sub_acquisition_type AS sub_acquisition_type, t_acquisition_method AS acquisition_method,
    t_sub_acquisition_method AS sub_acquisition_method, t_department_name AS department_name,
    t_supplier_code AS supplier_code, p_supplier_name AS supplier_name,
    t_supplier_qualifications AS supplier_qualifications, p_zip_raw AS supplier_zip_code_raw,
    p_zip5 AS supplier_zip5, p_foreign AS is_foreign_zip, p_calcard AS calcard,
    p_item_name AS item_name, p_item_description AS item_description, p_quantity AS quantity,
    p_unit_price AS unit_price, p_total_price AS total_price,
    t_classification_codes AS classification_codes_raw, t_normalized_unspsc AS normalized_unspsc,
    p_commodity_title AS commodity_title, t_class AS class, t_class_title AS class_title,
    t_family AS family, t_family_title AS family_title, t_segment AS segment,
    t_segment_title AS segment_title, p_location_zip AS location_zip, p_lat AS location_lat,
    p_lon AS location_lon, {', '.join(EXPORT_COLUMNS[i] + ' AS raw_' + EXPORT_COLUMNS[i] for i in range(32))}"""

_RAW_COLS = ", ".join("raw_" + c for c in EXPORT_COLUMNS)

_FISCAL = "printf('%04d-%04d', CASE WHEN month({d}) >= 7 THEN year({d}) ELSE year({d}) - 1 END, CASE WHEN month({d}) >= 7 THEN year({d}) + 1 ELSE year({d}) END)"


def _fiscal(d: str) -> str:
    return _FISCAL.format(d=d)


# Staging, flags and the star schema as CTEs shared by every statement below.
WAREHOUSE_CTES = f"""WITH
{_repair_ctes()},
{_parsed_cte()},
staged AS (SELECT {_STAGED_COLS} FROM p WHERE NOT is_rejected),
rejected AS (SELECT row_number() OVER (ORDER BY raw_row_id) AS id, raw_row_id, reason FROM p WHERE is_rejected),
threshold AS (SELECT count(total_price) AS n_values, quantile_cont(CAST(total_price AS DOUBLE), 0.999) AS threshold FROM staged),
flagged AS (
  SELECT s.*,
    coalesce(total_price < 0, false) AS is_credit,
    coalesce(total_price = 0, false) AS is_zero_price,
    coalesce(CAST(total_price AS DOUBLE) > (SELECT threshold FROM threshold), false) AS is_price_outlier,
    coalesce(abs(CAST(quantity AS DECIMAL(38,8)) * unit_price - total_price) > 0.01 + 0.005 * abs(total_price), false) AS price_consistency_flag,
    count(*) OVER (PARTITION BY {_RAW_COLS}) AS group_size,
    count(*) OVER (PARTITION BY {_RAW_COLS}) > 1 AS is_exact_duplicate,
    CAST(row_number() OVER (PARTITION BY {_RAW_COLS} ORDER BY raw_row_id) AS INTEGER) AS dup_occurrence,
    coalesce(fiscal_year <> {_fiscal('creation_date')}, false) AS fiscal_year_mismatch,
    coalesce(purchase_date < DATE '2000-01-01' OR purchase_date > CAST(creation_date + INTERVAL 12 MONTH AS DATE), false) AS purchase_date_out_of_range
  FROM staged s
),
canon AS (
  SELECT supplier_code, supplier_name FROM (
    SELECT supplier_code, supplier_name,
      row_number() OVER (PARTITION BY supplier_code ORDER BY count(*) DESC, supplier_name) AS rn
    FROM staged WHERE supplier_code IS NOT NULL AND supplier_name IS NOT NULL GROUP BY 1, 2)
  WHERE rn = 1
),
pairs AS (
  SELECT DISTINCT raw_row_id, trim(frag, ' ') AS unspsc_code
  FROM (SELECT raw_row_id, unnest(string_split(classification_codes_raw, chr(10))) AS frag FROM staged WHERE classification_codes_raw IS NOT NULL)
  WHERE trim(frag, ' ') <> ''
),
title_votes AS (
  SELECT normalized_unspsc, kind, value, n,
    row_number() OVER (PARTITION BY normalized_unspsc, kind ORDER BY n DESC, value) AS rn,
    count(*) OVER (PARTITION BY normalized_unspsc, kind) AS n_distinct
  FROM (
    SELECT normalized_unspsc, kind, value, count(*) AS n FROM (
      SELECT normalized_unspsc, 'commodity_title' AS kind, commodity_title AS value FROM staged
      UNION ALL SELECT normalized_unspsc, 'class_title', class_title FROM staged
      UNION ALL SELECT normalized_unspsc, 'family_title', family_title FROM staged
      UNION ALL SELECT normalized_unspsc, 'segment_title', segment_title FROM staged)
    WHERE normalized_unspsc IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2, 3)
),
main_codes AS (
  SELECT c.unspsc_code,
    max(CASE WHEN kind = 'commodity_title' AND rn = 1 THEN value END) AS commodity_title,
    max(CASE WHEN kind = 'class_title' AND rn = 1 THEN value END) AS class_title,
    max(CASE WHEN kind = 'family_title' AND rn = 1 THEN value END) AS family_title,
    max(CASE WHEN kind = 'segment_title' AND rn = 1 THEN value END) AS segment_title,
    coalesce(max(n_distinct), 0) <= 1 AS title_has_majority
  FROM (SELECT DISTINCT normalized_unspsc AS unspsc_code FROM staged WHERE normalized_unspsc IS NOT NULL) c
  LEFT JOIN title_votes v ON v.normalized_unspsc = c.unspsc_code
  GROUP BY c.unspsc_code
),
codes0 AS (
  SELECT unspsc_code, commodity_title, class_title, family_title, segment_title, 'from_normalized' AS title_source, title_has_majority FROM main_codes
  UNION ALL
  SELECT DISTINCT unspsc_code, NULL, NULL, NULL, NULL, 'code_only', CAST(NULL AS BOOLEAN) FROM pairs
  WHERE unspsc_code NOT IN (SELECT unspsc_code FROM main_codes)
),
codes AS (
  SELECT unspsc_code, CAST(length(unspsc_code) AS INTEGER) AS code_length,
    regexp_full_match(unspsc_code, '[0-9]{{8}}') AS is_full_code,
    CASE WHEN regexp_full_match(unspsc_code, '[0-9]{{8}}') THEN rpad(substr(unspsc_code, 1, 2), 8, '0') END AS segment_code,
    CASE WHEN regexp_full_match(unspsc_code, '[0-9]{{8}}') THEN rpad(substr(unspsc_code, 1, 4), 8, '0') END AS family_code,
    CASE WHEN regexp_full_match(unspsc_code, '[0-9]{{8}}') THEN rpad(substr(unspsc_code, 1, 6), 8, '0') END AS class_code,
    commodity_title, class_title, family_title, segment_title, title_source, title_has_majority
  FROM codes0
),
dim_date AS (
  SELECT CAST(d AS DATE) AS date_key, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
    printf('%d-Q%d', year(d), quarter(d)) AS quarter_label, CAST(month(d) AS INTEGER) AS month,
    strftime(d, '%B') AS month_name, CAST(day(d) AS INTEGER) AS day, CAST(dayofweek(d) AS INTEGER) AS day_of_week,
    strftime(d, '%A') AS day_name, dayofweek(d) IN (0, 6) AS is_weekend, {_fiscal('d')} AS fiscal_year,
    CAST(CASE WHEN month(d) >= 7 THEN (month(d) - 7) // 3 + 1 ELSE (month(d) + 5) // 3 + 1 END AS INTEGER) AS fiscal_quarter
  FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2016-06-30', INTERVAL 1 DAY) t(d)
),
dim_department AS (
  SELECT CAST(row_number() OVER (ORDER BY department_name) AS INTEGER) AS department_key, department_name
  FROM (SELECT DISTINCT department_name FROM staged WHERE department_name IS NOT NULL)
),
dim_supplier AS (
  SELECT c.supplier_code, c.supplier_name, a.supplier_zip5, a.is_foreign_zip, a.location_lat, a.location_lon
  FROM canon c JOIN (
    SELECT supplier_code, max(supplier_zip5) AS supplier_zip5, bool_or(is_foreign_zip) AS is_foreign_zip,
      max(location_lat) AS location_lat, max(location_lon) AS location_lon
    FROM staged WHERE supplier_code IS NOT NULL GROUP BY 1) a USING (supplier_code)
),
fam_votes AS (
  SELECT family, family_title FROM (
    SELECT family, family_title, row_number() OVER (PARTITION BY family ORDER BY count(*) DESC, family_title) AS rn
    FROM staged WHERE family IS NOT NULL AND family_title IS NOT NULL GROUP BY 1, 2) WHERE rn = 1
),
seg_votes AS (
  SELECT segment, segment_title FROM (
    SELECT segment, segment_title, row_number() OVER (PARTITION BY segment ORDER BY count(*) DESC, segment_title) AS rn
    FROM staged WHERE segment IS NOT NULL AND segment_title IS NOT NULL GROUP BY 1, 2) WHERE rn = 1
),
dim_unspsc AS (
  SELECT c.unspsc_code, c.code_length, c.is_full_code, c.segment_code, s.segment_title, c.family_code,
    f.family_title, c.class_code, c.class_title, c.commodity_title, c.title_source, c.title_has_majority
  FROM codes c LEFT JOIN fam_votes f ON f.family = c.family_code LEFT JOIN seg_votes s ON s.segment = c.segment_code
),
fact AS (
  SELECT f.raw_row_id, f.supplier_code, d.department_key, f.normalized_unspsc AS unspsc_code,
    f.creation_date AS creation_date_key,
    CASE WHEN f.purchase_date BETWEEN DATE '2000-01-01' AND DATE '2016-06-30' THEN f.purchase_date END AS purchase_date_key,
    f.purchase_order_number, f.requisition_number, f.lpa_number, f.acquisition_type, f.sub_acquisition_type,
    f.acquisition_method, f.sub_acquisition_method, f.calcard, f.item_name, f.item_description,
    f.supplier_qualifications, f.quantity, f.unit_price, f.total_price, f.is_credit, f.is_zero_price,
    f.is_price_outlier, f.price_consistency_flag, f.is_exact_duplicate, f.dup_occurrence,
    f.fiscal_year_mismatch, f.purchase_date_out_of_range
  FROM flagged f JOIN dim_department d USING (department_name)
)
"""

QUARANTINE_REJECTED_ROWS = WAREHOUSE_CTES + "SELECT id, raw_row_id, reason FROM rejected"

ENRICH_PURCHASE_ORDERS = (
    WAREHOUSE_CTES
    + """SELECT raw_row_id, is_credit, is_zero_price, is_price_outlier, price_consistency_flag,
  is_exact_duplicate, dup_occurrence, fiscal_year_mismatch, purchase_date_out_of_range FROM flagged"""
)

FLAG_EXACT_DUPLICATES = (
    WAREHOUSE_CTES + "SELECT raw_row_id, is_exact_duplicate, dup_occurrence, group_size FROM flagged"
)

PRICE_OUTLIER_THRESHOLD = (
    WAREHOUSE_CTES
    + """SELECT n_values, threshold,
  CASE WHEN threshold IS NOT NULL THEN (SELECT count(*) FROM staged WHERE CAST(total_price AS DOUBLE) > threshold) END AS outlier_rows
FROM threshold"""
)

SUPPLIER_CANONICAL = WAREHOUSE_CTES + "SELECT supplier_code, supplier_name FROM canon"

UNSPSC_CODES = WAREHOUSE_CTES + "SELECT * FROM codes"

PO_CLASSIFICATION = WAREHOUSE_CTES + "SELECT raw_row_id, unspsc_code FROM pairs"

DIM_DATE = WAREHOUSE_CTES + "SELECT * FROM dim_date"

DIM_DEPARTMENT = WAREHOUSE_CTES + "SELECT * FROM dim_department"

DIM_SUPPLIER = WAREHOUSE_CTES + "SELECT * FROM dim_supplier"

DIM_UNSPSC = WAREHOUSE_CTES + "SELECT * FROM dim_unspsc"

FACT_PURCHASE_ORDERS = WAREHOUSE_CTES + "SELECT * FROM fact"

BRIDGE_PO_CLASSIFICATION = (
    WAREHOUSE_CTES + "SELECT raw_row_id, unspsc_code FROM pairs WHERE raw_row_id IN (SELECT raw_row_id FROM fact)"
)

SPEND_BY_DEPARTMENT_QUARTER = (
    WAREHOUSE_CTES
    + """SELECT d.department_name, c.year, c.quarter, c.quarter_label,
  CAST(sum(f.total_price) AS DECIMAL(28,4)) AS total_spend, count(*) AS line_count
FROM fact f JOIN dim_department d USING (department_key) JOIN dim_date c ON c.date_key = f.creation_date_key
GROUP BY 1, 2, 3, 4"""
)

SPEND_BY_FISCAL_YEAR = (
    WAREHOUSE_CTES
    + """SELECT c.fiscal_year, CAST(sum(f.total_price) AS DECIMAL(28,4)) AS total_spend, count(*) AS line_count
FROM fact f JOIN dim_date c ON c.date_key = f.creation_date_key GROUP BY 1"""
)

TOP_SUPPLIERS = (
    WAREHOUSE_CTES
    + """SELECT f.supplier_code, s.supplier_name, CAST(sum(f.total_price) AS DECIMAL(28,4)) AS total_spend,
  count(*) AS line_count, count(DISTINCT f.purchase_order_number) AS po_count
FROM fact f JOIN dim_supplier s USING (supplier_code) GROUP BY 1, 2"""
)

SPEND_BY_ACQUISITION_METHOD = (
    WAREHOUSE_CTES
    + """SELECT acquisition_method, total_spend, line_count,
  CASE WHEN sum(total_spend) OVER () <> 0 THEN CAST(total_spend AS DOUBLE) / CAST(sum(total_spend) OVER () AS DOUBLE) END AS spend_share
FROM (SELECT acquisition_method, CAST(sum(total_price) AS DECIMAL(28,4)) AS total_spend, count(*) AS line_count FROM fact GROUP BY 1)"""
)

SPEND_BY_UNSPSC_SEGMENT = (
    WAREHOUSE_CTES
    + """SELECT coalesce(u.segment_title, '(unclassified)') AS segment_title,
  CAST(sum(f.total_price) AS DECIMAL(28,4)) AS total_spend, count(*) AS line_count
FROM fact f LEFT JOIN dim_unspsc u USING (unspsc_code) GROUP BY 1"""
)

SUPPLIER_SPEND_BY_FISCAL_YEAR = (
    WAREHOUSE_CTES
    + """SELECT f.supplier_code, c.fiscal_year, s.supplier_name, CAST(sum(f.total_price) AS DECIMAL(28,4)) AS total_spend,
  count(*) AS line_count, count(DISTINCT f.purchase_order_number) AS po_count
FROM fact f JOIN dim_supplier s USING (supplier_code) JOIN dim_date c ON c.date_key = f.creation_date_key
GROUP BY 1, 2, 3"""
)

DEPARTMENT_QUALITY_SUMMARY = (
    WAREHOUSE_CTES
    + """SELECT d.department_name, CAST(sum(f.total_price) AS DECIMAL(28,4)) AS total_spend,
  count(f.raw_row_id) AS line_count,
  count(*) FILTER (WHERE f.is_credit) AS credit_lines,
  count(*) FILTER (WHERE f.is_zero_price) AS zero_price_lines,
  count(*) FILTER (WHERE f.is_price_outlier) AS outlier_lines,
  count(*) FILTER (WHERE f.price_consistency_flag) AS inconsistent_lines,
  count(*) FILTER (WHERE f.is_exact_duplicate) AS duplicate_lines,
  count(*) FILTER (WHERE f.fiscal_year_mismatch) AS fiscal_mismatch_lines,
  count(*) FILTER (WHERE f.purchase_date_out_of_range) AS date_out_of_range_lines,
  CAST(sum(CASE WHEN f.dup_occurrence > 1 THEN f.total_price END) AS DECIMAL(28,4)) AS duplicate_spend
FROM dim_department d LEFT JOIN fact f USING (department_key) GROUP BY 1"""
)

# -- per-column cleaning -----------------------------------------------------------

TRIM_TEXT_COLUMNS = "SELECT raw_row_id, " + ", ".join(f"{_trim(c)} AS {c}" for c in TRIMMED_TEXT_COLUMNS) + " FROM po_raw"

PARSE_ORDER_DATES = (
    f"SELECT raw_row_id, {_date('creation_date')} AS creation_date, {_date('purchase_date')} AS purchase_date FROM po_raw"
)

PARSE_CALCARD = """SELECT raw_row_id, CASE WHEN calcard = 'YES' THEN true WHEN calcard = 'NO' THEN false END AS calcard,
  coalesce(calcard IN ('YES', 'NO'), false) AS valid FROM po_raw"""

PARSE_QUANTITY = f"SELECT raw_row_id, {_number('quantity')} AS quantity FROM po_raw"

PARSE_MONEY_COLUMNS = (
    f"SELECT raw_row_id, {_money('unit_price')} AS unit_price, {_money('total_price')} AS total_price FROM po_raw"
)

REPAIR_MOJIBAKE_TEXT = (
    "WITH " + _repair_ctes() + " SELECT raw_row_id, supplier_name, item_name, item_description, commodity_title FROM m5"
)

COLLAPSE_ITEM_WHITESPACE = (
    "WITH "
    + _repair_ctes()
    + f" SELECT raw_row_id, {_collapse('item_name')} AS item_name, {_collapse('item_description')} AS item_description FROM m5"
)

NORMALIZE_SUPPLIER_ZIP = WAREHOUSE_CTES + (
    "SELECT raw_row_id, p_zip_raw AS supplier_zip_code_raw, p_zip5 AS supplier_zip5, p_foreign AS is_foreign_zip FROM p"
)

SPLIT_LOCATION = WAREHOUSE_CTES + (
    "SELECT raw_row_id, p_location_zip AS location_zip, p_lat AS location_lat, p_lon AS location_lon FROM p"
)
