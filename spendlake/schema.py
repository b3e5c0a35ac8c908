"""Column layout of the purchase-order export and the tables built from it.

The export has 32 text columns in a fixed order.  Every later layer is
defined here once so that operators can take column lists as arguments
and the purchase-order plans stay in step with each other.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Export header text and the column name it maps to, in file order.
EXPORT_HEADERS: list[tuple[str, str]] = [
    ("Creation Date", "creation_date"),
    ("Purchase Date", "purchase_date"),
    ("Fiscal Year", "fiscal_year"),
    ("LPA Number", "lpa_number"),
    ("Purchase Order Number", "purchase_order_number"),
    ("Requisition Number", "requisition_number"),
    ("Acquisition Type", "acquisition_type"),
    ("Sub-Acquisition Type", "sub_acquisition_type"),
    ("Acquisition Method", "acquisition_method"),
    ("Sub-Acquisition Method", "sub_acquisition_method"),
    ("Department Name", "department_name"),
    ("Supplier Code", "supplier_code"),
    ("Supplier Name", "supplier_name"),
    ("Supplier Qualifications", "supplier_qualifications"),
    ("Supplier Zip Code", "supplier_zip_code"),
    ("CalCard", "calcard"),
    ("Item Name", "item_name"),
    ("Item Description", "item_description"),
    ("Quantity", "quantity"),
    ("Unit Price", "unit_price"),
    ("Total Price", "total_price"),
    ("Classification Codes", "classification_codes"),
    ("Normalized UNSPSC", "normalized_unspsc"),
    ("Commodity Title", "commodity_title"),
    ("Class", "class"),
    ("Class Title", "class_title"),
    ("Family", "family"),
    ("Family Title", "family_title"),
    ("Segment", "segment"),
    ("Segment Title", "segment_title"),
    ("Location", "location"),
    ("REMOVE AMERISOURCE", "remove_amerisource"),
]

EXPORT_COLUMNS: list[str] = [name for _, name in EXPORT_HEADERS]

# Text columns that staging keeps after stripping outer spaces only.
TRIMMED_TEXT_COLUMNS: list[str] = [
    "fiscal_year",
    "lpa_number",
    "purchase_order_number",
    "requisition_number",
    "acquisition_type",
    "sub_acquisition_type",
    "acquisition_method",
    "sub_acquisition_method",
    "department_name",
    "supplier_code",
    "supplier_qualifications",
    "classification_codes",
    "normalized_unspsc",
    "class",
    "class_title",
    "family",
    "family_title",
    "segment",
    "segment_title",
]

# Decimal types of measures and coordinates.
MONEY_TYPE = "decimal(18,4)"
COORD_TYPE = "decimal(9,6)"
SPEND_TYPE = "decimal(28,4)"

EXPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS])

# The eight quality flags carried by the enriched table and the fact.
FLAG_COLUMNS: list[str] = [
    "is_credit",
    "is_zero_price",
    "is_price_outlier",
    "price_consistency_flag",
    "is_exact_duplicate",
    "dup_occurrence",
    "fiscal_year_mismatch",
    "purchase_date_out_of_range",
]

STAGING_COLUMNS: list[str] = [
    "raw_row_id",
    "creation_date",
    "purchase_date",
    "fiscal_year",
    "lpa_number",
    "purchase_order_number",
    "requisition_number",
    "acquisition_type",
    "sub_acquisition_type",
    "acquisition_method",
    "sub_acquisition_method",
    "department_name",
    "supplier_code",
    "supplier_name",
    "supplier_qualifications",
    "supplier_zip_code_raw",
    "supplier_zip5",
    "is_foreign_zip",
    "calcard",
    "item_name",
    "item_description",
    "quantity",
    "unit_price",
    "total_price",
    "classification_codes_raw",
    "normalized_unspsc",
    "commodity_title",
    "class",
    "class_title",
    "family",
    "family_title",
    "segment",
    "segment_title",
    "location_zip",
    "location_lat",
    "location_lon",
]

FACT_COLUMNS: list[str] = [
    "raw_row_id",
    "supplier_code",
    "department_key",
    "unspsc_code",
    "creation_date_key",
    "purchase_date_key",
    "purchase_order_number",
    "requisition_number",
    "lpa_number",
    "acquisition_type",
    "sub_acquisition_type",
    "acquisition_method",
    "sub_acquisition_method",
    "calcard",
    "item_name",
    "item_description",
    "supplier_qualifications",
    "quantity",
    "unit_price",
    "total_price",
    *FLAG_COLUMNS,
]

# Calendar covered by the date dimension, and the fiscal-year start month.
CALENDAR_START = "2000-01-01"
CALENDAR_END = "2016-06-30"
FISCAL_START_MONTH = 7

# Fiscal years the extract claims to cover (2012-2013 to 2014-2015).
COVERAGE_START = "2012-07-01"
COVERAGE_END = "2015-06-30"
