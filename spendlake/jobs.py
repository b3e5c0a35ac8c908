"""Runnable jobs: each takes a ``SparkSession`` and the folder holding the
source tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls; each one reads
the raw purchase-line table (or the export files), builds the plan with
the operators of this package and leaves execution to the caller.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions import cleaning as C
from spendlake.functions.sql_functions import register_cleaning_functions as register_sql_cleaning_functions
from spendlake.operators import checks as K
from spendlake.operators import components as G
from spendlake.operators import dependencies as D
from spendlake.operators import flags as FL
from spendlake.operators import profile as P
from spendlake.operators import sketches as S
from spendlake.operators.inclusions import column_inclusions
from spendlake.operators.quantiles import approx_percentile
from spendlake.plans import classify as CL
from spendlake.plans import cube as CU
from spendlake.plans import marts
from spendlake.plans import purchasing as B
from spendlake.plans import quality as Qy
from spendlake.plans import reports as R
from spendlake.plans import small_orders as SO
from spendlake.plans import staging
from spendlake.plans import views as V
from spendlake.plans import votes as VO
from spendlake.plans import warehouse as W
from spendlake.plans.clustering import file_ranges, write_clustered
from spendlake.plans.model import SpendModel
from spendlake.plans.split_orders import split_order_candidates as find_split_orders
from spendlake.plans.staging import REPAIRED, ROW_DIGEST, repair_inputs, with_repaired_text
from spendlake.plans.versions import compare_versions
from spendlake.schema import EXPORT_COLUMNS, TRIMMED_TEXT_COLUMNS
from spendlake.sources import exports as X
from spendlake.sources.scratch import replace_table, spill
from spendlake.sources.tables import (
    COLUMN_MAP_TABLE,
    EXPORT_FILES_TABLE,
    RAW_TABLE,
    SMALL_ORDERS_TABLE,
    read_raw,
    read_table,
    spread,
)

_LOG = logging.getLogger(__name__)


def _model(spark: SparkSession, root: str, materialize: bool = True) -> SpendModel:
    """The warehouse model over the raw table.

    Jobs that read the parsed rows more than once (a percentile, then the
    flags; a fact and its dimensions) write them once first; jobs with a
    single pass over them keep one lazy plan.
    """
    return SpendModel(read_raw(spark, root), materialize=materialize)


def _store(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write a table of its own under the shared folder, in place of an earlier run's, and return it."""
    return replace_table(df, os.path.join(W.shared_folder(spark, "spendlake-tables"), name))


# -- per-column cleaning over every raw row ----------------------------------


def trim_text_columns(spark: SparkSession, root: str) -> DataFrame:
    """Outer U+0020 spaces removed from the plain text columns."""
    raw = read_raw(spark, root)
    return raw.select("raw_row_id", *[C.strip_spaces(c).alias(c) for c in TRIMMED_TEXT_COLUMNS])


def parse_order_dates(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw(spark, root)
    return raw.select(
        "raw_row_id",
        C.parse_us_date("creation_date").alias("creation_date"),
        C.parse_us_date("purchase_date").alias("purchase_date"),
    )


def parse_calcard(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw(spark, root)
    flag = C.parse_yes_no("calcard")
    return raw.select("raw_row_id", flag.alias("calcard"), flag.isNotNull().alias("valid"))


def parse_quantity(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw(spark, root)
    return raw.select("raw_row_id", C.parse_decimal_text("quantity").alias("quantity"))


def parse_money_columns(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw(spark, root)
    return raw.select(
        "raw_row_id", C.parse_money("unit_price").alias("unit_price"), C.parse_money("total_price").alias("total_price")
    )


def repair_mojibake_text(spark: SparkSession, root: str) -> DataFrame:
    repaired = with_repaired_text(read_raw(spark, root))
    return repaired.select("raw_row_id", *[F.col(REPAIRED + c).alias(c) for c in repair_inputs()])


def collapse_item_whitespace(spark: SparkSession, root: str) -> DataFrame:
    repaired = with_repaired_text(read_raw(spark, root))
    return repaired.select(
        "raw_row_id",
        C.collapse_whitespace(F.col(REPAIRED + "item_name")).alias("item_name"),
        C.collapse_whitespace(F.col(REPAIRED + "item_description")).alias("item_description"),
    )


def normalize_supplier_zip(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw(spark, root)
    return raw.select(
        "raw_row_id",
        C.strip_spaces("supplier_zip_code").alias("supplier_zip_code_raw"),
        C.zip5("supplier_zip_code").alias("supplier_zip5"),
        C.is_foreign_zip("supplier_zip_code").alias("is_foreign_zip"),
    )


def split_location(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw(spark, root)
    parts = C.location_parts("location")
    return raw.select("raw_row_id", *[v.alias(k) for k, v in parts.items()])


# -- staging and quarantine ----------------------------------------------------


def stage_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """The typed staging table of accepted rows."""
    return _model(spark, root, materialize=False).staged


def quarantine_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows with every failure message, numbered by raw row id; written as a table."""
    return _store(spark, "rejected_rows", _model(spark, root, materialize=False).rejected)


# -- flags ---------------------------------------------------------------------


def enrich_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """The eight quality flags of every accepted line; written as a table."""
    return _store(spark, "purchase_orders_enriched", _model(spark, root).enriched)


def flag_credits_and_zero_totals(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root, materialize=False)
    return m.row_flagged.select("raw_row_id", "total_price", "is_credit", "is_zero_price")


def flag_price_inconsistency(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root, materialize=False)
    return m.row_flagged.select("raw_row_id", "quantity", "unit_price", "total_price", "price_consistency_flag")


def flag_fiscal_year_mismatch(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root, materialize=False)
    return m.row_flagged.select(
        "raw_row_id",
        F.col("fiscal_year").alias("stated_fiscal_year"),
        C.fiscal_year_label("creation_date").alias("derived_fiscal_year"),
        "fiscal_year_mismatch",
    )


def flag_purchase_date_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root, materialize=False)
    return m.row_flagged.select("raw_row_id", "creation_date", "purchase_date", "purchase_date_out_of_range")


def flag_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    rows = _model(spark, root, materialize=False).staged_with_digest.select("raw_row_id", ROW_DIGEST)
    marked = FL.flag_exact_duplicates(rows, ROW_DIGEST)
    return marked.select("raw_row_id", "is_exact_duplicate", "dup_occurrence", "group_size")


def flag_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    flag = FL.outlier_flag("total_price", m.outlier_threshold)
    return m.staged.select("raw_row_id", "total_price", flag.alias("is_price_outlier"))


def price_outlier_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Exact 99.9th percentile of accepted totals and the rows above it."""
    m = _model(spark, root)
    n, threshold = m.outlier_stats
    above = F.count_if(F.col("total_price").cast("double") > F.lit(threshold)) if threshold is not None else F.lit(0)
    return m.staged.agg(
        F.lit(n).cast("bigint").alias("n_values"),
        F.lit(threshold).cast("double").alias("threshold"),
        F.when(F.lit(threshold).isNotNull(), above).cast("bigint").alias("outlier_rows"),
    )


# -- transform and marts ---------------------------------------------------------


def supplier_canonical(spark: SparkSession, root: str) -> DataFrame:
    """One name per supplier code, chosen by majority; written as a table."""
    return _store(spark, "supplier_canonical", _model(spark, root, materialize=False).supplier_canonical)


def unspsc_codes(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root, materialize=False).unspsc_codes


def po_classification(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root, materialize=False).po_classification


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root, materialize=False).dim_date


def dim_department(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root, materialize=False).dim_department


def dim_supplier(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).dim_supplier


def dim_unspsc(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).dim_unspsc


def fact_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """The purchase-line fact; written as a table, with its orphan counts as fact_orphans beside it."""
    m = _model(spark, root)
    fact = _store(spark, "fact_purchase_orders", m.fact)
    for r in _store(spark, "fact_orphans", Qy.fact_orphan_report(fact, m)).filter("orphan_rows > 0").collect():
        _LOG.warning("%s has %d rows without a dimension row", r["relation"], r["orphan_rows"])
    return fact


def bridge_po_classification(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root, materialize=False).bridge


# -- spend views -------------------------------------------------------------------
# Views that read a few short parsed columns stay lazy: column pruning keeps
# their parse narrow, which is cheaper than writing every parsed column.
# Views that vote supplier names read the repaired text in several branches
# and share one written parse instead.


def spend_by_department_quarter(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root, materialize=False).spend_by_department_quarter()


def spend_by_fiscal_year(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root, materialize=False).spend_by_fiscal_year()


def top_suppliers(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).top_suppliers()


def spend_by_acquisition_method(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root, materialize=False).spend_by_acquisition_method()


def spend_by_unspsc_segment(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root, materialize=False).spend_by_unspsc_segment()


def supplier_spend_by_fiscal_year(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).supplier_spend_by_fiscal_year()


def supplier_concentration_by_fiscal_year(spark: SparkSession, root: str) -> DataFrame:
    """Share of each fiscal year's spend held by its ten largest suppliers, with the Herfindahl index."""
    return _model(spark, root).supplier_concentration_by_fiscal_year()


def unit_price_spread_by_commodity(spark: SparkSession, root: str) -> DataFrame:
    """Spread of unit prices per commodity code; also writes the list of far dearer lines."""
    report, high = V.unit_price_spread(_model(spark, root).unit_price_lines())
    spill(high, "high-unit-prices")
    return report


def spend_by_supplier_certification(spark: SparkSession, root: str) -> DataFrame:
    """Spend and its share per fiscal year and supplier certification, to follow participation goals."""
    return _model(spark, root, materialize=False).spend_by_supplier_certification()


def split_order_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Runs of orders just under the purchasing limit, placed within days by one department with one supplier."""
    return find_split_orders(read_table(spark, root, SMALL_ORDERS_TABLE))


def department_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).department_quality_summary()


def _with_arrival_month(spark: SparkSession, root: str) -> DataFrame:
    """Accepted lines with the first day of the month in which they arrived."""
    month = F.trunc(F.col("extracted_at").cast("date"), "month")
    parsed = staging.parse_export(read_raw(spark, root), keep_digest=False, extra={VO.MONTH: month})
    return parsed.filter(~F.col(staging.REJECTED_FLAG))


def spend_completeness_by_month(spark: SparkSession, root: str) -> DataFrame:
    """How much of each fiscal year's spend was known at the end of every month, to judge recent figures."""
    arrivals = read_table(spark, root, RAW_TABLE).select(F.trunc(F.col("extracted_at").cast("date"), "month").alias("month"))
    months = sorted(r.month for r in arrivals.distinct().collect())
    lines = marts.spend_lines(_with_arrival_month(spark, root), VO.MONTH)
    return B.spend_completeness(lines, months, marts.dim_date(spark))


def off_agreement_spend(spark: SparkSession, root: str) -> DataFrame:
    """What departments buy outside agreements although one for the same commodity was in use."""
    m = _model(spark, root, materialize=False)
    return B.off_agreement_spend(m.spend_lines, m.dim_date)


def peak_open_orders(spark: SparkSession, root: str) -> DataFrame:
    """The most orders each department had open at once, to plan who records and settles them."""
    m = _model(spark, root, materialize=False)
    return B.peak_open_orders(marts.spend_lines(m.row_flagged.filter("purchase_date_out_of_range = false")))


def split_spend_over_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every line's spend divided over its commodity codes, so that codes can be summed."""
    return B.split_spend_over_codes(_model(spark, root, materialize=False).staged)


def spend_cube(spark: SparkSession, root: str) -> DataFrame:
    """Spend, lines and orders for every roll-up of department, fiscal year and segment, from stored cells."""
    m = _model(spark, root)
    cells = spill(CU.spend_cells(m.spend_lines, m.dim_date), "spend-cells")
    return CU.spend_cube(cells, CU.segment_titles(m.staged))


def track_voted_names_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a supplier name or commodity title chosen by majority, month by month."""
    folder = os.path.join(W.shared_folder(spark, "spendlake-votes"), W.new_run_id())
    VO.add_arrivals(spark, _with_arrival_month(spark, root), folder, None)
    return VO.vote_changes(VO.stored_votes(spark, os.path.join(folder, "votes")))


def stage_small_orders(spark: SparkSession, root: str) -> DataFrame:
    """Smaller orders' lines, typed, with the supplier name and ZIP code of their date; both tables are written."""
    parsed = spill(SO.parse_small_orders(spread(read_table(spark, root, SMALL_ORDERS_TABLE))), "small-orders-parsed")
    folder = W.shared_folder(spark, "spendlake-small-orders")
    W.write_table(SO.quarantined_lines(parsed), os.path.join(folder, "rejected_lines"))
    return W.write_table(SO.stage_small_orders(parsed, _model(spark, root, materialize=False).staged), os.path.join(folder, "small_orders"))


# -- profiling of the raw export columns ----------------------------------------------


def _raw_export(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root).select(*EXPORT_COLUMNS)


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    return P.profile_columns(_raw_export(spark, root), EXPORT_COLUMNS)


def top_values(spark: SparkSession, root: str) -> DataFrame:
    return P.top_values(_raw_export(spark, root), EXPORT_COLUMNS, k=10)


def column_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return P.column_anomalies(_raw_export(spark, root), EXPORT_COLUMNS)


def date_format_census(spark: SparkSession, root: str) -> DataFrame:
    return P.date_format_census(_raw_export(spark, root), EXPORT_COLUMNS)


def price_sanity(spark: SparkSession, root: str) -> DataFrame:
    return P.price_sanity(_raw_export(spark, root), ["unit_price", "total_price"])


def supplier_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return P.name_variants(_raw_export(spark, root), "supplier_code", "supplier_name", top_n=5)


def discover_column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Every minimal rule that some columns of the export determine another one."""
    return D.column_dependencies(_raw_export(spark, root), EXPORT_COLUMNS)


def discover_column_inclusions(spark: SparkSession, root: str) -> DataFrame:
    """Columns that take their values from another one, to find undeclared foreign keys."""
    return column_inclusions({t: read_table(spark, root, t) for t in (RAW_TABLE, SMALL_ORDERS_TABLE)})


def duplicate_summary(spark: SparkSession, root: str) -> DataFrame:
    return P.duplicate_summary(_raw_export(spark, root), EXPORT_COLUMNS)


def approx_profile_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct counts per column from fixed-size sketches (exact for small columns)."""
    return P.approx_distinct(_raw_export(spark, root), EXPORT_COLUMNS)


def approx_top_values(spark: SparkSession, root: str) -> DataFrame:
    """Ten most frequent values per column from bounded per-task summaries."""
    return S.frequent_values(_raw_export(spark, root), EXPORT_COLUMNS, k=10)


def approx_price_outlier_threshold(spark: SparkSession, root: str) -> DataFrame:
    """99.9th percentile of accepted totals from a bounded-memory quantile sketch."""
    staged = _model(spark, root).staged
    est = approx_percentile(staged, "total_price", 0.999).first()
    threshold = est["threshold"]
    above = F.count_if(F.col("total_price").cast("double") > F.lit(threshold))
    return staged.agg(
        F.lit(est["n_values"]).cast("bigint").alias("n_values"),
        F.lit(threshold).cast("double").alias("threshold"),
        F.when(F.lit(threshold).isNotNull(), above).cast("bigint").alias("outlier_rows"),
    )


# -- checks and reports -------------------------------------------------------------------


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return Qy.foreign_key_report(m.written_tables(), m.raw)


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return Qy.unique_key_report(m.written_tables(), m.raw)


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    return Qy.required_column_report(_model(spark, root).written_tables())


def check_functional_dependency(spark: SparkSession, root: str) -> DataFrame:
    return Qy.functional_dependency_report(_model(spark, root).tables())


def reconcile_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Layer counts; raises when raw rows differ from accepted plus rejected."""
    counts = Qy.reconcile_counts(_model(spark, root))
    Qy.assert_balanced(counts)
    return counts


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    return Qy.quality_report(SpendModel(read_raw(spark, root), materialize=True, extra=Qy.audit_columns()))


def check_creation_date_coverage(spark: SparkSession, root: str) -> DataFrame:
    return Qy.creation_date_coverage(_model(spark, root).staged)


def check_column_agreement(spark: SparkSession, root: str) -> DataFrame:
    return Qy.column_agreement(_model(spark, root).staged)


def dependency_audit(spark: SparkSession, root: str) -> DataFrame:
    return Qy.dependency_audit(_model(spark, root).staged)


# -- export files ----------------------------------------------------------------------


def _export_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, EXPORT_FILES_TABLE), read_table(spark, root, COLUMN_MAP_TABLE)


def check_export_headers(spark: SparkSession, root: str) -> DataFrame:
    files, column_map = _export_tables(spark, root)
    return X.header_report(files, column_map)


def count_physical_lines(spark: SparkSession, root: str) -> DataFrame:
    files, _ = _export_tables(spark, root)
    return X.line_report(files)


def load_export_files(
    spark: SparkSession, files: DataFrame, column_map: DataFrame, raw_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Parse export files, write the raw table (replacing an earlier load), list refusals.

    Returns (raw rows as written, refused files with reasons).
    """
    loaded, refused = X.parse_exports(files, column_map)
    written = W.write_table(loaded, raw_folder)
    return written, refused


def rebuild_from_exports(spark: SparkSession, files: DataFrame, column_map: DataFrame, warehouse: str) -> DataFrame:
    """Load export files and publish every layer built from them; row counts per written table.

    The new load gets a folder of its own, and the tables of the earlier
    load are withdrawn before new ones are built.  Refused files are listed
    with their reasons in the table refused_files beside the load.  If no
    file is accepted, the earlier tables stay and the result is empty.
    """
    folder = os.path.join(warehouse, "loads", W.new_run_id())
    counts = "layer string, table_name string, row_count bigint"
    loaded, refused = X.parse_exports(files, column_map)
    refused = W.write_table(refused, os.path.join(folder, "refused_files"))
    if files.join(refused, "file_name", "left_anti").isEmpty():
        return spark.createDataFrame([], counts)
    raw = W.write_table(loaded, os.path.join(folder, "purchase_orders"))
    row = spark.createDataFrame([("raw", "purchase_orders", raw.count())], counts)
    W.withdraw(spark, warehouse)
    return row.unionByName(W.refresh_warehouse(spark, raw, warehouse))


def load_raw_exports(spark: SparkSession, root: str) -> DataFrame:
    """Load every well-formed export file verbatim into the raw table."""
    files, column_map = _export_tables(spark, root)
    target = W.shared_folder(spark, "spendlake-raw-load")
    loaded, refused = load_export_files(spark, files, column_map, target)
    for r in refused.collect():
        _LOG.warning("refused export file %s: %s", r["file_name"], r["reason"])
    return loaded


def read_export_for_profile(spark: SparkSession, root: str) -> DataFrame:
    files, column_map = _export_tables(spark, root)
    return X.parse_exports_leniently(files, column_map)


def profile_raw_export(spark: SparkSession, root: str) -> DataFrame:
    """One dataset report over the leniently read export files, also written as Parquet."""
    files, column_map = _export_tables(spark, root)
    folder = os.path.join(W.shared_folder(spark, "spendlake-reports"), W.new_run_id())
    # The parsed records are written once, so the sections do not re-parse the files.
    records = W.write_table(X.parse_exports_leniently(files, column_map).select(*EXPORT_COLUMNS), os.path.join(folder, "records"))
    report = R.dataset_report(records, X.line_report(files))
    return W.write_table(report, os.path.join(folder, "report"))


# -- warehouse ---------------------------------------------------------------------------


def _warehouse(spark: SparkSession) -> str:
    return W.shared_folder(spark, "spendlake-warehouse")


def refresh_warehouse(spark: SparkSession, root: str, stage: str = "all") -> DataFrame:
    """Refresh every layer up to ``stage`` from the raw table; row counts per written table."""
    return W.refresh_warehouse(spark, read_raw(spark, root), _warehouse(spark), stage=stage)


def rebuild_warehouse_from_exports(spark: SparkSession, root: str) -> DataFrame:
    """From the CSV export files to a published star schema in one run."""
    folder = W.shared_folder(spark, "spendlake-export-warehouse")
    return rebuild_from_exports(spark, *_export_tables(spark, root), folder)


def update_warehouse_with_new_extracts(
    spark: SparkSession, root: str, cutoff: str = "2015-07-01 00:00:00"
) -> DataFrame:
    """Publish the rows that arrived before ``cutoff``, then update with all others; changes per table."""
    folder = os.path.join(W.shared_folder(spark, "spendlake-updates"), W.new_run_id())
    raw = read_raw(spark, root)
    W.refresh_warehouse(spark, raw.filter(F.col("extracted_at") < F.lit(cutoff).cast("timestamp_ntz")), folder)
    return W.update_warehouse(spark, raw, folder)


def compare_warehouse_versions(spark: SparkSession, root: str, cutoff: str = "2015-07-01 00:00:00") -> DataFrame:
    """Every row that changed between the version of ``cutoff`` and that of all rows, to see why a figure moved."""
    folder = os.path.join(W.shared_folder(spark, "spendlake-versions"), W.new_run_id())
    raw = read_raw(spark, root)
    W.refresh_warehouse(spark, raw.filter(F.col("extracted_at") < F.lit(cutoff).cast("timestamp_ntz")), folder)
    before = W.published_tables(spark, folder)
    W.refresh_warehouse(spark, raw, folder, parsed_before=W.parsed_rows(spark, folder))
    return compare_versions(before, W.published_tables(spark, folder), W.CHANGING_TABLES)


def publish_clustered_fact(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact clustered by supplier and date; what each of its files covers."""
    folder = os.path.join(W.shared_folder(spark, "spendlake-clustered-fact"), W.new_run_id())
    return file_ranges(write_clustered(_model(spark, root).fact, folder))


def reconcile_published_views(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the warehouse, then compare its five spend views with its fact table through SQL."""
    refresh_warehouse(spark, root)
    return W.reconcile_published_views(spark, _warehouse(spark))


def build_marts(spark: SparkSession, root: str) -> DataFrame:
    """Refresh through the marts and return the row counts of the star-schema tables."""
    report = W.refresh_warehouse(spark, read_raw(spark, root), _warehouse(spark), stage="all")
    return report.filter(F.col("layer") == "marts")


def register_sql_views(spark: SparkSession, root: str) -> DataFrame:
    """Register every table and spend view for SQL; row count of each through SQL."""
    names = W.register_views(spark, _model(spark, root).tables())
    return K.union_all([spark.sql(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}") for n in names])


def export_marts(spark: SparkSession, root: str) -> DataFrame:
    """Write the star schema as Parquet and CSV files; paths and row counts."""
    tables = _model(spark, root).written_tables(W.MART_TABLES)
    folder = os.path.join(W.shared_folder(spark, "spendlake-export"), W.new_run_id())
    parquet = W.export_tables(tables, os.path.join(folder, "parquet"), "parquet").withColumn("format", F.lit("parquet"))
    csv = W.export_tables(tables, os.path.join(folder, "csv"), "csv").withColumn("format", F.lit("csv"))
    return parquet.unionByName(csv)


def register_cleaning_functions(spark: SparkSession, root: str) -> DataFrame:
    """Register the cleaning SQL functions and apply them to every raw row through SQL."""
    register_sql_cleaning_functions(spark)
    read_raw(spark, root).createOrReplaceTempView("po_raw")
    return spark.sql(
        """SELECT raw_row_id, safe_numeric(quantity) AS quantity, parse_money(unit_price) AS unit_price,
                  parse_money(total_price) AS total_price, repair_mojibake(trim(supplier_name)) AS supplier_name,
                  collapse_whitespace(repair_mojibake(item_name)) AS item_name
           FROM po_raw"""
    )


# -- supplier groups and segment suggestions ------------------------------------------------


def supplier_code_name_groups(spark: SparkSession, root: str) -> DataFrame:
    """Supplier codes linked through identical names, grouped transitively."""
    W.ensure_checkpoint_dir(spark)
    staged = _model(spark, root).staged
    return G.connected_groups(staged.select("supplier_code", "supplier_name"), "supplier_code", "supplier_name")


def predict_unclassified_segment(spark: SparkSession, root: str) -> DataFrame:
    """Likely commodity segment of lines without any code, learned from classified lines."""
    return CL.predict_segments(_model(spark, root).staged)
