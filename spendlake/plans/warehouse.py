"""Refreshing, publishing and exposing the warehouse.

A refresh writes every table of the chosen stages under a new run folder,
re-reads what it wrote (so each layer starts from short plans and no
upstream work is repeated), checks the result and only then publishes the
run by overwriting a one-row pointer.  Readers always resolve the pointer,
so a failed or partial run never replaces the tables they see.
"""

from __future__ import annotations

import logging
import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators.checks import CheckFailed
from spendlake.operators.quantiles import exact_percentile
from spendlake.plans import marts, quality, staging, transform, views
from spendlake.plans.model import OUTLIER_PERCENTILE
from spendlake.plans.transform import ENRICHED_COLUMNS
from spendlake.schema import STAGING_COLUMNS
from spendlake.sources.scratch import ensure_checkpoint_dir, new_run_id, shared_folder, write_table

_LOG = logging.getLogger(__name__)

STAGES = ["staging", "transform", "all"]

# Orphan counts of each run, beside its tables.
ORPHANS = "orphan_report"

LAYERS: list[tuple[str, str]] = [
    ("staging", "purchase_orders"),
    ("staging", "rejected_rows"),
    ("transform", "supplier_canonical"),
    ("transform", "unspsc_codes"),
    ("transform", "purchase_orders_enriched"),
    ("transform", "po_classification"),
    ("marts", "dim_date"),
    ("marts", "dim_department"),
    ("marts", "dim_supplier"),
    ("marts", "dim_unspsc"),
    ("marts", "fact_purchase_orders"),
    ("marts", "bridge_po_classification"),
]

VIEW_NAMES = [
    "v_spend_by_department_quarter",
    "v_spend_by_fiscal_year",
    "v_top_suppliers",
    "v_spend_by_acquisition_method",
    "v_spend_by_unspsc_segment",
]


def _tables_for(stage: str) -> list[tuple[str, str]]:
    if stage not in STAGES:
        raise ValueError(f"stage must be one of {STAGES}")
    wanted = {"staging": {"staging"}, "transform": {"staging", "transform"}, "all": {"staging", "transform", "marts"}}[stage]
    return [(layer, name) for layer, name in LAYERS if layer in wanted]


def refresh_warehouse(
    spark: SparkSession,
    raw: DataFrame,
    warehouse: str,
    stage: str = "all",
    strict: bool = True,
    outlier_percentile: float = OUTLIER_PERCENTILE,
    parsed_before: DataFrame | None = None,
) -> DataFrame:
    """Build, write, check and publish the layers up to ``stage``.

    ``parsed_before`` (see ``parsed_rows``) spares parsing raw rows again
    that an earlier refresh has parsed.

    Returns (layer, table_name, row_count) for every table written.  Raises
    ``CheckFailed`` without publishing when raw rows do not reconcile with
    accepted plus rejected rows, or (``strict``) when keys repeat, required
    columns are null or child keys have no parent.  ``orphan_report`` lists
    the orphans that a published run may have.
    """
    tables = _tables_for(stage)
    run_id = new_run_id()
    run_dir = os.path.join(warehouse, "runs", run_id)
    written: dict[str, DataFrame] = {}
    counts: list[tuple[str, str, int]] = []

    def put(layer: str, name: str, df: DataFrame) -> DataFrame:
        out = write_table(df, os.path.join(run_dir, layer, name))
        written[name] = out
        counts.append((layer, name, out.count()))
        return out

    def work(name: str, df: DataFrame) -> DataFrame:
        return write_table(df, os.path.join(run_dir, "_work", name))

    # The parsed rows are written once; every later layer reads them.
    if parsed_before is None:
        parsed = work("parsed", staging.parse_export(raw, keep_digest=True))
    else:
        new = raw.join(parsed_before.select("raw_row_id"), "raw_row_id", "left_anti")
        parsed = work("parsed", parsed_before.unionByName(staging.parse_export(new, keep_digest=True)))
    keyed = staging.accepted_rows(parsed, keep_digest=True)
    staged = put("staging", "purchase_orders", keyed.select(*STAGING_COLUMNS))
    put("staging", "rejected_rows", staging.rejected_rows(parsed))
    names = {name for _, name in tables}
    if "supplier_canonical" in names:
        canonical = put("transform", "supplier_canonical", transform.supplier_canonical(staged))
        codes = put("transform", "unspsc_codes", transform.unspsc_codes(staged))
        _, threshold = exact_percentile(staged.select("total_price"), "total_price", outlier_percentile)
        flags = put("transform", "purchase_orders_enriched", transform.with_quality_flags(keyed, threshold).select(*ENRICHED_COLUMNS))
        put("transform", "po_classification", transform.po_classification(staged))
    if "fact_purchase_orders" in names:
        put("marts", "dim_date", marts.dim_date(spark))
        departments = put("marts", "dim_department", marts.dim_department(staged))
        put("marts", "dim_supplier", marts.dim_supplier(staged, canonical))
        put("marts", "dim_unspsc", marts.dim_unspsc(staged, codes))
        # The flags' file is small, but has a row per line: too many to send to every task.
        flagged = staged.join(flags.hint("merge"), "raw_row_id")
        put("marts", "fact_purchase_orders", marts.fact_purchase_orders(flagged, departments))
        put("marts", "bridge_po_classification", marts.bridge_po_classification(staged))
    report = spark.createDataFrame(counts, "layer string, table_name string, row_count bigint")

    accepted, rejected, raw_rows = staged.count(), written["rejected_rows"].count(), raw.count()
    if raw_rows != accepted + rejected:
        raise CheckFailed(f"raw rows {raw_rows} differ from accepted {accepted} plus rejected {rejected}")
    orphans = write_table(quality.foreign_key_report(written, raw), os.path.join(run_dir, ORPHANS))
    violations = check_written(written, raw, orphans)
    if violations and strict:
        raise CheckFailed("warehouse checks failed: " + "; ".join(violations))
    publish(spark, warehouse, run_id, stage)
    register_views(spark, published_tables(spark, warehouse))
    return report


UNNAMED_SUPPLIERS = "fact_purchase_orders.supplier_code"


def check_written(t: dict[str, DataFrame], raw: DataFrame, orphans: DataFrame) -> list[str]:
    """Key, null and orphan violations among the written tables, as messages.

    ``orphans`` is their foreign-key report.  Fact lines whose supplier code
    has no name on any line are in it, but are no violation: a missing name
    never stops a refresh.
    """
    problems: list[str] = []
    for r in quality.unique_key_report(t, raw).filter("repeated_keys > 0").collect():
        problems.append(f"{r['table_name']}({r['key_columns']}) has {r['repeated_keys']} repeated keys")
    for r in quality.required_column_report(t).filter("null_rows > 0").collect():
        problems.append(f"{r['table_name']}.{r['column_name']} has {r['null_rows']} nulls")
    for r in orphans.filter("orphan_rows > 0").collect():
        if r["relation"] != UNNAMED_SUPPLIERS:
            problems.append(f"{r['relation']} has {r['orphan_rows']} orphan rows")
            continue
        named = t["purchase_orders"].dropna(subset=["supplier_code", "supplier_name"]).select("supplier_code").distinct()
        lost = named.join(t["dim_supplier"], "supplier_code", "left_anti")
        if not lost.isEmpty():
            problems.append(f"{UNNAMED_SUPPLIERS} has orphan rows whose supplier has a name")
        _LOG.warning("%d fact lines have a supplier code without any name", r["orphan_rows"])
    return problems


def _pointer(warehouse: str) -> str:
    return os.path.join(warehouse, "published")


def publish(spark: SparkSession, warehouse: str, run_id: str | None, stage: str | None) -> None:
    """Make ``run_id`` the run that readers see.

    Adds a row and never replaces one, so a crash leaves the earlier run in place.
    """
    row = [(run_id, stage, datetime.now(timezone.utc).replace(tzinfo=None))]
    spark.createDataFrame(row, "run_id string, stage string, published_at timestamp").write.mode(
        "append"
    ).parquet(_pointer(warehouse))


def withdraw(spark: SparkSession, warehouse: str) -> None:
    """Stop serving the published run, because its source has been loaded anew."""
    publish(spark, warehouse, None, None)


def published_run(spark: SparkSession, warehouse: str) -> dict:
    """The latest published run; raises ``CheckFailed`` when it was withdrawn and not replaced."""
    runs = spark.read.parquet(_pointer(warehouse))
    run = runs.orderBy(F.desc("published_at"), F.desc("run_id")).first().asDict()
    if run["run_id"] is None:
        raise CheckFailed("nothing was published since the last load")
    return run


def parsed_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """The parsed raw rows that the published run was built from."""
    run = published_run(spark, warehouse)
    return spark.read.parquet(os.path.join(warehouse, "runs", run["run_id"], "_work", "parsed"))


def orphan_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows of the published run whose keys have no parent, per relation."""
    return spark.read.parquet(os.path.join(warehouse, "runs", published_run(spark, warehouse)["run_id"], ORPHANS))


def published_tables(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The tables of the published run, by name."""
    run = published_run(spark, warehouse)
    run_dir = os.path.join(warehouse, "runs", run["run_id"])
    return {
        name: spark.read.parquet(os.path.join(run_dir, layer, name)) for layer, name in _tables_for(run["stage"])
    }


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Expose the tables and the five spend views to SQL as temporary views.

    Tables keep their names; views are named ``v_<view>``.  Returns the
    registered names.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    names = list(tables)
    if "fact_purchase_orders" in tables:
        fact, dept, cal = tables["fact_purchase_orders"], tables["dim_department"], tables["dim_date"]
        built = {
            "v_spend_by_department_quarter": views.spend_by_department_quarter(fact, cal, dept),
            "v_spend_by_fiscal_year": views.spend_by_fiscal_year(fact, cal),
            "v_top_suppliers": views.top_suppliers(fact, tables["dim_supplier"]),
            "v_spend_by_acquisition_method": views.spend_by_acquisition_method(fact),
            "v_spend_by_unspsc_segment": views.spend_by_unspsc_segment(fact, tables["dim_unspsc"]),
        }
        for name, df in built.items():
            df.createOrReplaceTempView(name)
        names += list(built)
    return names


def reconcile_published_views(spark: SparkSession, warehouse: str) -> DataFrame:
    """Totals of the five spend views over the published tables, and what each misses of the fact."""
    register_views(spark, published_tables(spark, warehouse))
    totals = " UNION ALL ".join(
        f"""SELECT '{name.removeprefix("v_")}' AS view_name, count(*) AS view_rows,
                   CAST(sum(total_spend) AS DECIMAL(28, 4)) AS total_spend,
                   coalesce(sum(line_count), 0) AS line_count
            FROM {name}"""
        for name in VIEW_NAMES
    )
    return spark.sql(
        f"""SELECT view_name, view_rows, total_spend, line_count,
                   (SELECT count(*) FROM fact_purchase_orders) - line_count AS missing_lines,
                   CAST((SELECT coalesce(sum(total_price), 0) FROM fact_purchase_orders)
                        - coalesce(total_spend, 0) AS DECIMAL(28, 4)) AS missing_spend
            FROM ({totals})"""
    )


CHANGING_TABLES = {
    "dim_department": ["department_name"],
    "dim_supplier": ["supplier_code"],
    "dim_unspsc": ["unspsc_code"],
    "fact_purchase_orders": ["raw_row_id"],
    "bridge_po_classification": ["raw_row_id", "unspsc_code"],
}


def table_changes(before: DataFrame, after: DataFrame, keys: list[str], name: str) -> DataFrame:
    """How many rows of a table have a new key, or an old key with other values."""

    def rows(df: DataFrame, values: str) -> DataFrame:
        return df.select(*keys, F.struct(F.lit(0), *[c for c in after.columns if c not in keys]).alias(values))

    pairs = rows(after, "_new").join(rows(before, "_old"), keys, "left")
    known = F.col("_old").isNotNull()
    return pairs.agg(
        F.lit(name).alias("table_name"),
        F.lit(before.count()).cast("bigint").alias("rows_before"),
        F.count_if(~known).alias("added_rows"),
        F.count_if(known & ~F.col("_new").eqNullSafe(F.col("_old"))).alias("changed_rows"),
        F.count(F.lit(1)).alias("rows_after"),
    )


def update_warehouse(spark: SparkSession, raw: DataFrame, warehouse: str) -> DataFrame:
    """Bring the published star schema up to date with ``raw``; added and changed rows per table.

    ``raw`` holds the old rows and the new ones.  Only new rows are parsed.
    The tables themselves are built anew, since late lines can change old
    rows: department keys shift, names and titles are voted again, the
    outlier threshold moves and copies arrive.  The same rows applied twice
    change nothing the second time.
    """
    before = published_tables(spark, warehouse)
    refresh_warehouse(spark, raw, warehouse, parsed_before=parsed_rows(spark, warehouse))
    after = published_tables(spark, warehouse)
    changes = [table_changes(before[name], after[name], keys, name) for name, keys in CHANGING_TABLES.items()]
    return quality.K.union_all(changes)


MART_TABLES = [name for layer, name in LAYERS if layer == "marts"]


def export_tables(tables: dict[str, DataFrame], folder: str, fmt: str = "parquet") -> DataFrame:
    """Write the star-schema tables as Parquet or CSV files, one folder per table.

    CSV keeps values verbatim (no whitespace trimming, '' written quoted)
    with a header line.  Returns (table_name, path, row_count).
    """
    spark = next(iter(tables.values())).sparkSession
    out = []
    for name in MART_TABLES:
        df = tables[name]
        path = os.path.join(folder, name)
        writer = df.write.mode("overwrite")
        if fmt == "csv":
            writer.options(
                header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
            ).csv(path)
            n = spark.read.options(header=True, escape='"', multiLine=True).csv(path).count()
        elif fmt == "parquet":
            writer.parquet(path)
            n = spark.read.parquet(path).count()
        else:
            raise ValueError("fmt must be parquet or csv")
        out.append((name, path, n))
    return spark.createDataFrame(out, "table_name string, path string, row_count bigint")

