"""The purchase-order warehouse as one lazily built set of DataFrames.

``SpendModel`` wires staging, transform and marts together from a raw
DataFrame.  Each table is a logical plan built on first use; nothing runs
until an action, apart from the few scalar actions that fix parameters
(the outlier threshold).  A refresh writes each layer and rebuilds the
next layer from what was written, which keeps plans short.

With ``materialize`` the parsed rows are written once to the shared
scratch space and every table reads them from there: the percentile
passes and the several branches of a mart (fact, dimensions) then scan
only the columns they need instead of parsing the raw text again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from spendlake.operators.quantiles import exact_percentile
from spendlake.plans import marts, staging, transform, views
from spendlake.plans.transform import ENRICHED_COLUMNS
from spendlake.schema import STAGING_COLUMNS
from spendlake.sources.scratch import spill

OUTLIER_PERCENTILE = 0.999


class SpendModel:
    """Lazily built layers of the warehouse over one raw table."""

    def __init__(
        self,
        raw: DataFrame,
        outlier_percentile: float = OUTLIER_PERCENTILE,
        materialize: bool = False,
        extra: dict[str, Column] | None = None,
    ):
        """``extra`` are further columns of ``parsed``, computed from the raw row."""
        self.raw = raw
        self.extra = extra
        self.spark: SparkSession = raw.sparkSession
        self.outlier_percentile = outlier_percentile
        self.materialize = materialize

    # staging -------------------------------------------------------------
    @cached_property
    def parsed(self) -> DataFrame:
        parsed = staging.parse_export(self.raw, keep_digest=True, extra=self.extra)
        return spill(parsed, "spendlake-parsed") if self.materialize else parsed

    @cached_property
    def staged_with_digest(self) -> DataFrame:
        return staging.accepted_rows(self.parsed, keep_digest=True)

    @cached_property
    def staged(self) -> DataFrame:
        return self.staged_with_digest.select(*STAGING_COLUMNS)

    @cached_property
    def rejected(self) -> DataFrame:
        return staging.rejected_rows(self.parsed)

    # transform -----------------------------------------------------------
    @cached_property
    def outlier_stats(self) -> tuple[int, float | None]:
        return exact_percentile(self.staged.select("total_price"), "total_price", self.outlier_percentile)

    @property
    def outlier_threshold(self) -> float | None:
        return self.outlier_stats[1]

    @cached_property
    def flagged(self) -> DataFrame:
        """Staged rows with the eight flags and ``group_size``."""
        return transform.with_quality_flags(self.staged_with_digest, self.outlier_threshold)

    @cached_property
    def row_flagged(self) -> DataFrame:
        """Staged rows with the five flags that need no other line."""
        return transform.with_row_flags(self.staged)

    @cached_property
    def enriched(self) -> DataFrame:
        return self.flagged.select(*ENRICHED_COLUMNS)

    @cached_property
    def supplier_canonical(self) -> DataFrame:
        return transform.supplier_canonical(self.staged)

    @cached_property
    def unspsc_codes(self) -> DataFrame:
        return transform.unspsc_codes(self.staged)

    @cached_property
    def po_classification(self) -> DataFrame:
        return transform.po_classification(self.staged)

    # marts ---------------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.spark)

    @cached_property
    def dim_department(self) -> DataFrame:
        return marts.dim_department(self.staged)

    @cached_property
    def dim_supplier(self) -> DataFrame:
        return marts.dim_supplier(self.staged, self.supplier_canonical)

    @cached_property
    def dim_unspsc(self) -> DataFrame:
        return marts.dim_unspsc(self.staged, self.unspsc_codes)

    @cached_property
    def fact(self) -> DataFrame:
        return marts.fact_purchase_orders(self.flagged, spill(self.dim_department, "spendlake-departments"))

    @cached_property
    def spend_lines(self) -> DataFrame:
        """Fact rows without the flags, for views that read no flag."""
        return marts.spend_lines(self.staged)

    @cached_property
    def bridge(self) -> DataFrame:
        return marts.bridge_po_classification(self.staged)

    # views ---------------------------------------------------------------
    def spend_by_department_quarter(self) -> DataFrame:
        return views.spend_by_department_quarter(self.spend_lines, self.dim_date)

    def spend_by_fiscal_year(self) -> DataFrame:
        return views.spend_by_fiscal_year(self.spend_lines, self.dim_date)

    def top_suppliers(self) -> DataFrame:
        return views.top_suppliers(self.spend_lines, self.dim_supplier)

    def spend_by_acquisition_method(self) -> DataFrame:
        return views.spend_by_acquisition_method(self.spend_lines)

    def spend_by_unspsc_segment(self) -> DataFrame:
        return views.spend_by_unspsc_segment(self.spend_lines, self.dim_unspsc)

    def spend_by_supplier_certification(self) -> DataFrame:
        return views.spend_by_supplier_certification(self.spend_lines, self.dim_date)

    def supplier_concentration_by_fiscal_year(self) -> DataFrame:
        return views.supplier_concentration(self.supplier_spend_by_fiscal_year())

    def unit_price_lines(self) -> DataFrame:
        return views.unit_price_lines(self.spend_lines)

    def supplier_spend_by_fiscal_year(self) -> DataFrame:
        return views.supplier_spend_by_fiscal_year(self.spend_lines, self.dim_supplier, self.dim_date)

    def department_quality_summary(self) -> DataFrame:
        return views.department_quality_summary(self.fact, self.dim_department)

    def written_tables(self, names: list[str] | None = None) -> dict[str, DataFrame]:
        """Warehouse tables (all, or those in ``names``) written once, for jobs that read tables several times."""
        tables = self.tables()
        return {name: spill(tables[name], f"spendlake-{name}") for name in names or tables}

    def tables(self) -> dict[str, DataFrame]:
        """Every warehouse table by name."""
        return {
            "purchase_orders": self.staged,
            "rejected_rows": self.rejected,
            "supplier_canonical": self.supplier_canonical,
            "unspsc_codes": self.unspsc_codes,
            "purchase_orders_enriched": self.enriched,
            "po_classification": self.po_classification,
            "dim_date": self.dim_date,
            "dim_department": self.dim_department,
            "dim_supplier": self.dim_supplier,
            "dim_unspsc": self.dim_unspsc,
            "fact_purchase_orders": self.fact,
            "bridge_po_classification": self.bridge,
        }

