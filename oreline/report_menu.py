"""Registry of the reports and models available from the CLI, keyed by name."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame

from oreline.models.forecast import revenue_forecast
from oreline.models.recommendations import recommend
from oreline.models.return_risk import score_return_risk
from oreline.models.segments import customer_segments
from oreline.operators.duplicates import diff_multisets
from oreline.operators.profiling import (
    row_counts,
    profile_rule_violations,
    profile_text_columns,
)
from oreline.plans.dashboard import BUYER_SKETCHES
from oreline.plans.medallion import MedallionJob
from oreline.plans.run_log import read_run_history
from oreline.plans.validation import reconcile_revenue
from oreline.reports import (
    customers,
    delivery_reports,
    gold_reports,
    identifiers,
    inventory,
    landing_audit,
    product_affinity,
    repair_preview,
    sales_reports,
    silver_quality,
)
from oreline.sales.layers import to_gold, to_silver
from oreline.sales.rules import key_rules
from oreline.sales.tables import DELIVERY_SCHEMA, RAW_COLUMNS
from oreline.settings import SettingsError
from oreline.sources.csv_folder import FolderFiles


@dataclass(frozen=True)
class ReportSources:
    """Report inputs: the environment's layers and landing folder, delivery files, and a cutoff date."""

    job: MedallionJob
    delivery_paths: Sequence[str] = ()
    cutoff_day: date | None = None

    @property
    def bronze(self) -> DataFrame:
        """The raw rows in the bronze table."""
        return self.job.bronze.read()

    @property
    def silver(self) -> DataFrame:
        """The cleaned rows in the silver table."""
        return self.job.silver.read()

    @property
    def gold(self) -> DataFrame:
        """The aggregated rows in the gold table."""
        return self.job.gold.read()

    @property
    def files(self) -> FolderFiles:
        """The files in the landing folder."""
        return FolderFiles.under(self.job.schema.spark, self.job.volume)

    @property
    def records(self) -> DataFrame:
        """The cleaned records from the delivery files."""
        if not self.delivery_paths:
            raise SettingsError("This report needs --deliveries")
        return to_silver(
            self.job.schema.spark.read.schema(DELIVERY_SCHEMA).parquet(
                *self.delivery_paths
            )
        )

    @property
    def cutoff(self) -> date:
        """The exclusive cutoff date: only earlier data is treated as known."""
        if self.cutoff_day is None:
            raise SettingsError("This report needs --cutoff")
        return self.cutoff_day


def _row_counts(sources: ReportSources) -> DataFrame:
    return row_counts(
        {
            name: table.read()
            for name, table in sources.job.layers.items()
            if table.exists()
        },
        "layer",
    )


def _extract_changes(sources: ReportSources) -> DataFrame:
    return diff_multisets(
        sources.bronze.select(RAW_COLUMNS),
        sources.job.landed().select(RAW_COLUMNS),
        "order_id",
    )


def _restatement(sources: ReportSources) -> DataFrame:
    cutoff_ts = datetime.combine(sources.cutoff, time(), UTC)
    return delivery_reports.revenue_restatement(
        sources.silver, sources.records, cutoff_ts
    )


# These reports read the landing folder, so they require the environment's volume path.
LANDING_REPORTS: dict[str, Callable[[ReportSources], DataFrame]] = {
    "extract-changes": _extract_changes,
    "header-drift": lambda s: landing_audit.header_drift(s.files),
    "rescued-rows": lambda s: landing_audit.rescued_rows(s.files),
    "resent-files": lambda s: landing_audit.find_duplicate_files(s.files),
    "file-lineage": lambda s: landing_audit.file_lineage(s.files),
}

REPORTS: dict[str, Callable[[ReportSources], DataFrame]] = LANDING_REPORTS | {
    "checks": lambda s: s.job.checks(),
    "run-history": lambda s: read_run_history(s.job.schema),
    "data-dictionary": lambda s: inventory.data_dictionary(s.job.layers),
    "row-counts": _row_counts,
    "reconciliation": lambda s: reconcile_revenue(s.silver, s.gold),
    "stale-cells": lambda s: gold_reports.diff_gold_tables(s.gold, to_gold(s.silver)),
    "load-summary": lambda s: inventory.load_summary(s.bronze),
    "bronze-sample": lambda s: inventory.preview(s.bronze),
    "bronze-statuses": lambda s: silver_quality.status_distribution(s.bronze),
    "column-profile": lambda s: profile_text_columns(s.bronze, RAW_COLUMNS),
    "value-repairs": lambda s: repair_preview.value_repairs(s.bronze),
    "repairable-revenue": lambda s: repair_preview.repairable_revenue(s.bronze),
    "silver-statuses": lambda s: silver_quality.status_distribution(s.silver),
    "excluded-statuses": lambda s: silver_quality.excluded_statuses(s.silver),
    "nulls": lambda s: silver_quality.null_profile(s.silver),
    "key-nulls": lambda s: profile_rule_violations(s.silver, key_rules()),
    "invalid-values": lambda s: silver_quality.invalid_profile(s.silver),
    "domain-violations": lambda s: silver_quality.domain_violations(s.silver),
    "mix-drift": lambda s: silver_quality.mix_drift(s.silver),
    "recomputed-amounts": lambda s: silver_quality.recompute_amounts(s.silver),
    "amount-mismatches": lambda s: silver_quality.amount_mismatches(s.silver),
    "audit-sample": lambda s: silver_quality.audit_sample(s.silver),
    "duplicate-ids": lambda s: silver_quality.duplicate_order_ids(s.silver),
    "deduplicated": lambda s: silver_quality.deduplicate(s.silver),
    "order-id-gaps": lambda s: identifiers.order_id_gaps(s.silver),
    "customer-id-variants": lambda s: identifiers.customer_id_variants(s.silver),
    "price-outliers": lambda s: silver_quality.price_outliers(s.silver),
    "months": lambda s: inventory.summarize_months(s.silver),
    "revenue-bridge": lambda s: sales_reports.revenue_bridge(s.silver),
    "price-volume-mix": lambda s: sales_reports.price_volume_mix(s.silver),
    "top-products": lambda s: sales_reports.top_products(s.silver),
    "payment-mix": lambda s: sales_reports.payment_mix(s.silver),
    "discount-outcomes": lambda s: sales_reports.discount_outcomes(s.silver),
    "discount-response": lambda s: sales_reports.discount_response(s.silver),
    "order-value-quantiles": lambda s: sales_reports.order_value_quantiles(s.silver),
    "customer-value": lambda s: customers.customer_value(s.silver),
    "cohort-retention": lambda s: customers.cohort_retention(s.silver),
    "heavy-customers": lambda s: customers.find_heavy_hitter_customers(s.silver),
    "distinct-buyers": lambda s: customers.distinct_buyers(
        s.job.schema.table(BUYER_SKETCHES).read()
    ),
    "bought-together": lambda s: product_affinity.bought_together(s.silver),
    "gold-cardinality": lambda s: gold_reports.cardinality(s.gold),
    "top-regions": lambda s: gold_reports.revenue_ranking(s.gold, "region"),
    "top-categories": lambda s: gold_reports.revenue_ranking(s.gold, "category"),
    "cube": lambda s: gold_reports.cube(s.gold),
    "monthly-growth": lambda s: gold_reports.monthly_growth(s.gold),
    "rolling-revenue": lambda s: gold_reports.rolling_revenue(s.gold),
    "missing-days": lambda s: gold_reports.missing_days(s.gold),
    "anomalies": lambda s: gold_reports.revenue_anomalies(s.gold),
    "expected-mix": lambda s: product_affinity.expected_mix(s.gold),
    "status-transitions": lambda s: delivery_reports.status_transitions(s.records),
    "field-corrections": lambda s: delivery_reports.field_corrections(
        s.silver, s.records
    ),
    "pending-backlog": lambda s: delivery_reports.pending_backlog(s.records),
    "late-arrivals": lambda s: delivery_reports.late_arrivals(s.records),
    "load-calendar": lambda s: delivery_reports.load_calendar(s.records),
    "restatement": _restatement,
    "forecast": lambda s: revenue_forecast(s.gold, s.cutoff),
    "return-risk": lambda s: score_return_risk(s.silver, s.cutoff),
    "segments": lambda s: customer_segments(s.silver, s.cutoff),
    "recommendations": lambda s: recommend(s.silver, s.cutoff),
}

# Diagnostic reports for each stage of the daily job. They are informational and never fail a run.
INSPECTIONS = {
    "bronze": ("load-summary", "data-dictionary", "bronze-sample", "bronze-statuses"),
    "silver": (
        "row-counts",
        "nulls",
        "silver-statuses",
        "recomputed-amounts",
        "amount-mismatches",
        "invalid-values",
    ),
    "gold": (
        "gold-cardinality",
        "reconciliation",
        "top-regions",
        "top-categories",
        "excluded-statuses",
    ),
    "validate": ("row-counts", "key-nulls", "reconciliation"),
}
