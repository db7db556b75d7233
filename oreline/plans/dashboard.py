"""Datasets for the sales summary dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oreline.functions.calendar import month_start
from oreline.functions.money import mean_amount
from oreline.plans.medallion import MedallionJob
from oreline.reports.customers import buyer_sketches
from oreline.reports.gold_reports import TOTALS, sum_measures
from oreline.sales.tables import SILVER
from oreline.sources.layout import Field, TableSpec
from oreline.sources.tables import Table
from oreline.sources.warehouse import Schema

DASHBOARD = TableSpec(
    "dashboard_sales_summary",
    "Everything that the sales summary dashboard shows, one row per point of each chart.",
    (
        Field(
            "data_set",
            "string",
            "The chart: headline, day, month, region, category or status",
        ),
        Field("period", "date", "The day or month of the point, in those two charts"),
        Field(
            "label",
            "string",
            "The region, category or status of the point, in those three charts",
        ),
        Field(
            "transactions",
            "bigint",
            "Completed orders; in the status chart, orders with that status",
        ),
        Field("units_sold", "bigint", "Units in those orders"),
        Field("gross_revenue", "decimal(38,2)", "Their value before discounts"),
        Field("net_revenue", "decimal(38,2)", "Their value after discounts"),
        Field(
            "net_per_transaction",
            "decimal(38,2)",
            "Net revenue divided by transactions",
        ),
    ),
)

BUYER_SKETCHES = TableSpec(
    "buyer_sketches",
    "Per region and month, a summary of the buyers from which any coarser distinct count can be estimated.",
    (
        *SILVER.pick("region"),
        Field("order_month", "date", "First day of the month of the orders"),
        Field("row_count", "bigint", "Completed orders with a known customer"),
        Field("sketch", "binary", "HyperLogLog sketch of their customers"),
    ),
)


def build_dashboard_datasets(silver_df: DataFrame, gold_df: DataFrame) -> DataFrame:
    """Build all chart datasets as one DataFrame: five in a single pass over gold, plus status totals from silver."""
    null_period = F.lit(None).cast("date")
    null_label = F.lit(None).cast("string")
    chart_dimensions = {
        "headline": (null_period, null_label),
        "day": (F.col("order_date"), null_label),
        "month": (month_start("order_date"), null_label),
        "region": (null_period, F.col("region")),
        "category": (null_period, F.col("category")),
    }
    grouping_keys = (
        F.struct(
            F.lit(name).alias("data_set"), period.alias("period"), label.alias("label")
        )
        for name, (period, label) in chart_dimensions.items()
    )
    revenue_df = (
        gold_df.select("*", F.inline(F.array(*grouping_keys)))
        .groupBy("data_set", "period", "label")
        .agg(*sum_measures(*TOTALS))
    )
    status_df = silver_df.groupBy(
        F.lit("status").alias("data_set"), F.col("order_status").alias("label")
    ).agg(
        F.count("*").alias("transactions"),
        F.sum("quantity").alias("units_sold"),
        F.sum("gross_amount").alias("gross_revenue"),
        F.sum("net_amount").alias("net_revenue"),
    )
    return revenue_df.unionByName(status_df, allowMissingColumns=True).withColumn(
        "net_per_transaction", mean_amount(F.col("net_revenue"), F.col("transactions"))
    )


def refresh_dashboard(job: MedallionJob) -> Table:
    """Rebuild the dashboard from the job's stored layers. All charts share one table, so they update atomically."""
    dashboard = job.schema.table(DASHBOARD)
    dashboard.replace(build_dashboard_datasets(job.silver.read(), job.gold.read()))
    return dashboard


def refresh_buyer_sketches(schema: Schema, silver_df: DataFrame) -> Table:
    """Rebuild the sketches used to estimate distinct buyers for any combination of regions and months."""
    sketches = schema.table(BUYER_SKETCHES)
    sketches.replace(buyer_sketches(silver_df))
    return sketches
