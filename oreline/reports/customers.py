"""Customer reports. Rows are aggregated per customer first to avoid skew from hot keys such as a walk-in account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oreline.functions.calendar import month_number, month_start
from oreline.functions.money import total
from oreline.operators.profiling import union_with_label
from oreline.operators.ranking import add_global_rank
from oreline.operators.sketches import (
    build_distinct_sketches,
    find_frequent_values,
    roll_up_sketches,
)
from oreline.sales.layers import filter_completed, filter_not_null
from oreline.sales.rules import COMPLETED, RETURNED, has_status


def customer_value(silver: DataFrame) -> DataFrame:
    """Rank customers by completed net revenue, with their order counts and a running revenue total."""
    is_completed = has_status(COMPLETED)
    purchase_date = F.when(is_completed, F.col("order_date"))
    customers = (
        filter_not_null(silver, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_rows"),
            F.count_if(is_completed).alias("completed_rows"),
            F.count_if(has_status(RETURNED)).alias("returned_rows"),
            F.min(purchase_date).alias("first_purchase"),
            F.max(purchase_date).alias("last_purchase"),
            total("net_amount", where=is_completed).alias("net_revenue"),
        )
    )
    return add_global_rank(
        customers,
        [F.desc("net_revenue"), F.asc("customer_id")],
        {"running_net": "net_revenue"},
    )


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Compute monthly retention and net revenue for customer cohorts defined by first purchase month."""
    active_months = (
        filter_not_null(filter_completed(silver), "customer_id", "order_date")
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("net_amount").alias("net"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohort_age = (month_number("month") - month_number("cohort_month")).alias(
        "months_since"
    )
    cohorts = active_months.groupBy("cohort_month", cohort_age).agg(
        F.count("*").alias("active_customers"), total("net").alias("net_revenue")
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (F.col("active_customers") / cohort_size).alias("retention"),
        "net_revenue",
    )


def find_heavy_hitter_customers(
    sales: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find customers that account for at least ``min_share`` of all rows, without counting every customer."""
    return find_frequent_values(sales, "customer_id", min_share)


def buyer_sketches(silver: DataFrame) -> DataFrame:
    """Count completed orders with a known customer and build an HLL sketch of buyers per region and month."""
    sales = filter_completed(silver).withColumn(
        "order_month", month_start("order_date")
    )
    return build_distinct_sketches(sales, ["region", "order_month"], "customer_id")


def distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per region and month, per region and overall, using only the stored sketches."""
    no_region = F.lit(None).cast("string").alias("region")
    no_month = F.lit(None).cast("date").alias("order_month")
    regions = roll_up_sketches(sketches, ["region", no_month])
    grains = {
        "region_month": sketches,
        "region": regions,
        "all": roll_up_sketches(regions, [no_region, no_month]),
    }
    return union_with_label(grains, "grain").select(
        "grain",
        "region",
        "order_month",
        F.col("row_count").alias("transactions"),
        F.hll_sketch_estimate("sketch").alias("approx_customers"),
    )
