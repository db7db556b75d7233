"""Data quality reports and order deduplication for the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oreline.functions.calendar import month_start
from oreline.functions.money import total
from oreline.operators.duplicates import greatest_per_key, row_digest
from oreline.operators.joins import prepare_lookup
from oreline.operators.profiling import (
    count_total_violations,
    null_rules,
    count_invalid_values,
    profile_rule_violations,
    compute_distribution_drift,
)
from oreline.operators.quantiles import exact_quantiles
from oreline.operators.ranking import value_counts
from oreline.operators.sampling import stratified_sample
from oreline.sales.layers import order_amounts, filter_not_null
from oreline.sales.rules import (
    COMPLETED,
    DOMAINS,
    NULL_PROFILE_COLUMNS,
    domain_rules,
    has_status,
    key_rules,
    value_rules,
)
from oreline.sales.tables import CLEAN_COLUMNS, RAW_COLUMNS

AMOUNT_COLUMNS = [
    "order_id",
    "quantity",
    "unit_price",
    "discount_pct",
    "gross_amount",
    "net_amount",
]


def status_distribution(df: DataFrame) -> DataFrame:
    """Count bronze or silver rows per order status, most frequent first."""
    return value_counts(df, "order_status")


def excluded_statuses(silver: DataFrame) -> DataFrame:
    """Count rows per status excluded from gold. Rows with a null status appear in neither gold nor this report."""
    return value_counts(
        silver.filter(~has_status(COMPLETED)), "order_status", "excluded_count"
    )


def null_profile(silver: DataFrame) -> DataFrame:
    """Count nulls in each profiled column and in total across the key columns."""
    key_null_count = count_total_violations(key_rules()).alias("total_key_nulls")
    return profile_rule_violations(
        silver, null_rules(NULL_PROFILE_COLUMNS), key_null_count
    )


def invalid_profile(silver: DataFrame) -> DataFrame:
    """Count rows with an invalid quantity, price, discount or net amount."""
    return profile_rule_violations(silver, value_rules())


def domain_violations(silver: DataFrame) -> DataFrame:
    """Count rows for each value outside the documented labels or discount range."""
    return count_invalid_values(silver, domain_rules())


def mix_drift(silver: DataFrame) -> DataFrame:
    """Measure month-over-month distribution drift in each label column. A spike suggests an upstream change."""
    return compute_distribution_drift(
        silver, month_start("order_date"), list(DOMAINS)
    ).withColumnRenamed("month", "order_month")


def recompute_amounts(silver: DataFrame) -> DataFrame:
    """Compare each row's stored amounts with those recomputed from its quantity, price and discount."""
    gross, net = order_amounts()
    expected_df = silver.select(
        *AMOUNT_COLUMNS, gross.alias("expected_gross"), net.alias("expected_net")
    )
    gross_matches = F.col("gross_amount").eqNullSafe(F.col("expected_gross"))
    return expected_df.withColumn(
        "amounts_match",
        gross_matches & F.col("net_amount").eqNullSafe(F.col("expected_net")),
    )


def amount_mismatches(silver: DataFrame) -> DataFrame:
    """Count all rows and those whose stored amounts differ from the recomputed amounts."""
    mismatch_count = F.count_if(~F.col("amounts_match")).alias("mismatched_rows")
    return recompute_amounts(silver).agg(
        F.count("*").alias("row_count"), mismatch_count
    )


def audit_sample(silver: DataFrame, size: int = 10, seed: int = 0) -> DataFrame:
    """Return a deterministic sample, stratified by region and category, for manually auditing amounts."""
    strata = ["region", "category"]
    return stratified_sample(
        silver.select(*strata, *AMOUNT_COLUMNS), strata, size, seed
    )


def deduplicate(silver: DataFrame) -> DataFrame:
    """Return the latest row per order id with a ``source_rows`` count. All rows with a null id are kept.

    Only rows with a duplicate id hash need comparing. They are grouped by the id itself, so hash collisions are safe.
    """
    df = silver.select(CLEAN_COLUMNS)
    id_hash = F.when(F.isnotnull("order_id"), F.xxhash64("order_id"))
    hash_counts_df = df.groupBy(id_hash.alias("shared_hash")).count()
    duplicate_hashes_df = prepare_lookup(
        hash_counts_df.filter(F.col("count") > 1).drop("count")
    )
    join_condition = id_hash == F.col("shared_hash")
    candidates_df, unique_df = (
        df.join(duplicate_hashes_df, join_condition, how)
        for how in ("left_semi", "left_anti")
    )
    latest_df = greatest_per_key(
        candidates_df, "order_id", ["order_date"], F.count("*").alias("source_rows")
    )
    return latest_df.unionByName(
        unique_df.withColumn("source_rows", F.lit(1).cast("bigint"))
    )


def duplicate_order_ids(silver: DataFrame) -> DataFrame:
    """Report duplicate order ids. ``distinct_rows`` is 1 for exact duplicates and higher when the rows conflict."""
    is_completed = F.col("sold")
    row_count = F.col("count")
    orders_df = filter_not_null(silver, "order_id").withColumn(
        "sold", has_status(COMPLETED)
    )
    variants_df = orders_df.groupBy(
        "order_id", *row_digest(RAW_COLUMNS), "sold", "net_amount"
    ).count()
    order_stats_df = variants_df.groupBy("order_id").agg(
        F.sum(row_count).alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.sum(F.when(is_completed, row_count).otherwise(0)).alias("completed_rows"),
        total(row_count * F.col("net_amount"), where=is_completed).alias(
            "completed_net"
        ),
    )
    return order_stats_df.filter(F.col("row_count") > 1)


def price_outliers(silver: DataFrame, factor: int = 3) -> DataFrame:
    """Return orders priced more than ``factor`` times above or below their product's median price."""
    price = F.col("unit_price")
    median = F.col("median_price")
    valid_df = silver.filter(F.col("product_name").isNotNull() & (price > 0))
    medians_df = exact_quantiles(
        valid_df, ["product_name"], "unit_price", {"median_price": 0.5}
    ).drop("value_count")
    return (
        valid_df.join(prepare_lookup(medians_df), "product_name")
        .filter((price > median * factor) | (price * factor < median))
        .select("order_id", "order_date", "product_name", "unit_price", "median_price")
    )
