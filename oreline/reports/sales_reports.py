"""Revenue reports that read from silver because they need a finer grain than gold.

High-precision decimal sums are expensive, so reports with many conditional sums pre-aggregate by their conditions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oreline.functions.calendar import month_start
from oreline.functions.money import MONEY_TYPE, mean_amount, total
from oreline.operators.quantiles import approx_quantiles
from oreline.operators.ranking import top_per_group
from oreline.sales.layers import filter_completed
from oreline.sales.rules import (
    CANCELLED,
    COMPLETED,
    DISCOUNT_RANGE,
    PAYMENT_METHODS,
    RETURNED,
    has_status,
)


def revenue_bridge(silver: DataFrame) -> DataFrame:
    """Reconcile the gross value of all orders to the net revenue in gold, per month."""
    gross = F.col("gross")
    net = F.col("net")
    is_completed = F.col("is_completed")
    subtotals_df = silver.groupBy(
        month_start("order_date").alias("order_month"),
        has_status(COMPLETED).alias("is_completed"),
        F.isnull("net_amount"),
    ).agg(F.sum("gross_amount").alias("gross"), F.sum("net_amount").alias("net"))
    return subtotals_df.groupBy("order_month").agg(
        total(gross).alias("gross_ordered"),
        total(gross, where=~is_completed).alias("gross_excluded"),
        total(gross, where=is_completed.isNull()).alias("gross_no_status"),
        total(gross, where=is_completed & net.isNull()).alias("gross_without_net"),
        total(gross - net, where=is_completed).alias("discounts"),
        total(net, where=is_completed).alias("net_revenue"),
    )


def price_volume_mix(silver: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in net revenue for each category and year in gold, exact to the cent.

    For a product sold in both years, the volume effect is the change in units at the prior year's mean net price,
    and the price effect is the remainder. Other products count as new or lost. Rows with a zero or negative quantity
    have no meaningful price; their revenue change is ``credit_effect``. Null dates form a group with no prior year.
    """
    is_sale = (F.col("quantity") > 0) & F.col("net_amount").isNotNull()
    measures = {
        "units": F.when(is_sale, F.col("quantity")),
        "net": F.when(is_sale, F.col("net_amount")),
        "credits": F.when(~is_sale, F.col("net_amount")),
        "revenue": F.col("net_amount"),
    }
    yearly_df = (
        filter_completed(silver)
        .groupBy("category", "product_name", F.year("order_date").alias("order_year"))
        .agg(*(F.sum(expr).alias(name) for name, expr in measures.items()))
    )
    year_offset = F.col("years_on")
    product_yoy_df = (
        yearly_df.withColumn(
            "years_on",
            F.explode(
                F.when(F.isnull("order_year"), F.lit([0])).otherwise(F.lit([0, 1]))
            ),
        )
        .groupBy(
            "category",
            "product_name",
            (F.col("order_year") + year_offset).alias("order_year"),
        )
        .agg(
            F.bool_or(year_offset == 0).alias("in_gold"),
            *(
                F.max(F.when(year_offset == 0, F.col(name))).alias(name)
                for name in measures
            ),
            *(
                F.max(F.when(year_offset == 1, F.col(name))).alias(f"old_{name}")
                for name in measures
            ),
        )
    )
    net, prior_net = F.col("net"), F.col("old_net")
    volume_effect = (F.col("units") - F.col("old_units")) * mean_amount(
        prior_net, F.col("old_units")
    ).cast("decimal(13,2)")
    effects_df = product_yoy_df.groupBy("category", "order_year").agg(
        F.bool_or("in_gold").alias("in_gold"),
        total("old_revenue").alias("previous_net"),
        total(volume_effect).alias("volume_effect"),
        total(net - prior_net - volume_effect).alias("price_effect"),
        total(net, where=prior_net.isNull()).alias("new_products"),
        total(-prior_net, where=net.isNull()).alias("lost_products"),
        (total("credits") - total("old_credits")).alias("credit_effect"),
        F.sum("revenue").alias("net_revenue"),
    )
    return effects_df.filter("in_gold").drop("in_gold")


def top_products(silver: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top products by completed net revenue in each region and category."""
    group_keys = ["region", "category"]
    product_totals_df = (
        filter_completed(silver)
        .filter(F.col("product_name").isNotNull())
        .groupBy(*group_keys, "product_name")
        .agg(
            F.count("*").alias("transactions"),
            F.sum("quantity").alias("units_sold"),
            F.sum("net_amount").cast(MONEY_TYPE).alias("net_revenue"),
        )
    )
    top_df = top_per_group(
        product_totals_df,
        group_keys,
        [F.desc_nulls_last("net_revenue"), "product_name"],
        limit,
    )
    return top_df.select(
        *group_keys,
        "rank_no",
        "product_name",
        "transactions",
        "units_sold",
        "net_revenue",
    )


def payment_mix(silver: DataFrame) -> DataFrame:
    """Sum completed net revenue per month and region, pivoted by documented payment method."""
    method = F.col("payment_method")
    method_filters = {
        name.lower().replace(" ", "_"): method == name for name in PAYMENT_METHODS
    }
    method_filters["other_methods"] = method.isNull() | ~method.isin(*PAYMENT_METHODS)
    return (
        filter_completed(silver)
        .groupBy(month_start("order_date").alias("order_month"), "region", method)
        .agg(F.sum("net_amount").alias("net"))
        .groupBy("order_month", "region")
        .agg(
            *(
                total("net", where=condition).alias(name)
                for name, condition in method_filters.items()
            )
        )
    )


def discount_outcomes(silver: DataFrame) -> DataFrame:
    """Compute order status counts, return rate and total discount per category and discount band."""
    discount = F.col("discount_pct")
    band = (
        F.when(discount.isNull(), "unknown")
        .when(~discount.between(*DISCOUNT_RANGE), "out_of_range")
        .when(discount == 0, "none")
        .when(discount <= 10, "up_to_10")
        .when(discount <= 20, "up_to_20")
        .otherwise("up_to_30")
    )
    completed_count = F.count_if(has_status(COMPLETED))
    returned_count = F.count_if(has_status(RETURNED))
    return silver.groupBy("category", band.alias("discount_band")).agg(
        F.count("*").alias("order_rows"),
        completed_count.alias("completed_rows"),
        F.count_if(has_status(CANCELLED)).alias("cancelled_rows"),
        returned_count.alias("returned_rows"),
        F.try_divide(returned_count, completed_count + returned_count).alias(
            "return_rate"
        ),
        total(
            F.col("gross_amount") - F.col("net_amount"), where=has_status(COMPLETED)
        ).alias("discount_given"),
    )


def discount_response(silver: DataFrame) -> DataFrame:
    """Fit a linear regression of quantity on discount per category. Coefficients are null for a constant discount."""
    discount = F.col("discount_pct")
    quantity = F.col("quantity")
    has_variance = F.min(discount) < F.max(discount)
    return (
        filter_completed(silver)
        .filter((quantity > 0) & discount.between(*DISCOUNT_RANGE))
        .groupBy("category")
        .agg(
            F.count("*").alias("order_rows"),
            F.when(has_variance, F.regr_slope(quantity, discount)).alias("slope"),
            F.when(has_variance, F.regr_intercept(quantity, discount)).alias(
                "intercept"
            ),
        )
    )


def order_value_quantiles(silver: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of completed order values per region and category."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return approx_quantiles(
        filter_completed(silver), ["region", "category"], "net_amount", quantiles
    )
