"""Product affinity reports: frequent product pairs and the expected sales mix by month, region and category."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oreline.functions.calendar import month_start
from oreline.operators.cooccurrence import find_frequent_pairs
from oreline.operators.proportional_fit import build_full_grid, proportional_fit
from oreline.sales.layers import filter_completed, filter_not_null
from oreline.sales.tables import GOLD_KEYS


def bought_together(
    silver: DataFrame, min_baskets: int = 2, min_support: Fraction = Fraction(1, 2000)
) -> DataFrame:
    """Find product pairs that frequently share a basket, defined as one customer's purchases on one day."""
    basket_keys = ["customer_id", "order_date"]
    purchases = filter_not_null(filter_completed(silver), *basket_keys, "product_name")
    pairs = find_frequent_pairs(
        purchases, basket_keys, "product_name", min_baskets, min_support
    )
    return pairs.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})


def expected_mix(gold: DataFrame, n_iter: int = 10) -> DataFrame:
    """Compare actual and expected order counts per month, region and category.

    Expected counts come from iterative proportional fitting to the two-way marginal totals.
    """
    dimensions = ["order_month", "region", "category"]
    monthly = (
        filter_not_null(gold, *GOLD_KEYS)
        .groupBy(month_start("order_date").alias("order_month"), "region", "category")
        .agg(F.sum("total_transactions").alias("transactions"))
    )
    grid = build_full_grid(monthly, dimensions).fillna(0, ["transactions"])
    return proportional_fit(
        grid,
        "transactions",
        list(combinations(dimensions, 2)),
        n_iter,
        "expected_transactions",
    )
