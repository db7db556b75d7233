"""Product recommendations based on category affinity and popularity.

Customers tend to buy from a few categories. A product's score is its share of its category's buyers, multiplied by
the number of products the customer has bought in that category, plus a small global popularity prior for customers
with little history. Within a category, the ranking is therefore the same for all customers, and a customer's top k
unpurchased products are among the top k + n, where n is the number they already own. Scoring only these candidates
gives the exact top k at a cost linear in the number of purchases.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreline.operators.joins import prepare_lookup, with_join_hint
from oreline.operators.ranking import top_per_group
from oreline.operators.repeat import repeat_rows
from oreline.operators.sequences import KeyedSequences
from oreline.sales.layers import filter_completed, filter_not_null
from oreline.scratch import materialize

GLOBAL_SCOPE = "shop"

# Smoothing prior: pseudo-purchases added to each customer's history, distributed by global popularity.
PRIOR_PURCHASES = 3.0


def recommend(silver: DataFrame, cutoff: date, top_k: int = 5) -> DataFrame:
    """Return the ``top_k`` unpurchased products for each customer, based on purchases before ``cutoff``."""
    keys = ["customer_id", "product_name"]
    purchases = filter_not_null(filter_completed(silver), *keys).filter(
        F.col("order_date") < cutoff
    )
    purchased = materialize(
        purchases.groupBy(keys).agg(F.min("category").alias("category"))
    )
    products = materialize(_aggregate_product_stats(purchased))
    (total_buyers,) = products.agg(F.sum("buyers")).collect()[0]

    categorized = purchased.select(keys).join(
        with_join_hint(products.drop("buyers")), "product_name"
    )
    scope_counts = (
        categorized.select("customer_id", _ranking_scopes())
        .groupBy("customer_id", "shelf")
        .count()
    )
    candidates = repeat_rows(scope_counts, F.col("count") + top_k, "place")
    affinity = F.when(F.col("shelf") == GLOBAL_SCOPE, 0.0).otherwise(
        F.col("count") / F.col("shelf_buyers")
    )
    score = F.col("buyers") * (affinity + PRIOR_PURCHASES / (total_buyers or 1))
    rankings = prepare_lookup(_rank_products_by_scope(products))
    scored = candidates.join(rankings, ["shelf", "place"]).select(
        *keys, score.alias("score")
    )

    # Union purchased products with a null score, so one aggregation both excludes them and deduplicates across scopes.
    grouped = scored.unionByName(
        purchased.select(keys), allowMissingColumns=True
    ).groupBy(keys)
    unowned = grouped.agg(
        F.max("score").alias("score"), F.bool_or(F.isnull("score")).alias("owned")
    ).filter("NOT owned")
    top_products = top_per_group(
        unowned, ["customer_id"], [F.desc("score"), "product_name"], top_k
    )
    return top_products.select("customer_id", "rank_no", "product_name", "score")


def _aggregate_product_stats(purchased: DataFrame) -> DataFrame:
    """Return each product's buyer count and most frequent category."""
    top_category = F.max(F.struct("count", "category"))["category"]
    category_counts = purchased.groupBy("product_name", "category").count()
    return category_counts.groupBy("product_name").agg(
        F.sum("count").alias("buyers"), top_category.alias("category")
    )


def _ranking_scopes() -> Column:
    """Explode each product into two ranking scopes (``shelf``): its category and the global scope."""
    return F.explode(
        F.array(F.concat_ws(":", F.lit("category"), "category"), F.lit(GLOBAL_SCOPE))
    ).alias("shelf")


def _rank_products_by_scope(products: DataFrame) -> DataFrame:
    """Rank products by buyer count within each scope (``place``) and add the scope's total (``shelf_buyers``)."""
    scoped = products.select(
        "product_name",
        "buyers",
        (-F.col("buyers")).alias("obscurity"),
        _ranking_scopes(),
    )
    return (
        KeyedSequences.of(scoped, ["shelf"], ["obscurity", "product_name"])
        .with_running_count("place", F.lit(1))
        .with_total_count("shelf_buyers", F.col("buyers"))
        .rows.drop("obscurity")
    )
