"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreline.functions.money import total
from oreline.operators.clustering import k_means, assign_cluster
from oreline.operators.ranking import add_global_rank
from oreline.sales.layers import filter_completed, filter_not_null


def customer_segments(
    silver: DataFrame, as_of: date, num_segments: int = 5
) -> DataFrame:
    """Cluster customers by recency, frequency and revenue before ``as_of``. Segment 1 has the highest spend.

    Metrics are log-transformed and standardized. Clusters are initialized from equal-sized revenue tiers.
    """
    metrics = ["recency_days", "frequency", "net_revenue"]
    features = [f"{name}_score" for name in metrics]
    customers = (
        filter_not_null(filter_completed(silver), "customer_id")
        .filter(F.col("order_date") < as_of)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("frequency"),
            total("net_amount").alias("net_revenue"),
        )
    )
    log_metrics = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in metrics
    ]
    log_scaled = customers.withColumns(dict(zip(features, log_metrics, strict=True)))
    ranked = add_global_rank(log_scaled, [F.asc("net_revenue"), F.asc("customer_id")])
    count, *stats = ranked.agg(
        F.count("*"), *(F.array(F.avg(x), F.stddev_pop(x)) for x in features)
    ).collect()[0]
    points = ranked.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(features, stats, strict=True)
        }
    )
    centroids = sorted(
        k_means(points, features, _ntile(count, num_segments)),
        key=lambda centroid: -centroid[-1],
    )
    return points.select(
        "customer_id", *metrics, assign_cluster(features, centroids).alias("segment_no")
    )


def _ntile(num_rows: int, num_buckets: int) -> Column:
    """Map ``rank_no`` to one of ``num_buckets`` equal-sized, zero-based buckets; earlier ones take the remainder."""
    size, remainder = divmod(num_rows, num_buckets)
    upper_bounds = [
        bucket * size + min(bucket, remainder) for bucket in range(1, num_buckets + 1)
    ]
    return sum((F.col("rank_no") > bound).cast("int") for bound in upper_bounds)
