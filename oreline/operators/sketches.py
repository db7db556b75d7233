"""Fixed-size, mergeable sketches for approximate distinct counts and frequent values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MERGE_SALT_BUCKETS = 256

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
REGISTER_BITS = 14


def merge_salt() -> Column:
    """Return a salt for two-stage aggregation, so no single task merges a group's sketches from every scan task."""
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_SALT_BUCKETS)).alias("_lane")


def build_distinct_sketches(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``row_count`` and a HyperLogLog ``sketch`` per group, which can be stored and rolled up."""
    # Hash the values first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(value_col), REGISTER_BITS)
    salted_groups = df.filter(F.col(value_col).isNotNull()).groupBy(*keys, merge_salt())
    return roll_up_sketches(
        salted_groups.agg(F.count("*").alias("row_count"), sketch.alias("sketch")), keys
    )


def roll_up_sketches(sketches_df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Roll up the output of ``build_distinct_sketches`` to a coarser grain."""
    return sketches_df.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), F.hll_union_agg("sketch").alias("sketch")
    )


def find_frequent_values(df: DataFrame, value_col: str, min_share: float) -> DataFrame:
    """Find all values that make up at least ``min_share`` of the non-null rows, in a single pass.

    Values below half that share are never returned. ``approx_rows`` is accurate to ``total_rows * min_share / 4``.
    """
    # A frequent-items sketch tracking m values has an error below 4/m of the row count.
    max_tracked = F.lit(math.ceil(20 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    partial_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(merge_salt())
        .agg(
            F.count("*").alias("total_rows"),
            F.call_function(
                "approx_top_k_accumulate", F.col(value_col), max_tracked
            ).alias("sketch"),
        )
    )
    # Group by a constant so that empty input, which has no sketches to combine, returns no rows.
    merged_df = partial_df.groupBy(F.lit(True)).agg(
        F.sum("total_rows").alias("total_rows"),
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
    )
    top_values = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    candidates_df = merged_df.select(
        F.inline(top_values).alias(value_col, "approx_rows"), "total_rows"
    )
    return candidates_df.filter(
        F.col("approx_rows") >= F.col("total_rows") * (0.75 * min_share)
    )
