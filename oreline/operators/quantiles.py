"""Exact and approximate quantiles per group, without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oreline.operators.joins import filter_by_keys, with_join_hint
from oreline.operators.sequences import KeyedSequences
from oreline.operators.sketches import merge_salt
from oreline.scratch import materialize

# A KLL sketch of this size has a rank error of at most 0.04% with 99% confidence.
SKETCH_SIZE = 8192
DOUBLE_PRECISION_DIGITS = 15


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``value_count`` and, for each named quantile q, the value at rank ceil(q * n). Skip nulls."""
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    cumulative_counts = (
        KeyedSequences.of(counts, keys, [value_col])
        .with_running_count("_reached", F.col("count"))
        .with_total_count("_total", F.col("count"))
        .rows
    )
    quantile_aggs = []
    for name, q in quantiles.items():
        numerator, denominator = Fraction(str(q)).as_integer_ratio()
        reaches_rank = F.col("_reached") * denominator >= F.col("_total") * numerator
        quantile_aggs.append(F.min(F.when(reaches_rank, F.col(value_col))).alias(name))
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("count").alias("value_count"), *quantile_aggs
    )


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Approximate ``exact_quantiles`` for a decimal ``value_col`` in one pass, using fixed-size KLL sketches.

    Every estimate is an actual value from its group. Sketches store doubles, so the rare group whose estimate has
    too many digits to round-trip without precision loss falls back to the exact computation.
    """
    decimal_type = df.schema[value_col].dataType
    partial_sketches = df.groupBy(*keys, merge_salt()).agg(
        F.count(value_col).alias("value_count"),
        F.kll_sketch_agg_double(F.col(value_col).cast("double"), SKETCH_SIZE).alias(
            "sketch"
        ),
    )
    merged = F.kll_merge_agg_double("sketch", SKETCH_SIZE)
    estimates = materialize(
        partial_sketches.filter(F.col("value_count") > 0)
        .groupBy(*keys)
        .agg(
            F.sum("value_count").alias("value_count"),
            *(
                F.kll_sketch_get_quantile_double(merged, F.lit(q)).alias(name)
                for name, q in quantiles.items()
            ),
        )
    )
    is_lossless = F.array_max(F.array(*map(F.abs, quantiles))) < 10.0 ** (
        DOUBLE_PRECISION_DIGITS - decimal_type.scale
    )
    result = estimates.filter(is_lossless).withColumns(
        {name: F.col(name).cast(decimal_type) for name in quantiles}
    )
    lossy_keys = estimates.filter(~is_lossless).select(*keys)
    if lossy_keys.isEmpty():
        return result
    return result.unionByName(
        exact_quantiles(
            filter_by_keys(df, with_join_hint(lossy_keys)), keys, value_col, quantiles
        )
    )
