"""Reproducible random sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oreline.operators.joins import join_null_safe, prepare_lookup
from oreline.operators.sequences import KeyedSequences

BUCKETS = 1024


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    sample_size: int,
    seed: int,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum without replacement, adding ``sample_no`` and ``stratum_rows``.

    Samples row indices within each stratum, ordered by hash bucket and column values. The result is independent of
    input order and task retries, and each duplicate is as likely to be selected as any other row. No full sort is
    needed: bucket counts locate the sampled indices, and only the buckets containing them are shuffled.
    """
    value_cols = [name for name in df.columns if name not in strata]
    bucket_keys = [*strata, "_bucket"]
    bucketed_df = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(*value_cols), F.lit(buckets))
    )
    assignments_df = _assign_samples_to_buckets(
        bucketed_df.groupBy(bucket_keys).count(), strata, sample_size, seed
    )
    candidates_df = join_null_safe(
        bucketed_df, prepare_lookup(assignments_df), bucket_keys
    )
    counts_df = candidates_df.groupBy(candidates_df.columns).agg(
        F.count("*").alias("_copies")
    )
    indexed_df = (
        KeyedSequences.of(counts_df, bucket_keys, value_cols)
        .with_running_count("_end", F.col("_copies"))
        .rows
    )
    return (
        indexed_df.select("*", F.inline("_draws"))
        .filter(
            F.col("_offset").between(
                F.col("_end") - F.col("_copies"), F.col("_end") - 1
            )
        )
        .select(*strata, "sample_no", "stratum_rows", *value_cols)
    )


def _assign_samples_to_buckets(
    counts_df: DataFrame, strata: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Return the buckets containing sampled indices, with each sample's ``sample_no`` and in-bucket ``_offset``."""
    bucket_start = F.sum("count").over(
        Window.partitionBy(*strata).orderBy("_bucket")
    ) - F.col("count")
    strata_df = (
        counts_df.withColumn("start", bucket_start)
        .groupBy(*strata)
        .agg(
            F.sum("count").alias("stratum_rows"),
            F.collect_list(F.struct("start", "_bucket")).alias("starts"),
        )
    )
    indices = _sample_distinct_indices(
        F.col("stratum_rows"),
        sample_size,
        F.xxhash64(F.lit(seed).cast("long"), *strata),
    )
    containing_bucket = F.array_max(
        F.filter("starts", lambda bucket: bucket["start"] <= F.col("place"))
    )
    sample = F.struct(
        (F.col("index") + 1).alias("sample_no"),
        (F.col("place") - F.col("home.start")).alias("_offset"),
    )
    return (
        strata_df.select("*", F.posexplode(indices).alias("index", "place"))
        .withColumn("home", containing_bucket)
        .groupBy(*strata, "stratum_rows", "home._bucket")
        .agg(F.collect_list(sample).alias("_draws"))
    )


def _sample_distinct_indices(
    population_size: Column, sample_size: int, seed: Column
) -> Column:
    """Sample ``sample_size`` distinct indices below ``population_size`` (all, if fewer) using Floyd's algorithm."""

    def append_index(selected: Column, max_index: Column) -> Column:
        candidate = F.pmod(F.xxhash64(seed, max_index), max_index + 1)
        return F.array_append(
            selected,
            F.when(F.array_contains(selected, candidate), max_index).otherwise(
                candidate
            ),
        )

    upper_bounds = F.sequence(
        F.greatest(population_size - sample_size, F.lit(0)), population_size - 1
    )
    return F.aggregate(upper_bounds, F.array().cast("array<bigint>"), append_index)
