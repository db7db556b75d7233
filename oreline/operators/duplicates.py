"""Deduplication by key and multiset comparison of tables.

These operators avoid window functions, so each task partially aggregates hot keys before the shuffle by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def greatest_per_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str] = (),
    *extra_aggs: Column,
    keep_keyless: bool = False,
) -> DataFrame:
    """Deduplicate by ``key``, keeping the greatest row by ``order_by``, then by the other columns. Nulls sort lowest.

    Any ``extra_aggs`` are computed per key and appended as columns. With ``keep_keyless``, rows with a null key are
    not treated as one group: each distinct row is kept once.
    """
    other_cols = [name for name in df.columns if name != key and name not in order_by]
    null_subkey = (
        [F.when(F.isnull(key), F.struct(*order_by, *other_cols))]
        if keep_keyless
        else []
    )
    # Rebalance first: Spark sorts each task's rows to aggregate structs, and a decompressed input split is many times
    # larger than a rebalanced partition.
    rebalanced = df.hint("rebalance", *df.columns)
    deduped = rebalanced.groupBy(key, *null_subkey).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_row"), *extra_aggs
    )
    original_cols = [
        F.col(key) if name == key else F.col("_row")[name].alias(name)
        for name in df.columns
    ]
    return deduped.select(*original_cols, *deduped.columns[2 + len(null_subkey) :])


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash of ``columns`` as two 64-bit columns, to shuffle instead of the full values.

    Even with a trillion rows, the probability of any collision is about 1 in 10^15.
    """
    # xxhash64 skips nulls, so also hash the null flags to distinguish (null, x) from (x, null).
    return [
        F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns)).alias(
            f"_digest_{seed}"
        )
        for seed in (1, 2)
    ]


def diff_multisets(previous: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Return one row per added, removed or changed key, after matching identical rows one to one."""
    is_current = F.col("_is_current")
    unioned = previous.withColumn("_is_current", F.lit(False)).unionByName(
        current.withColumn("_is_current", F.lit(True))
    )
    digest_counts = unioned.groupBy(
        key, *row_digest([name for name in previous.columns if name != key])
    ).agg(
        F.count_if(~is_current).alias("_before"), F.count_if(is_current).alias("_after")
    )
    delta = F.col("_after") - F.col("_before")
    per_key = digest_counts.groupBy(key).agg(
        F.sum("_before").alias("previous_rows"),
        F.sum("_after").alias("current_rows"),
        F.sum(F.greatest(-delta, F.lit(0))).alias("rows_gone"),
        F.sum(F.greatest(delta, F.lit(0))).alias("rows_new"),
    )
    change_type = (
        F.when(F.col("previous_rows") == 0, "added")
        .when(F.col("current_rows") == 0, "removed")
        .otherwise("changed")
    )
    changed = per_key.filter(F.col("rows_gone") + F.col("rows_new") > 0)
    return changed.select(key, change_type.alias("change_type"), *per_key.columns[1:])
