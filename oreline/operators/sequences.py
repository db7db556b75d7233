"""Skew-tolerant window calculations over the ordered rows of each key.

A regular window processes each key in a single task. Here, hot keys are range-partitioned into slices of similar
size. The window is evaluated per slice, then combined with aggregates from the key's other slices.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from oreline.operators.joins import join_null_safe, prepare_lookup
from oreline.scratch import materialize
from oreline.session import get_shuffle_partitions

HOT_KEY_SETTING = "spark.oreline.hotKeyRows"
HOT_KEY_ROWS = 20_000

PRECEDING_FRAME = (Window.unboundedPreceding, -1)
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` of keys with more than ``spark.oreline.hotKeyRows`` rows.

    With P shuffle partitions, only the P largest keys are returned: no other key can exceed the mean partition size.
    """
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
    counts_df = df.groupBy(F.xxhash64(*keys)).count().filter(F.col("count") > threshold)
    return [
        key
        for key, _ in counts_df.orderBy(F.desc("count"))
        .limit(get_shuffle_partitions(spark))
        .collect()
    ]


@dataclass(frozen=True)
class KeyedSequences:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be unique within each key."""

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> KeyedSequences:
        """Detect hot keys and range-partition their rows into slices."""
        num_slices = get_shuffle_partitions(df.sparkSession)
        df = materialize(df)
        key_hash = F.xxhash64(*keys)
        hot_hashes = find_hot_key_hashes(df, keys)
        if not hot_hashes:
            return cls(keys, order_by, df, None)
        hot_df = df.filter(key_hash.isin(hot_hashes)).repartitionByRange(
            num_slices, *keys, *order_by
        )
        sliced_df = materialize(hot_df.withColumn("_slice", F.spark_partition_id()))
        return cls(keys, order_by, df.filter(~key_hash.isin(hot_hashes)), sliced_df)

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop("_slice"))
        )

    def with_previous(self, output_col: str, value: Column) -> KeyedSequences:
        """Add the last non-null ``value`` from the key's preceding rows."""
        last_in_slice = F.max_by(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        )
        return self._with(
            output_col,
            value,
            _last_non_null,
            last_in_slice,
            PRECEDING_FRAME,
            PRECEDING_FRAME,
            F.coalesce,
        )

    def with_running_count(self, output_col: str, count: Column) -> KeyedSequences:
        """Add the running sum of ``count`` per key, including the current row. ``count`` must not be null."""
        return self._with(
            output_col,
            count,
            F.sum,
            F.sum(count),
            CUMULATIVE_FRAME,
            PRECEDING_FRAME,
            _add_offset,
        )

    def with_total_count(self, output_col: str, count: Column) -> KeyedSequences:
        """Add the sum of ``count`` over all rows of the key."""
        return self._with(
            output_col,
            count,
            F.sum,
            F.sum(count),
            UNBOUNDED_FRAME,
            UNBOUNDED_FRAME,
            lambda local, carried: carried,
        )

    def _with(
        self,
        output_col: str,
        value: Column,
        agg_func: Callable[[Column], Column],
        slice_agg: Column,
        row_frame: tuple[int, int],
        slice_frame: tuple[int, int],
        combine: Callable[[Column, Column], Column],
    ) -> KeyedSequences:
        """Aggregate ``value`` over ``row_frame`` and combine it with the cross-slice aggregate over ``slice_frame``."""

        def build_window(*partition_cols: str) -> WindowSpec:
            return (
                Window.partitionBy(*partition_cols)
                .orderBy(*self.order)
                .rowsBetween(*row_frame)
            )

        unsliced_df = self.whole.withColumn(
            output_col, agg_func(value).over(build_window(*self.keys))
        )
        if self.sliced is None:
            return dataclasses.replace(self, whole=unsliced_df)
        slice_keys = [*self.keys, "_slice"]
        cross_slice_window = (
            Window.partitionBy(*self.keys).orderBy("_slice").rowsBetween(*slice_frame)
        )
        slice_aggs_df = self.sliced.groupBy(slice_keys).agg(slice_agg.alias("_summary"))
        carry_df = slice_aggs_df.select(
            *slice_keys,
            agg_func(F.col("_summary")).over(cross_slice_window).alias("_carried"),
        )
        partial_df = self.sliced.withColumn(
            output_col, agg_func(value).over(build_window(*slice_keys))
        )
        joined_df = join_null_safe(partial_df, prepare_lookup(carry_df), slice_keys)
        sliced_df = joined_df.withColumn(
            output_col, combine(F.col(output_col), F.col("_carried"))
        ).drop("_carried")
        return dataclasses.replace(self, whole=unsliced_df, sliced=sliced_df)


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _add_offset(local: Column, carried: Column) -> Column:
    return local + F.coalesce(carried, F.lit(0))
