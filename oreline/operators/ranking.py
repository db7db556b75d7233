"""Global ranks and running totals without a single-partition window."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal, localcontext

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oreline.scratch import materialize


def add_global_rank(
    df: DataFrame,
    order_by: Sequence[Column],
    running_totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a 1-based ``rank_no`` ordered by ``order_by``, which must not produce ties.

    ``running_totals`` maps output column names to the integer or decimal columns to accumulate; nulls count as
    zero. Rows are range-partitioned, and each partition is offset by the totals of the preceding partitions.
    Only one row of totals per partition is collected to the driver.
    """
    running_totals = running_totals or {}
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    sums = [F.sum(source).alias(name) for name, source in running_totals.items()]
    totals_df = sorted_df.groupBy("_range").agg(
        F.min("_place").alias("_first"), F.count("*").alias("_rows"), *sums
    )
    partition_totals = sorted(totals_df.collect(), key=lambda row: row["_range"])

    def compute_offsets(column: str) -> dict[int, int | Decimal]:
        offsets, total = {}, 0
        with localcontext(prec=76):
            for row in partition_totals:
                offsets[row["_range"]] = total
                total += row[column] or 0
        return offsets

    row_offsets = compute_offsets("_rows")
    rank_offsets = {
        row["_range"]: row_offsets[row["_range"]] - row["_first"] + 1
        for row in partition_totals
    }
    output_cols = {
        "rank_no": F.col("_place") + _lookup_by_range(rank_offsets, "bigint")
    }
    window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    for name, source in running_totals.items():
        data_type = totals_df.schema[name].dataType.simpleString()
        local_sum = F.coalesce(F.sum(source).over(window), F.lit(0))
        output_cols[name] = (
            local_sum + _lookup_by_range(compute_offsets(name), data_type)
        ).cast(data_type)
    return sorted_df.withColumns(output_cols).drop(*position_cols)


def _lookup_by_range(values: Mapping[int, int | Decimal], data_type: str) -> Column:
    values_csv = ",".join(
        str(values.get(partition_id, 0))
        for partition_id in range(max(values, default=0) + 1)
    )
    return F.split(F.lit(values_csv), ",").cast(f"array<{data_type}>")[F.col("_range")]


def rank_by_measure(totals_df: DataFrame, measure: str, label: str) -> DataFrame:
    """Sort and rank per-label totals by ``measure`` descending, with ties broken by label and nulls last.

    Uses a single partition, so it suits low-cardinality labels such as regions. Use ``add_global_rank`` for IDs.
    """
    order_by = [F.desc_nulls_last(measure), F.asc_nulls_last(label)]
    return totals_df.withColumn(
        "rank_no", F.row_number().over(Window.orderBy(*order_by))
    ).orderBy(*order_by)


def value_counts(
    df: DataFrame, column: str, output_col: str = "row_count"
) -> DataFrame:
    """Count the occurrences of each value in a column, most frequent first."""
    return rank_by_measure(
        df.groupBy(column).agg(F.count("*").alias(output_col)), output_col, column
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str = "rank_no",
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1. Spark applies the limit per task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= limit)
