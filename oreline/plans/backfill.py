"""Date-range backfills for the gold table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oreline.sales.layers import to_gold
from oreline.sales.tables import BY_ORDER_MONTH
from oreline.sources.layout import months_between
from oreline.sources.tables import Table


def filter_by_order_date(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Filter to an inclusive order date range, pruning partitions when given a month-partitioned table's ``scan``."""
    month_col = BY_ORDER_MONTH.field.name
    if month_col in df.columns:
        df = df.filter(F.col(month_col).isin(months_between(start_date, end_date)))
    return df.filter(F.col("order_date").between(start_date, end_date))


def backfill_gold(
    gold: Table, silver_df: DataFrame, start_date: date, end_date: date
) -> None:
    """Recompute gold from ``silver_df`` for an inclusive date range, leaving all other rows unchanged.

    If gold is partitioned by month, only the partitions overlapping the range are read and written.
    """
    if end_date < start_date:
        raise ValueError(
            f"The range ends on {end_date}, before it starts on {start_date}"
        )
    is_outside_range = F.isnull("order_date") | ~F.col("order_date").between(
        start_date, end_date
    )
    recomputed_df = to_gold(filter_by_order_date(silver_df, start_date, end_date))
    if gold.spec.partitioning is None:
        gold.replace(gold.read().filter(is_outside_range).unionByName(recomputed_df))
    else:
        months = months_between(start_date, end_date)
        gold.replace_partitions(
            gold.read(months).filter(is_outside_range).unionByName(recomputed_df),
            months,
        )
