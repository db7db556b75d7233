"""Bronze-to-silver and silver-to-gold transformations, shared by batch and streaming jobs."""

from __future__ import annotations

from functools import cache, partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreline.functions.money import apply_discount, mean_amount
from oreline.functions.parsing import (
    parse_code,
    parse_date,
    parse_decimal,
    parse_integer,
)
from oreline.sales.rules import COMPLETED, has_status
from oreline.sales.tables import CLEAN_COLUMNS, GOLD_KEYS
from oreline.sources.lineage import RESCUED

COLUMN_PARSERS = {
    "order_date": parse_date,
    "quantity": parse_integer,
    "unit_price": partial(parse_decimal, precision=10, scale=2),
    "discount_pct": partial(parse_decimal, precision=5, scale=2),
}
LABEL_NORMALIZERS = {
    "product_name": F.trim,
    "category": F.trim,
    "payment_method": F.trim,
    "region": F.trim,
    "order_status": parse_code,
}


@cache
def order_amounts() -> tuple[Column, Column]:
    """Return the gross and net amount expressions for a typed row."""
    gross = F.col("quantity") * F.col("unit_price")
    return gross, apply_discount(gross, F.col("discount_pct")).cast("decimal(27,2)")


@cache
def _cleaned_columns() -> dict[str, Column]:
    return {
        name: transform(F.col(name))
        for name, transform in (COLUMN_PARSERS | LABEL_NORMALIZERS).items()
    }


def to_silver(bronze: DataFrame) -> DataFrame:
    """Parse and normalize raw rows and add amounts. No rows are dropped; extra columns like lineage pass through."""
    gross, net = order_amounts()
    cleaned_df = bronze.withColumns(_cleaned_columns()).withColumns(
        {"gross_amount": gross, "net_amount": net}
    )
    passthrough_columns = [
        name for name in bronze.columns if name not in CLEAN_COLUMNS and name != RESCUED
    ]
    return cleaned_df.select(*CLEAN_COLUMNS, *passthrough_columns)


def filter_completed(silver: DataFrame) -> DataFrame:
    """Return completed orders, the only rows that count as revenue."""
    return silver.filter(has_status(COMPLETED))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.filter(reduce(and_, (F.col(name).isNotNull() for name in columns)))


def to_gold(silver: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate completed orders by day, region and category, appending any ``extra_aggs`` as the last columns."""
    total_net = F.sum("net_amount")
    return (
        filter_completed(silver)
        .groupBy(GOLD_KEYS)
        .agg(
            F.count("*").alias("total_transactions"),
            F.sum("quantity").alias("total_units_sold"),
            F.sum("gross_amount").alias("total_gross_revenue"),
            total_net.alias("total_net_revenue"),
            mean_amount(total_net, F.count("net_amount"))
            .cast("decimal(28,2)")
            .alias("avg_transaction_value"),
            *extra_aggs,
        )
    )
