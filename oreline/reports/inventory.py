"""Table inventory reports: columns, comments and post-load statistics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreline.functions.calendar import month_start
from oreline.functions.money import MONEY_TYPE
from oreline.operators.profiling import union_with_label
from oreline.session import create_local_df
from oreline.sources.lineage import INGESTED_AT, RESCUED, SOURCE_FILE
from oreline.sources.tables import Table, describe_table

DICTIONARY_SCHEMA = (
    "layer string, column_name string, column_no int, data_type string, has_comment boolean, "
    "column_comment string, table_comment string"
)


def data_dictionary(layers: Mapping[str, Table]) -> DataFrame:
    """List every column of the published ``layers`` with its type and comments from the catalog."""
    entries = []
    for layer, table in layers.items():
        if table.exists():
            table_comment, fields = describe_table(table.spark, table.name)
            entries += [
                (
                    layer,
                    field.name,
                    position,
                    field.type,
                    field.comment is not None,
                    field.comment,
                    table_comment,
                )
                for position, field in enumerate(fields, start=1)
            ]
    return create_local_df(
        next(iter(layers.values())).spark, entries, DICTIONARY_SCHEMA
    )


def summarize_layers(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Return each layer's row count, net revenue and number of distinct loads (1 after a full refresh)."""

    def summarize(df: DataFrame, net_revenue: Column, load_count: Column) -> DataFrame:
        return df.agg(
            F.count("*").alias("row_count"),
            net_revenue.cast(MONEY_TYPE).alias("net_revenue"),
            load_count.cast("bigint").alias("ingest_times"),
        )

    load_count = F.count_distinct(INGESTED_AT)
    null_value = F.lit(None)
    summaries = {
        "bronze": summarize(bronze, null_value, load_count),
        "silver": summarize(silver, F.sum("net_amount"), load_count),
        "gold": summarize(gold, F.sum("total_net_revenue"), null_value),
    }
    return union_with_label(summaries, "layer")


def preview(df: DataFrame, n_rows: int = 10) -> DataFrame:
    """Return up to ``n_rows`` arbitrary rows for inspection."""
    return df.limit(n_rows)


def load_summary(bronze: DataFrame) -> DataFrame:
    """Summarize load health in one row: counts of rows, rescued rows, rows without lineage and ingestion times."""
    return bronze.agg(
        F.count("*").alias("row_count"),
        F.count(RESCUED).alias("rescued_rows"),
        F.count_if(F.isnull(SOURCE_FILE) | F.isnull(INGESTED_AT)).alias(
            "rows_without_lineage"
        ),
        F.count_distinct(INGESTED_AT).alias("ingest_times"),
    )


def summarize_months(silver: DataFrame) -> DataFrame:
    """Return the row count, date range and net amount per order month. Undated rows form their own group."""
    return silver.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count("*").alias("row_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("net_amount").cast(MONEY_TYPE).alias("net_amount"),
    )
