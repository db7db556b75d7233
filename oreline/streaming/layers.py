"""Streaming jobs for the bronze, silver and gold layers and their data quality checks."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oreline.functions.calendar import utc_date
from oreline.operators.profiling import violates_any_rule, count_row_violations
from oreline.sales import tables
from oreline.sales.deliveries import RECORD_ORDER
from oreline.sales.layers import to_gold, to_silver
from oreline.sales.rules import key_rules, value_rules
from oreline.sources.csv_folder import (
    select_lines_with_metadata,
    map_fields_to_columns,
    parse_lines,
)
from oreline.sources.keyed import KeyedTable
from oreline.sources.layout import Field, TableSpec
from oreline.sources.lineage import INGESTED_AT
from oreline.sources.warehouse import Schema
from oreline.streaming.folded import BY_BATCH, AggregateTableSpec, AggregateTable
from oreline.streaming.redeliveries import SeenRecords
from oreline.streaming.runtime import StreamJob

STREAMED_BRONZE = dataclasses.replace(
    tables.BRONZE_FROM_FOLDER, name="bronze_sales_stream", partitioning=BY_BATCH
)

# By default Spark adds a 4 MiB open cost to each file, which would launch a task for every 32 small files.
SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": "32k"}

STREAMED_SILVER = TableSpec(
    "silver_sales_records",
    "Every delivered record once, typed and tidied like silver.",
    (tables.RECORD_ID, *tables.SILVER.fields),
    BY_BATCH,
)
STREAMED_SILVER_ORDER = ("order_date", "record_id")

STREAMED_GOLD = dataclasses.replace(tables.GOLD, name="gold_sales_stream")

DAILY_QUALITY = AggregateTableSpec(
    "delivery_quality_by_day",
    "The key and value checks on delivered records, for each day of arrival.",
    (
        Field("load_date", "date", "UTC day on which the records were loaded"),
        Field("record_count", "bigint", "Records loaded that day, each counted once"),
        Field(
            "key_nulls",
            "bigint",
            "Nulls in their order id, order date and net amount together",
        ),
        Field(
            "invalid_records",
            "bigint",
            "Records with an impossible quantity, price, discount or net amount",
        ),
        Field("passed", "boolean", "Whether the day has no key nulls"),
    ),
    keys=("load_date",),
    folds=(
        "sum(record_count)",
        "sum(key_nulls)",
        "sum(invalid_records)",
        "sum(key_nulls) = 0",
    ),
)


def bronze_stream(lines: DataFrame, schema: Schema) -> StreamJob:
    """Ingest each CSV file into bronze exactly once. ``lines`` is a text stream over the landing folder."""
    bronze_table = schema.table(STREAMED_BRONZE).create_if_missing()

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        batch_df.persist()
        try:
            parsed_df = parse_lines(batch_df, tables.RAW_COLUMNS)
            # Source files are often tiny, so rebalance to avoid writing small files to bronze.
            bronze_table.put_partition(
                map_fields_to_columns(parsed_df, tables.RAW_COLUMNS).hint("rebalance"),
                batch_no,
            )
        finally:
            batch_df.unpersist()

    return StreamJob(
        bronze_table,
        select_lines_with_metadata(lines),
        process_batch,
        settings=SMALL_FILES_CONF,
    )


def silver_stream(deliveries: DataFrame, schema: Schema) -> StreamJob:
    """Clean and deduplicate incoming records and append them to a silver table."""
    silver_table = schema.table(STREAMED_SILVER).create_if_missing()

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        # Never overwrite an existing partition: it is complete, and after compaction it also holds earlier batches.
        if str(batch_no) not in silver_table.partitions():
            silver_table.put_partition(batch_df, batch_no)

    return StreamJob(
        silver_table,
        to_silver(deliveries),
        SeenRecords(schema, STREAMED_SILVER).once_each(process_batch),
    )


def gold_stream(bronze: DataFrame, schema: Schema) -> StreamJob:
    """Update gold as bronze rows arrive. State holds one entry per group, and only changed groups are upserted."""
    gold_table = KeyedTable(schema, STREAMED_GOLD)
    return StreamJob(
        gold_table,
        to_gold(to_silver(bronze)),
        lambda batch_df, _: gold_table.upsert(batch_df),
        "update",
    )


def quality_stream(deliveries: DataFrame, schema: Schema) -> StreamJob:
    """Track key and value check results per ingestion date. Failures are recorded without stopping the stream."""
    quality_table = AggregateTable(schema, DAILY_QUALITY)
    metrics_df = to_silver(deliveries).select(
        *RECORD_ORDER,
        utc_date(INGESTED_AT).alias("load_date"),
        F.lit(1).alias("record_count"),
        count_row_violations(key_rules()).alias("key_nulls"),
        F.when(violates_any_rule(value_rules()), 1)
        .otherwise(0)
        .alias("invalid_records"),
    )
    return StreamJob(
        quality_table,
        metrics_df,
        SeenRecords(schema, DAILY_QUALITY).once_each(quality_table.add),
    )
