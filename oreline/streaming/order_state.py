"""Streaming job that tracks the current state of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oreline.sales.deliveries import RECORD_ORDER, filter_with_order_id
from oreline.sales.layers import to_silver
from oreline.sales.rules import COMPLETED, has_status
from oreline.sales.tables import SILVER
from oreline.sources.layout import Field
from oreline.sources.lineage import INGESTED_AT
from oreline.sources.warehouse import Schema
from oreline.streaming.folded import AggregateTableSpec, AggregateTable
from oreline.streaming.redeliveries import SeenRecords
from oreline.streaming.runtime import StreamJob

ORDER_STATE = AggregateTableSpec(
    "order_state",
    "One row per delivered order, with the values of its last record.",
    (
        *SILVER.pick("order_id", "order_status", "net_amount"),
        Field(
            "last_record_id", "bigint", "The record that status and amount come from"
        ),
        Field("first_seen", "timestamp", "When the order's first record was loaded"),
        Field("last_seen", "timestamp", "When its last record was loaded"),
        Field("record_count", "bigint", "Its records, each counted once"),
        Field(
            "ever_completed", "boolean", "Whether any of them had the status COMPLETED"
        ),
    ),
    keys=("order_id",),
    folds=(
        "max_by(order_status, (last_seen, last_record_id))",
        "max_by(net_amount, (last_seen, last_record_id))",
        "max_by(last_record_id, (last_seen, last_record_id))",
        "min(first_seen)",
        "max(last_seen)",
        "sum(record_count)",
        "bool_or(ever_completed)",
    ),
)


def order_state_stream(deliveries: DataFrame, schema: Schema) -> StreamJob:
    """Update the state table as records arrive, even out of order. A micro-batch writes one row per order in it."""
    state_table = AggregateTable(schema, ORDER_STATE)
    updates_df = to_silver(filter_with_order_id(deliveries)).select(
        *RECORD_ORDER,
        "order_id",
        "order_status",
        "net_amount",
        F.col("record_id").alias("last_record_id"),
        F.col(INGESTED_AT).alias("first_seen"),
        F.col(INGESTED_AT).alias("last_seen"),
        F.lit(1).alias("record_count"),
        has_status(COMPLETED).eqNullSafe(True).alias("ever_completed"),
    )
    return StreamJob(
        state_table,
        updates_df,
        SeenRecords(schema, ORDER_STATE).once_each(state_table.add),
    )
