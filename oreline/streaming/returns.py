"""Match each return to the completed sale that it reverses."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreline.functions.calendar import HOURS_PER_WEEK, add_hours, week_number
from oreline.operators.joins import prepare_lookup, filter_by_keys
from oreline.sales.deliveries import RECORD_ORDER, order_sequences
from oreline.sales.layers import to_silver
from oreline.sales.rules import COMPLETED, RETURNED, has_status
from oreline.sales.tables import RECORD_ID, SILVER
from oreline.sources.keyed import KeyedTable
from oreline.sources.layout import Field, TableSpec, by_week
from oreline.sources.lineage import INGESTED_AT
from oreline.sources.warehouse import Schema
from oreline.streaming.runtime import StreamJob

RETURN_HOURS = 720
RETURN_WEEKS = math.ceil(RETURN_HOURS / HOURS_PER_WEEK)

SALES_AND_RETURNS = TableSpec(
    "completions_and_returns",
    "Delivered COMPLETED and RETURNED records, kept for matching. Redeliveries may occur twice.",
    (RECORD_ID, *SILVER.pick("order_id", "order_status", "net_amount", INGESTED_AT)),
    by_week(INGESTED_AT, "load_week"),
)

MATCHED_RETURNS = TableSpec(
    "matched_returns",
    "Every returned record, with its order's last completion in the 720 hours before it, if any.",
    (
        Field("return_record_id", "bigint", "The RETURNED record"),
        *SILVER.pick("order_id"),
        Field("returned_at", "timestamp", "When it was loaded"),
        Field("completed_record_id", "bigint", "The COMPLETED record that it reverses"),
        Field("completed_at", "timestamp", "When that was loaded"),
        Field("reversed_net", "decimal(27,2)", "The net amount of that completion"),
    ),
    keys=("return_record_id",),
)


def match_returns(df: DataFrame) -> DataFrame:
    """Match each return to its order's preceding completion, using an ordered scan to avoid a many-to-many join."""
    is_sale = has_status(COMPLETED) & F.col("order_id").isNotNull()
    sequences = order_sequences(df, "order_status", "net_amount")
    with_sale_df = sequences.with_previous(
        "sale", F.when(is_sale, F.struct(*RECORD_ORDER, "net_amount"))
    ).rows

    def get_sale_field(name: str) -> Column:
        in_return_window = F.col(INGESTED_AT) <= add_hours(
            F.col("sale")[INGESTED_AT], RETURN_HOURS
        )
        return F.when(in_return_window, F.col("sale")[name])

    return with_sale_df.filter(has_status(RETURNED)).select(
        F.col("record_id").alias("return_record_id"),
        "order_id",
        F.col(INGESTED_AT).alias("returned_at"),
        get_sale_field("record_id").alias("completed_record_id"),
        get_sale_field(INGESTED_AT).alias("completed_at"),
        get_sale_field("net_amount").alias("reversed_net"),
    )


def returns_stream(deliveries: DataFrame, schema: Schema) -> StreamJob:
    """Maintain the matched returns table. A late-arriving completion corrects previously stored returns.

    A micro-batch can only affect returns for its own orders in the 720 hours after its records, and those returns
    look back at most 720 hours. Only those weeks are read, so the cost does not grow with the stream's history.
    """
    history_table = schema.table(SALES_AND_RETURNS).create_if_missing()
    matches_table = KeyedTable(schema, MATCHED_RETURNS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        history_table.append(batch_df)
        affected_weeks = {
            week + offset
            for week in history_table.partitions_of(batch_df)
            for offset in range(RETURN_WEEKS + 1)
        }
        weeks_to_read = {
            week - offset
            for week in affected_weeks
            for offset in range(RETURN_WEEKS + 1)
        }
        order_lookup = prepare_lookup(batch_df.select("order_id").distinct())
        matches_df = match_returns(
            filter_by_keys(history_table.read(weeks_to_read), order_lookup)
        )
        matches_table.upsert(
            matches_df.filter(week_number("returned_at").isin(list(affected_weeks)))
        )

    records_df = to_silver(deliveries).filter(has_status(COMPLETED, RETURNED))
    return StreamJob(
        matches_table, records_df.select(SALES_AND_RETURNS.columns), process_batch
    )
