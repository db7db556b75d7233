"""Order status history (SCD Type 2) built from delivery records, with a validity period for each status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreline.sales.deliveries import filter_with_order_id, with_previous_record
from oreline.sales.tables import RECORD_ID, SILVER
from oreline.scratch import materialize
from oreline.sources.buckets import KeyBuckets, with_bucketing
from oreline.sources.keyed import KeyedTable
from oreline.sources.layout import Field, TableSpec
from oreline.sources.lineage import INGESTED_AT
from oreline.sources.warehouse import Schema

STATUS_LOG = TableSpec(
    "order_status_log",
    "The status in every delivered record, from which the history is rebuilt. Redeliveries may occur twice.",
    (RECORD_ID, *SILVER.pick("order_id", "order_status", INGESTED_AT)),
)

STATUS_HISTORY = TableSpec(
    "order_status_history",
    "The statuses of each delivered order, with the period in which each was in force.",
    (
        *SILVER.pick("order_id"),
        Field(
            "version_no", "int", "Place of the status in the order's history, from 1"
        ),
        *SILVER.pick("order_status"),
        Field(
            "valid_from",
            "timestamp",
            "When the first record with this status was loaded",
        ),
        Field(
            "valid_to",
            "timestamp",
            "When the next status took over; null for the current one",
        ),
        Field("is_current", "boolean", "Whether this is the order's last status"),
        Field("record_count", "bigint", "How many successive records gave this status"),
    ),
    keys=("order_id",),
)


class StatusHistory:
    """The stored order status history for one environment.

    A late-arriving record can split an existing version, so every record's status is logged and the history
    of each order in a batch is rebuilt from that log. Batches can be replayed or arrive out of order.
    """

    def __init__(self, schema: Schema) -> None:
        self.log = schema.table(
            with_bucketing(STATUS_LOG, "order_id")
        ).create_if_missing()
        self.buckets = KeyBuckets(schema, self.log.spec)
        self.history = KeyedTable(schema, STATUS_HISTORY)

    def add(self, records_df: DataFrame) -> None:
        """Append a batch of cleaned records to the log and rebuild the history of the affected orders."""
        batch_df = filter_with_order_id(records_df)
        self.log.append(self.buckets.salted(batch_df))
        order_ids_df = materialize(batch_df.select("order_id").distinct())
        self.history.replace_keys(
            order_ids_df, build_status_versions(self.records_of(order_ids_df))
        )

    def records_of(self, order_ids_df: DataFrame) -> DataFrame:
        """Return the log records for the given distinct order IDs. Bucketing by order ID avoids shuffling the log."""
        return self.buckets.rows_of(self.log.read(), order_ids_df)


def build_status_versions(records_df: DataFrame) -> DataFrame:
    """Collapse each order's consecutive records with the same status into one version row."""
    status = F.col("order_status")
    ingested_at = F.col(INGESTED_AT)
    version = F.col("version_no")
    is_new_version = F.isnull("previous") | ~F.col("previous.order_status").eqNullSafe(
        status
    )
    versioned_df = (
        with_previous_record(records_df, "order_status")
        .with_running_count("version_no", is_new_version.cast("int"))
        .rows
    )

    def build_event(
        version_no: Column, order_status: Column, seen_at: Column, ended_at: Column
    ) -> Column:
        return F.struct(
            version_no.cast("int").alias("version_no"),
            order_status.alias("order_status"),
            seen_at.alias("seen"),
            ended_at.alias("ended"),
        )

    # A record that starts a version also emits the previous version's end event, avoiding a second window.
    null_ts = F.lit(None).cast("timestamp")
    end_event = F.when(
        is_new_version & (version > 1),
        build_event(version - 1, F.col("previous.order_status"), null_ts, ingested_at),
    )
    events_df = versioned_df.select(
        "order_id",
        F.inline(
            F.array(build_event(version, status, ingested_at, null_ts), end_event)
        ),
    )
    return (
        events_df.filter(version.isNotNull())
        .groupBy("order_id", "version_no", "order_status")
        .agg(
            F.min("seen").alias("valid_from"),
            F.min("ended").alias("valid_to"),
            F.min("ended").isNull().alias("is_current"),
            F.count("seen").alias("record_count"),
        )
    )
