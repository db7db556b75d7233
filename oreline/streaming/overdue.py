"""Alerts for orders that are still pending one week after their first PENDING record.

A late-arriving record can move an order's first pending time earlier or settle the order, so alerts can be retracted.
Three values per order and week are always enough to re-evaluate it: the first pending record and the first and last
settlement records. The grace period starts in one week and ends in the next, so an order is settled in time if the
first week's last settlement follows the pending record, or the next week's first settlement meets the deadline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oreline.functions.calendar import (
    HOURS_PER_WEEK,
    MICROS_PER_HOUR,
    add_hours,
    week_number,
)
from oreline.sales.deliveries import record_sort_key, filter_with_order_id
from oreline.sales.layers import to_silver
from oreline.sales.rules import CANCELLED, COMPLETED, PENDING, RETURNED, has_status
from oreline.sales.tables import SILVER
from oreline.scratch import materialize
from oreline.session import create_local_df
from oreline.sources.buckets import SALT, KeyBuckets, with_bucketing
from oreline.sources.keyed import KeyedTable
from oreline.sources.layout import Field, TableSpec, by_week
from oreline.sources.lineage import INGESTED_AT
from oreline.sources.warehouse import Schema
from oreline.streaming.runtime import StreamJob

MICROS_PER_WEEK = HOURS_PER_WEEK * MICROS_PER_HOUR
RECORD_POSITION_TYPE = f"struct<{INGESTED_AT}:timestamp,record_id:bigint>"

ORDER_WEEKS = TableSpec(
    "order_weeks",
    "Per micro-batch, order and week of loading, the records that decide whether the order was settled in time.",
    (
        *SILVER.pick("order_id"),
        Field(
            "first_pending",
            f"struct<place:{RECORD_POSITION_TYPE},customer_id:string,net_amount:decimal(27,2)>",
            "The week's first PENDING record",
        ),
        Field(
            "first_settled",
            "timestamp",
            "When the week's first settling record was loaded",
        ),
        Field("last_settled", RECORD_POSITION_TYPE, "The week's last settling record"),
        Field("last_seen", "timestamp", "When the week's last record was loaded"),
    ),
    by_week("last_seen", "load_week"),
)

PENDING_WEEKS = TableSpec(
    "pending_weeks",
    "The weeks of loading in which each order had a PENDING record, once per micro-batch that brought one.",
    (*SILVER.pick("order_id"), Field("week", "int", "Whole weeks from 1970-01-01 UTC")),
)

CLOCK = TableSpec(
    "overdue_clock",
    "The latest load time that the alert stream had seen before and after its last micro-batch.",
    (
        Field("batch_no", "bigint", "That micro-batch"),
        Field(
            "before",
            "bigint",
            "Microseconds from 1970-01-01 UTC; null before the first record",
        ),
        Field("now", "bigint", "The same, after it"),
    ),
)

OVERDUE_ORDERS = TableSpec(
    "overdue_orders",
    "Orders that were not completed, cancelled or returned within a week of first being pending.",
    (
        *SILVER.pick("order_id", "customer_id", "net_amount"),
        Field(
            "pending_since",
            "timestamp",
            "When the order's first PENDING record was loaded",
        ),
        Field("due_at", "timestamp", "168 hours later"),
    ),
    keys=("order_id",),
)


def overdue_stream(deliveries: DataFrame, schema: Schema) -> StreamJob:
    """Maintain overdue order alerts, using the latest ingestion time seen as the current time."""
    monitor = OverdueOrderMonitor(schema)
    return StreamJob(monitor.alerts, _evidence(to_silver(deliveries)), monitor.update)


class OverdueOrderMonitor:
    """Maintain alerts and weekly order history. Min and max are idempotent, so replays and duplicates are safe.

    History is partitioned by week, and a micro-batch reads only the weeks around its own records and around expiring
    grace periods. Earlier pending records are looked up in a narrow table bucketed by order ID.
    """

    def __init__(self, schema: Schema) -> None:
        self.log = schema.table(ORDER_WEEKS).create_if_missing()
        self.pending = schema.table(
            with_bucketing(PENDING_WEEKS, "order_id")
        ).create_if_missing()
        self.buckets = KeyBuckets(schema, self.pending.spec)
        self.clock = schema.table(CLOCK)
        self.alerts = KeyedTable(schema, OVERDUE_ORDERS)

    def update(self, batch_df: DataFrame, batch_no: int) -> None:
        """Update alerts for the orders in a micro-batch and for those whose grace period has just expired."""
        weekly_df = materialize(_aggregate_by_week(batch_df))
        last_seen_by_week = dict(
            weekly_df.groupBy("week").agg(F.max(F.unix_micros("last_seen"))).collect()
        )
        if not last_seen_by_week:
            return
        self.log.append(weekly_df)
        self.pending.append(
            filter_with_order_id(weekly_df)
            .filter("first_pending IS NOT NULL")
            .withColumn(SALT.name, F.lit(0))
        )
        previous_micros, current_micros = self._advance_clock(
            batch_no, max(last_seen_by_week.values())
        )

        due_weeks = self._weeks_falling_due(previous_micros, current_micros)
        due_df = self.log.read(due_weeks).filter(
            F.unix_micros(_due_at()).between(previous_micros, current_micros)
        )
        orders_df = materialize(
            filter_with_order_id(
                weekly_df.select("order_id").union(due_df.select("order_id"))
            ).distinct()
        )
        status_df = self.verdicts(
            orders_df,
            {*due_weeks, *last_seen_by_week, *(week - 1 for week in last_seen_by_week)},
        )
        self.alerts.upsert(
            status_df.filter(F.unix_micros("due_at") < current_micros),
            delete_if=F.col("settled"),
        )

    def verdicts(self, orders_df: DataFrame, weeks: set[int]) -> DataFrame:
        """Return the settlement status of the orders first pending in ``weeks``. ``orders_df`` must be distinct."""
        pending_df = self.buckets.rows_of(self.pending.read(), orders_df)
        first_week_df = (
            pending_df.groupBy("order_id")
            .agg(F.min("week").alias("first"))
            .filter(F.col("first").isin(list(weeks)))
        )
        history_df = self.log.read(sorted(weeks | {week + 1 for week in weeks})).join(
            first_week_df, "order_id"
        )
        return _get_first_pending_records(
            _aggregate_by_week(
                history_df.filter(
                    (week_number("last_seen") - F.col("first")).between(0, 1)
                )
            )
        )

    def _advance_clock(
        self, batch_no: int, batch_max_micros: int
    ) -> tuple[int | None, int]:
        previous_micros = None
        if self.clock.exists():
            (clock_row,) = self.clock.read().collect()
            previous_micros = (
                clock_row.before if clock_row.batch_no == batch_no else clock_row.now
            )
        current_micros = (
            batch_max_micros
            if previous_micros is None
            else max(previous_micros, batch_max_micros)
        )
        clock_df = create_local_df(
            self.clock.spark,
            [(batch_no, previous_micros, current_micros)],
            "batch_no long, before long, now long",
        )
        self.clock.replace(clock_df)
        return previous_micros, current_micros

    def _weeks_falling_due(
        self, previous_micros: int | None, current_micros: int
    ) -> list[int]:
        if previous_micros is None:
            return []
        elapsed_weeks = range(
            previous_micros // MICROS_PER_WEEK, current_micros // MICROS_PER_WEEK + 1
        )
        return [
            week
            for week in map(int, self.log.partitions())
            if week + 1 in elapsed_weeks
        ]


def _evidence(df: DataFrame) -> DataFrame:
    """Project each record onto the ``ORDER_WEEKS`` schema."""
    is_settlement = has_status(COMPLETED, CANCELLED, RETURNED)
    pending_record = F.struct(
        record_sort_key().alias("place"), "customer_id", "net_amount"
    )
    return df.select(
        "order_id",
        F.when(has_status(PENDING), pending_record).alias("first_pending"),
        F.when(is_settlement, F.col(INGESTED_AT)).alias("first_settled"),
        F.when(is_settlement, record_sort_key()).alias("last_settled"),
        F.col(INGESTED_AT).alias("last_seen"),
    )


def _aggregate_by_week(df: DataFrame) -> DataFrame:
    return df.groupBy("order_id", week_number("last_seen").alias("week")).agg(
        F.min("first_pending").alias("first_pending"),
        F.min("first_settled").alias("first_settled"),
        F.max("last_settled").alias("last_settled"),
        F.max("last_seen").alias("last_seen"),
    )


def _due_at() -> Column:
    return add_hours(F.col("first_pending.place")[INGESTED_AT], HOURS_PER_WEEK)


def _get_first_pending_records(weekly_df: DataFrame) -> DataFrame:
    """Return each order's first pending record and whether it was ``settled`` in time.

    Each window partition holds one row per week.
    """
    pending = F.col("first_pending")
    window = Window.partitionBy("order_id").orderBy("last_seen")
    is_first = pending.isNotNull() & (F.count(pending).over(window) == 1)
    is_settled = (F.col("last_settled") > pending["place"]) | (
        F.lead("first_settled").over(window) <= _due_at()
    )
    return (
        weekly_df.withColumns(
            {"is_first": is_first, "settled": is_settled.eqNullSafe(True)}
        )
        .filter("is_first")
        .select(
            "order_id",
            "first_pending.customer_id",
            "first_pending.net_amount",
            pending["place"][INGESTED_AT].alias("pending_since"),
            _due_at().alias("due_at"),
            "settled",
        )
    )
