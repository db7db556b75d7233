"""Reports on cleaned delivery records: order changes, late-arriving data and revenue restatements."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oreline.functions.calendar import (
    MICROS_PER_HOUR,
    month_start,
    period_number,
    utc_date,
)
from oreline.functions.money import MONEY_TYPE, apply_discount, amount_or_zero, total
from oreline.operators.duplicates import greatest_per_key
from oreline.operators.joins import with_join_hint
from oreline.sales.deliveries import (
    RECORD_ORDER,
    once_each,
    filter_with_order_id,
    with_previous_record,
)
from oreline.sales.layers import filter_completed, filter_not_null
from oreline.sales.rules import PENDING, has_status
from oreline.sales.tables import RAW_COLUMNS
from oreline.scratch import materialize
from oreline.sources.lineage import INGESTED_AT

NET_FACTORS = ("quantity", "unit_price", "discount_pct")


def status_transitions(records: DataFrame) -> DataFrame:
    """Count status transitions between consecutive records of an order, with mean and maximum elapsed hours."""
    lagged = with_previous_record(
        filter_not_null(records, "order_status"), "order_status"
    ).rows
    gap_micros = F.unix_micros(INGESTED_AT) - F.unix_micros(
        F.col("previous")[INGESTED_AT]
    )
    per_order = (
        filter_not_null(lagged, "previous")
        .groupBy(
            "order_id",
            F.col("previous.order_status").alias("from_status"),
            "order_status",
        )
        .agg(
            F.count("*").alias("moves"),
            F.sum(gap_micros).alias("micros"),
            F.max(gap_micros).alias("longest"),
        )
    )
    total_micros = F.sum(F.col("micros").cast("decimal(28,0)")).cast("double")
    return per_order.groupBy(
        "from_status", F.col("order_status").alias("to_status")
    ).agg(
        F.sum("moves").alias("transitions"),
        F.count("*").alias("order_count"),
        (total_micros / F.sum("moves") / MICROS_PER_HOUR).alias("mean_hours"),
        (F.max("longest") / MICROS_PER_HOUR).alias("max_hours"),
    )


def field_corrections(silver: DataFrame, records: DataFrame) -> DataFrame:
    """Count changes per column between consecutive versions of an order, and sum their effect on net amounts.

    An order's baseline is its deduplicated row in ``silver``. Changes to quantity, price and discount are applied
    sequentially and each is attributed its incremental effect, so the effects sum to the total change. A null net
    amount is treated as 0.
    """
    fields = [name for name in RAW_COLUMNS if name != "order_id"]
    baseline = silver.select(RAW_COLUMNS).join(
        records.select("order_id"), "order_id", "left_semi"
    )
    versions = records.unionByName(
        greatest_per_key(materialize(baseline), "order_id"), allowMissingColumns=True
    )
    updates = filter_not_null(with_previous_record(versions, *fields).rows, "previous")

    def net_after_updates(n_updated: int) -> Column:
        names = [
            *NET_FACTORS[:n_updated],
            *(f"previous.{name}" for name in NET_FACTORS[n_updated:]),
        ]
        quantity, price, discount = map(F.col, names)
        return amount_or_zero(apply_discount(quantity * price, discount))

    effects = {
        name: net_after_updates(i + 1) - net_after_updates(i)
        for i, name in enumerate(NET_FACTORS)
    }
    changes = (
        F.when(
            ~F.col(name).eqNullSafe(F.col("previous")[name]),
            F.struct(
                F.lit(name).alias("column_name"),
                effects.get(name, F.lit(0)).cast(MONEY_TYPE).alias("net_change"),
            ),
        )
        for name in fields
    )
    per_order = (
        filter_not_null(
            updates.select("order_id", F.inline(F.array(*changes))), "column_name"
        )
        .groupBy("order_id", "column_name")
        .agg(F.count("*").alias("changes"), F.sum("net_change").alias("net_change"))
    )
    return per_order.groupBy("column_name").agg(
        F.sum("changes").alias("changes"),
        F.count("*").alias("order_count"),
        total("net_change").alias("net_change"),
    )


def pending_backlog(records: DataFrame) -> DataFrame:
    """Compute the count and net amount of pending orders per region at the end of each UTC day.

    Each region has a row for every day from its first pending order to the last load date. Balances are
    forward-filled over days with no activity.
    """
    is_pending = has_status(PENDING)
    was_pending = F.col("previous.order_status") == PENDING

    def build_delta(order_delta: int, region_col: str, net_delta: Column) -> Column:
        return F.struct(
            F.col(region_col).alias("region"),
            F.lit(order_delta).alias("orders"),
            net_delta.alias("net"),
        )

    inflow = F.when(is_pending, build_delta(1, "region", F.col("net_amount")))
    outflow = F.when(
        was_pending, build_delta(-1, "previous.region", -F.col("previous.net_amount"))
    )
    lagged = with_previous_record(records, "order_status", "region", "net_amount").rows
    deltas = lagged.select(
        utc_date(INGESTED_AT).alias("load_date"), F.inline(F.array(inflow, outflow))
    )
    by_day = filter_not_null(deltas, "orders").groupBy("region", "load_date")
    region_window = Window.partitionBy("region").orderBy("load_date")
    last_load_date = records.agg(F.max(utc_date(INGESTED_AT))).scalar()
    balances = by_day.agg(
        F.sum("orders").alias("change"), total("net").alias("net")
    ).select(
        "region",
        F.col("load_date").alias("moved_on"),
        "change",
        F.sum("change").over(region_window).alias("pending_orders"),
        F.sum("net").over(region_window).alias("pending_net"),
        F.coalesce(F.lead("load_date").over(region_window) - 1, last_load_date).alias(
            "holds_until"
        ),
    )
    daily_balances = balances.withColumn(
        "load_date", F.explode(F.sequence("moved_on", "holds_until"))
    )
    change = F.when(F.col("load_date") == F.col("moved_on"), F.col("change")).otherwise(
        0
    )
    return daily_balances.select(
        "region", "load_date", change.alias("change"), "pending_orders", "pending_net"
    )


def late_arrivals(records: DataFrame) -> DataFrame:
    """Bucket records by arrival lag per UTC load date, showing how far back gold must be refreshed."""
    lag = F.datediff("load_date", "order_date")
    buckets = {
        "undated": lag.isNull(),
        "future_dated": lag < 0,
        "on_time": lag.between(0, 1),
        "late_within_week": lag.between(2, 7),
        "late_beyond_week": lag > 7,
    }
    counts = (
        once_each(records, "order_date")
        .groupBy(utc_date(INGESTED_AT).alias("load_date"), "order_date")
        .count()
    )
    return counts.groupBy("load_date").agg(
        F.sum("count").alias("record_count"),
        *(
            F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
            for name, condition in buckets.items()
        ),
        F.max(lag).alias("max_lag_days"),
        F.count("order_date").alias("dates_touched"),
    )


def load_calendar(
    records: DataFrame, hours: int = 6, lookback_days: int = 7
) -> DataFrame:
    """Count records per ``hours``-hour slot from the first load to the last, and flag volume anomalies.

    The baseline, ``usual_records``, is the median for the same slot on the preceding days. A slot is ``missing`` if
    it has no records, ``thin`` if it has under half the baseline, and ``swollen`` if it has over twice the baseline.
    """
    slot = F.col("slot")
    count = F.col("record_count")
    median = F.col("usual_records")
    slot_counts = materialize(
        once_each(records)
        .groupBy(period_number(INGESTED_AT, hours).alias("slot"))
        .count()
    )
    start, end = slot_counts.agg(F.min(slot), F.max(slot) + 1).collect()[0]
    slots = (
        records.sparkSession.range(start or 0, end or 0)
        .toDF("slot")
        .join(slot_counts, "slot", "left")
    )
    lookback_window = (
        Window.partitionBy(F.pmod(slot * hours, F.lit(24)))
        .orderBy(slot)
        .rowsBetween(-lookback_days, -1)
    )
    finding = (
        F.when(count == 0, "missing")
        .when(2 * count < median, "thin")
        .when(count > 2 * median, "swollen")
    )
    return (
        slots.withColumn("record_count", F.coalesce("count", F.lit(0)))
        .withColumn("usual_records", F.percentile(count, 0.5).over(lookback_window))
        .select(
            F.timestamp_seconds(slot * hours * 3600).alias("slot_start"),
            count,
            median,
            finding.alias("finding"),
        )
    )


def revenue_restatement(
    silver: DataFrame, records: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compare completed revenue per month and region as known before ``cutoff`` and after applying all ``records``.

    Neither silver snapshot is built. The extract is read once and each row is flagged with the snapshots it belongs to.
    """
    sale_columns = ["order_date", "region", "order_status", "net_amount"]
    record = F.struct(*RECORD_ORDER, *sale_columns)
    latest_records = materialize(
        filter_with_order_id(records)
        .groupBy("order_id")
        .agg(
            F.max(F.when(F.col(INGESTED_AT) < cutoff, record)).alias("then"),
            F.max(record).alias("now"),
        )
    )
    updated_orders = latest_records.select(
        "order_id", F.col("then").isNotNull().alias("replaced_then")
    )

    def flag_completed_sales(
        df: DataFrame, in_reported: Column, in_final: Column
    ) -> DataFrame:
        return filter_completed(df).select(
            *sale_columns, in_reported.alias("reported"), in_final.alias("final")
        )

    extract = silver.join(with_join_hint(updated_orders), "order_id", "left")
    flagged_sales = (
        flag_completed_sales(
            extract, ~F.col("replaced_then").eqNullSafe(True), F.isnull("replaced_then")
        )
        .unionByName(
            flag_completed_sales(
                latest_records.select("then.*"), F.lit(True), F.lit(False)
            )
        )
        .unionByName(
            flag_completed_sales(
                latest_records.select("now.*"), F.lit(False), F.lit(True)
            )
        )
    )
    in_reported = F.col("reported")
    in_final = F.col("final")
    return (
        flagged_sales.filter(in_reported | in_final)
        .groupBy(month_start("order_date").alias("order_month"), "region")
        .agg(
            F.count_if(in_reported).alias("reported_transactions"),
            F.count_if(in_final).alias("final_transactions"),
            total("net_amount", where=in_reported).alias("reported_net"),
            total("net_amount", where=in_final).alias("final_net"),
        )
        .withColumn("restated_by", F.col("final_net") - F.col("reported_net"))
    )
