"""Incremental jobs (upserts, backfills and history tables) and reports on deliveries."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oreline.plans.backfill import backfill_gold
from oreline.plans.compaction import MAX_FILE_ROWS, compact_batches
from oreline.plans.current_sales import CurrentSales
from oreline.plans.order_history import StatusHistory
from oreline.plans.star_schema import FACT_SALES, refresh_dimensions, refresh_star
from oreline.queries import inputs
from oreline.queries.inputs import (
    DELETIONS,
    DELIVERIES,
    GOLD_OF_SQL,
    GOLD_SQL,
    PREVIOUS_EXTRACT,
    PREVIOUS_GOLD_SQL,
    PREVIOUS_SILVER_SQL,
    RECORDS_SQL,
    SILVER_SQL,
)
from oreline.queries.layers import create_job_with_silver
from oreline.queries.sandbox import BATCHES, Sandbox
from oreline.reports import delivery_reports
from oreline.sales.layers import to_silver
from oreline.sales.tables import CLEAN_COLUMNS, GOLD, RAW_COLUMNS
from oreline.sources.layout import Partitioning
from oreline.sources.lineage import SOURCE_FILE
from oreline.streaming.layers import STREAMED_SILVER, STREAMED_SILVER_ORDER


def _delivery_batches(sandbox: Sandbox, data_dir: str, batches: int) -> list[DataFrame]:
    batch_dirs = sandbox.deal_batches(DELIVERIES.scan(sandbox.spark, data_dir), batches)
    return [
        sandbox.spark.read.schema(DELIVERIES.schema).parquet(batch_dir)
        for batch_dir in batch_dirs
    ]


def silver_upsert_orders(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Load silver from the extract, upsert the deliveries in batches, and return the final table."""
    sandbox = Sandbox.open(spark)
    sales = CurrentSales(sandbox.schema)
    sales.load_extract(to_silver(inputs.bronze(spark, data_dir)))
    for batch in _delivery_batches(sandbox, data_dir, batches):
        sales.merge(batch)
    return sales.silver.read().select(*CLEAN_COLUMNS, "record_id")


MERGED_OF_SQL = """
WITH latest AS (
    FROM ({records}) WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, record_id DESC) = 1
)
SELECT * EXCLUDE (_source_file_path, _ingested_at) FROM latest
UNION ALL SELECT *, NULL FROM ({silver}) ANTI JOIN latest USING (order_id)
"""
SILVER_UPSERT_ORDERS_SQL = MERGED_OF_SQL.format(records=RECORDS_SQL, silver=SILVER_SQL)


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Incrementally update the affected gold aggregates after each merge, then reconcile and return gold."""
    sandbox = Sandbox.open(spark)
    sales = CurrentSales(sandbox.schema)
    sales.load_extract(to_silver(inputs.bronze(spark, data_dir)))
    sales.refresh_gold()
    for batch in _delivery_batches(sandbox, data_dir, batches):
        sales.merge(batch)
        sales.refresh_gold()
    sales.reconcile()
    return sales.gold.read().select(GOLD.columns)


GOLD_INCREMENTAL_REFRESH_SQL = GOLD_OF_SQL.format(silver=SILVER_UPSERT_ORDERS_SQL)


def silver_apply_deletes(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Apply upserts and deletes to the silver and gold tables in batches, reconcile them, and return silver.

    A delete removes an order's rows ingested at or before its own ingestion time, whichever batch they arrive in.
    """
    sandbox = Sandbox.open(spark)
    sales = CurrentSales(sandbox.schema)
    deletions = DELETIONS.scan(spark, data_dir)
    sales.load_extract(to_silver(inputs.bronze(spark, data_dir)))
    sales.refresh_gold()
    for batch_index in range(batches):
        in_batch = F.pmod("_metadata.row_index", F.lit(batches)) == batch_index
        sales.merge(
            DELIVERIES.scan(spark, data_dir).filter(in_batch),
            deletions.filter(in_batch),
        )
        sales.refresh_gold()
    sales.reconcile()
    return sales.silver.read().select(*CLEAN_COLUMNS, "record_id")


SILVER_APPLY_DELETES_SQL = f"""
SELECT merged.* FROM ({SILVER_UPSERT_ORDERS_SQL}) merged
LEFT JOIN (SELECT DISTINCT record_id, _ingested_at FROM sales_deliveries) loaded USING (record_id)
WHERE NOT EXISTS (
    FROM sales_deletions deleted
    WHERE deleted.order_id = merged.order_id AND (loaded._ingested_at <= deleted._ingested_at) IS NOT FALSE
)
"""


def silver_compact_files(
    spark: SparkSession, data_dir: str, max_rows: int = MAX_FILE_ROWS
) -> DataFrame:
    """Write one batch partition per source file, compact by order date, and return rows with their data file paths."""
    by_source_file = Partitioning(
        STREAMED_SILVER.partitioning.field, lambda: F.xxhash64(SOURCE_FILE)
    )
    silver = Sandbox.open(spark).schema.table(
        STREAMED_SILVER.partitioned(by_source_file)
    )
    silver.replace(to_silver(DELIVERIES.scan(spark, data_dir).distinct()))
    compact_batches(silver, STREAMED_SILVER_ORDER, max_rows)
    return silver.read().withColumn("data_file", F.input_file_name())


def gold_backfill_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 12, 1),
    last: date = date(2024, 12, 31),
) -> DataFrame:
    """Publish gold from the previous extract, backfill a date range from the latest silver, and return gold."""
    job = create_job_with_silver(spark, data_dir, by_month=True)
    job.gold.replace(inputs.gold(spark, data_dir, PREVIOUS_EXTRACT))
    backfill_gold(job.gold, job.silver.scan(), first, last)
    return job.gold.read()


GOLD_BACKFILL_RANGE_SQL = f"""
FROM ({GOLD_SQL}) WHERE order_date BETWEEN '2024-12-01' AND '2024-12-31'
UNION ALL FROM ({PREVIOUS_GOLD_SQL}) WHERE (order_date BETWEEN '2024-12-01' AND '2024-12-31') IS NOT TRUE
"""


def revenue_restatement(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Compare monthly revenue as of the cutoff with the restated revenue after later deliveries."""
    return delivery_reports.revenue_restatement(
        inputs.silver(spark, data_dir), inputs.records(spark, data_dir), cutoff
    )


EARLY_RECORDS_SQL = (
    f"FROM ({RECORDS_SQL}) WHERE _ingested_at < TIMESTAMPTZ '2025-02-01 00:00:00+00'"
)
REVENUE_RESTATEMENT_SQL = f"""
SELECT date_trunc('month', order_date)::DATE AS order_month, region,
       count(*) FILTER (reported) AS reported_transactions, count(*) FILTER (NOT reported) AS final_transactions,
       coalesce(sum(net_amount) FILTER (reported), 0) AS reported_net,
       coalesce(sum(net_amount) FILTER (NOT reported), 0) AS final_net, final_net - reported_net AS restated_by
FROM (
    SELECT *, true AS reported FROM ({MERGED_OF_SQL.format(records=EARLY_RECORDS_SQL, silver=SILVER_SQL)})
    UNION ALL SELECT *, false FROM ({SILVER_UPSERT_ORDERS_SQL})
)
WHERE order_status = 'COMPLETED' GROUP BY 1, 2
"""


def order_status_history(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Build and return an SCD Type 2 order status history, processing the deliveries in batches."""
    sandbox = Sandbox.open(spark)
    status_history = StatusHistory(sandbox.schema)
    for batch in _delivery_batches(sandbox, data_dir, batches):
        status_history.add(to_silver(batch))
    return status_history.history.read()


ORDER_STATUS_HISTORY_SQL = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at, record_id) AS place,
           row_number() OVER (PARTITION BY order_id, order_status ORDER BY _ingested_at, record_id) AS place_in_status
    FROM ({RECORDS_SQL}) WHERE order_id IS NOT NULL
), versions AS (
    SELECT order_id, order_status, min(place) AS first_place, min(_ingested_at) AS valid_from, count(*) AS record_count
    FROM placed GROUP BY order_id, order_status, place - place_in_status
)
SELECT order_id, (row_number() OVER history)::INT AS version_no, order_status, valid_from,
       lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current, record_count
FROM versions WINDOW history AS (PARTITION BY order_id ORDER BY first_place)
"""


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and duration of order status transitions in the deliveries."""
    return delivery_reports.status_transitions(inputs.records(spark, data_dir))


ORDER_STATUS_TRANSITIONS_SQL = f"""
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
       avg(micros) / 3600e6 AS mean_hours, max(micros) / 3600e6 AS max_hours
FROM (
    SELECT order_id, lag(order_status) OVER records AS from_status, order_status AS to_status,
           epoch_us(_ingested_at) - lag(epoch_us(_ingested_at)) OVER records AS micros
    FROM ({RECORDS_SQL}) WHERE order_id IS NOT NULL AND order_status IS NOT NULL
    WINDOW records AS (PARTITION BY order_id ORDER BY _ingested_at, record_id)
)
WHERE from_status IS NOT NULL GROUP BY ALL
"""


def delivery_field_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-column change counts and net amount impact across order versions in the extract and deliveries."""
    return delivery_reports.field_corrections(
        inputs.silver(spark, data_dir), inputs.records(spark, data_dir)
    )


NET_OF_SQL = """coalesce(round(
    (quantity::DECIMAL(19,0) * {price})::DECIMAL(21,2) * (100 - previous.discount_pct)::DECIMAL(6,2) * 0.01, 2
), 0)"""
CHANGES_OF_SQL = "SELECT '{name}' AS column_name, * FROM successors WHERE {name} IS DISTINCT FROM previous.{name}"
DELIVERY_FIELD_CORRECTIONS_SQL = f"""
WITH states AS (
    FROM ({RECORDS_SQL}) UNION ALL BY NAME
    FROM ({SILVER_SQL}) QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in RAW_COLUMNS)}
    ) = 1
), successors AS (
    SELECT *, lag(states) OVER (PARTITION BY order_id ORDER BY _ingested_at NULLS FIRST, record_id) AS previous
    FROM states WHERE order_id IS NOT NULL QUALIFY previous IS NOT NULL
), changes AS (
    SELECT *, {NET_OF_SQL.format(price="previous.unit_price")} AS with_quantity,
           {NET_OF_SQL.format(price="unit_price")} AS with_price
    FROM ({" UNION ALL ".join(CHANGES_OF_SQL.format(name=name) for name in RAW_COLUMNS)})
)
SELECT column_name, count(*) AS changes, count(DISTINCT order_id) AS order_count,
       sum(CASE column_name WHEN 'quantity' THEN with_quantity - coalesce(previous.net_amount, 0)
                            WHEN 'unit_price' THEN with_price - with_quantity
                            WHEN 'discount_pct' THEN coalesce(net_amount, 0) - with_price ELSE 0 END) AS net_change
FROM changes GROUP BY ALL
"""


def pending_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the end-of-day count and value of pending orders per region, based on the deliveries."""
    return delivery_reports.pending_backlog(inputs.records(spark, data_dir))


PENDING_BACKLOG_BY_DAY_SQL = f"""
WITH spells AS (
    SELECT region, net_amount, make_timestamp(epoch_us(_ingested_at))::DATE AS since,
           lead(since) OVER (PARTITION BY order_id ORDER BY _ingested_at, record_id) AS ended
    FROM ({RECORDS_SQL}) WHERE order_id IS NOT NULL QUALIFY order_status = 'PENDING'
), days(region, load_date) AS (
    SELECT region, unnest(generate_series(
        min(since), (SELECT make_timestamp(epoch_us(max(_ingested_at))) FROM sales_deliveries), INTERVAL 1 DAY
    ))::DATE
    FROM spells GROUP BY region
)
SELECT days.*, count(*) FILTER (since = load_date) - count(*) FILTER (ended = load_date) AS change,
       count(*) FILTER (ended IS NULL OR ended > load_date) AS pending_orders,
       coalesce(sum(net_amount) FILTER (ended IS NULL OR ended > load_date), 0) AS pending_net
FROM days JOIN spells ON spells.region IS NOT DISTINCT FROM days.region AND since <= load_date
GROUP BY days.region, load_date
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag between order date and ingestion for each load date."""
    return delivery_reports.late_arrivals(inputs.records(spark, data_dir))


LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT load_date, count(*) AS record_count, count(*) FILTER (age IS NULL) AS undated,
       count(*) FILTER (age < 0) AS future_dated, count(*) FILTER (age IN (0, 1)) AS on_time,
       count(*) FILTER (age BETWEEN 2 AND 7) AS late_within_week, count(*) FILTER (age > 7) AS late_beyond_week,
       max(age)::INT AS max_lag_days, count(DISTINCT order_date) AS dates_touched
FROM (
    SELECT order_date, make_timestamp(epoch_us(_ingested_at))::DATE AS load_date, load_date - order_date AS age
    FROM ({RECORDS_SQL})
)
GROUP BY ALL
"""


def delivery_load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per six-hour window and flag missing loads and volume anomalies."""
    return delivery_reports.load_calendar(inputs.records(spark, data_dir))


DELIVERY_LOAD_CALENDAR_SQL = """
WITH loaded AS (SELECT time_bucket(INTERVAL 6 HOURS, _ingested_at) AS slot_start, record_id FROM sales_deliveries)
SELECT slot_start, count(DISTINCT record_id) AS record_count,
       median(record_count) OVER (
           PARTITION BY hour(slot_start) ORDER BY slot_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
       ) AS usual_records,
       CASE WHEN record_count = 0 THEN 'missing' WHEN record_count < usual_records / 2 THEN 'thin'
            WHEN record_count > usual_records * 2 THEN 'swollen' END AS finding
FROM (SELECT unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 6 HOURS)) AS slot_start FROM loaded)
LEFT JOIN loaded USING (slot_start) GROUP BY slot_start
"""


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the dimensions from the previous extract, refresh from the latest one, and return the fact table."""
    job = create_job_with_silver(spark, data_dir)
    refresh_dimensions(job.schema, inputs.silver(spark, data_dir, PREVIOUS_EXTRACT))
    return refresh_star(job.schema, job.silver.read()).read()


KEYS_OF_SQL = """
SELECT {identifier}, row_number() OVER (ORDER BY min(load_no), {identifier}) AS {key}
FROM loads WHERE {identifier} IS NOT NULL GROUP BY {identifier}
"""
SALES_STAR_SCHEMA_SQL = f"""
WITH loads AS (SELECT 1 AS load_no, * FROM ({PREVIOUS_SILVER_SQL}) UNION ALL SELECT 2, * FROM ({SILVER_SQL}))
SELECT {", ".join(FACT_SALES.columns)} FROM (FROM loads WHERE load_no = 2)
LEFT JOIN ({KEYS_OF_SQL.format(identifier="customer_id", key="customer_key")}) USING (customer_id)
LEFT JOIN ({KEYS_OF_SQL.format(identifier="product_name", key="product_key")}) USING (product_name)
"""
