"""Streaming queries that replay a dataset in batches, restarting the job between batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oreline.operators.ranking import add_global_rank
from oreline.queries.inputs import (
    DELIVERIES,
    GOLD_SQL,
    LANDING_FILES,
    LATEST_EXTRACT,
    RECORDS_SQL,
)
from oreline.queries.landing import BRONZE_INGEST_FOLDER_SQL, to_archived_records
from oreline.queries.sandbox import BATCHES, Sandbox
from oreline.sources.archive import restore_files
from oreline.sources.datasets import Dataset
from oreline.sources.warehouse import Schema
from oreline.streaming.layers import (
    bronze_stream,
    gold_stream,
    quality_stream,
    silver_stream,
)
from oreline.streaming.order_state import order_state_stream
from oreline.streaming.overdue import overdue_stream
from oreline.streaming.returns import returns_stream
from oreline.streaming.runtime import (
    StreamJob,
    create_file_stream_reader,
    read_text_stream,
)


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    batches: int,
    stream: Callable[[DataFrame, Schema], StreamJob],
    source: Dataset = DELIVERIES,
) -> DataFrame:
    sandbox = Sandbox.open(spark)
    sandbox.deal_batches(source.spread(spark, data_dir), batches)
    job = stream(
        create_file_stream_reader(spark).schema(source.schema).parquet(sandbox.inbox()),
        sandbox.schema,
    )
    return sandbox.replay(
        job, state_partitions=source.state_partitions(spark, data_dir)
    )


def stream_bronze_files(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Replay archived files into a watched folder in arrival order and append each to bronze exactly once."""
    sandbox = Sandbox.open(spark)
    archive = LANDING_FILES.scan(spark, data_dir)
    arrivals = archive.select(
        F.struct(F.unix_micros("landed_at").alias("micros"), "file_path").alias(
            "arrival"
        )
    )
    ranked = add_global_rank(arrivals, [F.col("arrival")])
    n_files = ranked.count()
    bounds = ranked.filter(
        F.col("rank_no").isin([n_files * i // batches for i in range(1, batches)])
    ).collect()
    micros = F.unix_micros("landed_at")
    path = F.col("file_path")
    bound_checks = (
        (micros > end.micros) | (micros == end.micros) & (path > end.file_path)
        for end, _ in bounds
    )
    batch = sum((is_after.cast("int") for is_after in bound_checks), F.lit(0))
    restore_files(archive.withColumn("batch", batch), sandbox.staging, "batch")
    return to_archived_records(
        sandbox.replay(
            bronze_stream(read_text_stream(spark, sandbox.inbox()), sandbox.schema)
        )
    )


STREAM_BRONZE_FILES_SQL = BRONZE_INGEST_FOLDER_SQL


def stream_silver_records(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Clean incoming delivery records and append each to silver exactly once."""
    return _replay_stream(spark, data_dir, batches, silver_stream)


STREAM_SILVER_RECORDS_SQL = (
    f"SELECT record_id, * EXCLUDE (record_id) FROM ({RECORDS_SQL})"
)


def stream_gold_summary(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Incrementally update the daily summary from a stream of raw extract rows."""
    return _replay_stream(spark, data_dir, batches, gold_stream, LATEST_EXTRACT)


STREAM_GOLD_SUMMARY_SQL = GOLD_SQL


def stream_order_state(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Maintain the current state of each order from a stream of delivery records."""
    return _replay_stream(spark, data_dir, batches, order_state_stream)


STREAM_ORDER_STATE_SQL = f"""
SELECT order_id, order_status, net_amount, record_id AS last_record_id, min(_ingested_at) OVER whole AS first_seen,
       _ingested_at AS last_seen, count(*) OVER whole AS record_count,
       bool_or(order_status IS NOT DISTINCT FROM 'COMPLETED') OVER whole AS ever_completed
FROM ({RECORDS_SQL}) WHERE order_id IS NOT NULL
WINDOW whole AS (PARTITION BY order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, record_id DESC) = 1
"""


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Track null keys and invalid values per load date as records arrive."""
    return _replay_stream(spark, data_dir, batches, quality_stream)


STREAM_QUALITY_MONITOR_SQL = f"""
SELECT make_timestamp(epoch_us(_ingested_at))::DATE AS load_date, count(*) AS record_count,
       3 * count(*) - count(order_id) - count(order_date) - count(net_amount) AS key_nulls,
       count(*) FILTER (quantity <= 0 OR unit_price <= 0 OR discount_pct NOT BETWEEN 0 AND 100 OR net_amount < 0)
           AS invalid_records,
       key_nulls = 0 AS passed
FROM ({RECORDS_SQL}) GROUP BY 1
"""


def stream_overdue_pending(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Maintain alerts for orders that are still pending a week after their first pending record."""
    return _replay_stream(spark, data_dir, batches, overdue_stream)


STREAM_OVERDUE_PENDING_SQL = f"""
WITH records AS ({RECORDS_SQL}), pending AS (
    SELECT *, _ingested_at + INTERVAL 168 HOURS AS due_at
    FROM records WHERE order_status = 'PENDING' AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at, record_id) = 1
)
SELECT order_id, customer_id, net_amount, _ingested_at AS pending_since, due_at
FROM pending p
WHERE due_at < (SELECT max(_ingested_at) FROM records) AND NOT EXISTS (
    FROM records r
    WHERE r.order_id = p.order_id AND r.order_status IN ('COMPLETED', 'CANCELLED', 'RETURNED')
        AND (r._ingested_at, r.record_id) > (p._ingested_at, p.record_id) AND r._ingested_at <= p.due_at
)
"""


def stream_returns_matched(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Match each incoming return to the completed record it reverses."""
    return _replay_stream(spark, data_dir, batches, returns_stream)


STREAM_RETURNS_MATCHED_SQL = f"""
WITH records AS ({RECORDS_SQL})
SELECT r.record_id AS return_record_id, r.order_id, r._ingested_at AS returned_at,
       c.record_id AS completed_record_id, c._ingested_at AS completed_at, c.net_amount AS reversed_net
FROM records r LEFT JOIN records c
    ON c.order_id = r.order_id AND c.order_status = 'COMPLETED'
    AND (c._ingested_at, c.record_id) < (r._ingested_at, r.record_id)
    AND c._ingested_at + INTERVAL 720 HOURS >= r._ingested_at
WHERE r.order_status = 'RETURNED'
QUALIFY row_number() OVER (PARTITION BY r.record_id ORDER BY c._ingested_at DESC, c.record_id DESC) = 1
"""
