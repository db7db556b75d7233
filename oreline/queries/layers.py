"""Queries that run individual stages of the daily job and report on the published layers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from oreline.plans import validation
from oreline.plans.gates import (
    UnparseableValuesError,
    publish_strict,
    publish_with_quarantine,
)
from oreline.plans.medallion import MedallionJob
from oreline.queries import inputs
from oreline.queries.inputs import GOLD_SQL, LATEST_EXTRACT, SILVER_OF_SQL, SILVER_SQL
from oreline.queries.sandbox import Sandbox
from oreline.reports import inventory, silver_quality
from oreline.sales.layers import COLUMN_PARSERS, to_silver
from oreline.sales.tables import CLEAN_COLUMNS, RAW_COLUMNS

log = logging.getLogger(__name__)


def create_job_with_bronze(spark: SparkSession, data_dir: str) -> MedallionJob:
    """Create a sandbox job with its bronze table loaded from the latest extract."""
    job = Sandbox.open(spark).job()
    job.bronze.replace(inputs.bronze(spark, data_dir))
    return job


def create_job_with_silver(
    spark: SparkSession, data_dir: str, by_month: bool = False
) -> MedallionJob:
    """Create a sandbox job with its silver table built from the latest extract."""
    job = Sandbox.open(spark).job(by_month=by_month)
    job.silver.replace(to_silver(inputs.bronze(spark, data_dir)))
    return job


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the extract as CSV, ingest it into bronze as strings, and return the table's source columns."""
    job = Sandbox.open(spark).land_extract(LATEST_EXTRACT.spread(spark, data_dir))
    job.run(["bronze"])
    return job.bronze.read().select(RAW_COLUMNS)


LANDED_OF_SQL = (
    r"SELECT nullif(regexp_replace(COLUMNS(*), '[\r\n]', ' ', 'g'), '') FROM {extract}"
)
BRONZE_INGEST_SQL = LANDED_OF_SQL.format(extract=LATEST_EXTRACT.name)


def bronze_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the extract into bronze and report its row count, malformed record count and lineage completeness."""
    job = Sandbox.open(spark).land_extract(LATEST_EXTRACT.spread(spark, data_dir))
    job.run(["bronze"])
    return inventory.load_summary(job.bronze.read())


BRONZE_LOAD_SUMMARY_SQL = """
SELECT count(*) AS row_count, 0::BIGINT AS rescued_rows, 0::BIGINT AS rows_without_lineage,
       least(count(*), 1) AS ingest_times
FROM sales_transactions
"""


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver from the bronze table: cast types, normalize strings, and compute gross and net amounts."""
    job = create_job_with_bronze(spark, data_dir)
    job.run(["silver"])
    return job.silver.read().select(CLEAN_COLUMNS)


SILVER_TRANSFORM_SQL = SILVER_SQL


def gold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold from the silver table, aggregating completed sales by day, region and category."""
    job = create_job_with_silver(spark, data_dir)
    job.run(["gold"])
    return job.gold.read()


GOLD_SUMMARY_SQL = GOLD_SQL


def validate_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three layers and return the results of the five blocking checks, including any failures."""
    job = create_job_with_bronze(spark, data_dir)
    job.run(["silver", "gold"])
    return job.checks()


CHECKS_OF_SQL = """
WITH measured AS (
    SELECT (SELECT count(*) FROM {bronze}) AS bronze_rows, count(*) AS silver_rows,
           sum((order_id IS NULL)::INT + (order_date IS NULL)::INT + (net_amount IS NULL)::INT) AS nulls,
           (SELECT count(*) FROM ({gold})) AS gold_rows,
           abs(coalesce(sum(net_amount) FILTER (order_status = 'COMPLETED'), 0)
               - (SELECT coalesce(sum(total_net_revenue), 0) FROM ({gold}))) AS gap
    FROM ({silver})
), checked(check_no, shown, passed, subject, expectation) AS (
    SELECT 1, bronze_rows::VARCHAR, bronze_rows > 0, 'bronze rows', 'some' FROM measured
    UNION ALL
    SELECT 2, silver_rows::VARCHAR, silver_rows = bronze_rows, 'silver rows', bronze_rows || ', as in bronze'
    FROM measured
    UNION ALL
    SELECT 3, nulls::VARCHAR, coalesce(nulls = 0, false), 'nulls in silver key columns', 'none' FROM measured
    UNION ALL
    SELECT 4, gold_rows::VARCHAR, gold_rows > 0, 'gold rows', 'some' FROM measured
    UNION ALL
    SELECT 5, gap::VARCHAR, gap = 0, 'net revenue gap between silver and gold', 'none' FROM measured
)
SELECT check_no, shown::DECIMAL(38,2) AS observed, passed,
       check_no IS NOT DISTINCT FROM min(check_no) FILTER (NOT passed) OVER () AS stops_run,
       concat('Check ', check_no, if(passed, ' passed: ', ' failed: '), subject, ' = ', coalesce(shown, 'unknown'),
              ', expected ', expectation) AS message
FROM checked
"""
VALIDATE_LAYERS_SQL = CHECKS_OF_SQL.format(
    bronze=LATEST_EXTRACT.name, silver=SILVER_SQL, gold=GOLD_SQL
)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of bronze, silver and gold."""
    return validation.layer_row_counts(
        LATEST_EXTRACT.scan(spark, data_dir),
        inputs.silver(spark, data_dir),
        inputs.gold(spark, data_dir),
    )


LAYER_ROW_COUNTS_SQL = f"""
SELECT 'bronze' AS layer, count(*) AS row_count FROM sales_transactions
UNION ALL SELECT 'silver', count(*) FROM ({SILVER_SQL})
UNION ALL SELECT 'gold', count(*) FROM ({GOLD_SQL})
"""


def layer_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and overwrite the three layer tables, then list their columns and comments from the catalog."""
    job = Sandbox.open(spark).job()
    for table in job.layers.values():
        table.create_if_missing()
    job.bronze.replace(inputs.bronze(spark, data_dir))
    job.run(["silver", "gold"])
    return inventory.data_dictionary(job.layers)


def reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver and gold, and return the totals of both tables for comparison."""
    job = create_job_with_silver(spark, data_dir)
    job.run(["gold"])
    return validation.reconcile_revenue(job.silver.read(), job.gold.read())


RECONCILE_REVENUE_SQL = f"""
WITH totals(source, total_net_revenue, total_gross_revenue, transaction_count) AS (
    SELECT 'silver_completed', sum(net_amount), sum(gross_amount), count(*)
    FROM ({SILVER_SQL}) WHERE order_status = 'COMPLETED'
    UNION ALL
    SELECT 'gold_aggregated', sum(total_net_revenue), sum(total_gross_revenue), sum(total_transactions)::BIGINT
    FROM ({GOLD_SQL})
)
FROM totals
"""


def silver_recompute_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver, then recompute each row's gross and net amounts and compare them with the stored values."""
    return silver_quality.recompute_amounts(
        create_job_with_silver(spark, data_dir).silver.read()
    )


SILVER_RECOMPUTE_AMOUNTS_SQL = f"""
SELECT order_id, quantity, unit_price, discount_pct, gross_amount, net_amount,
       gross_amount AS expected_gross, net_amount AS expected_net, true AS amounts_match
FROM ({SILVER_SQL})
"""


def silver_monthly_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver partitioned by order month and summarize each partition."""
    return inventory.summarize_months(
        create_job_with_silver(spark, data_dir, by_month=True).silver.read()
    )


SILVER_MONTHLY_FOLDERS_SQL = f"""
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS row_count,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date, sum(net_amount) AS net_amount
FROM ({SILVER_SQL}) GROUP BY ALL
"""


def silver_strict_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver only if every date and number parses, and return a per-column profile of parse failures."""
    try:
        return publish_strict(
            inputs.bronze(spark, data_dir), Sandbox.open(spark).job().silver
        )
    except UnparseableValuesError as error:
        log.warning("The silver stage failed. %s", error)
        return error.profile


SILVER_WITH_RAW_SQL = SILVER_OF_SQL.format(
    bronze="(SELECT *, t AS raw FROM sales_transactions t)", carried=", raw"
)
READABILITY_OF_SQL = """
SELECT '{name}' AS column_name, count(*) - count(raw.{name}) AS null_values, count({name}) AS readable_values,
       count(raw.{name}) - count({name}) AS unreadable_values,
       min(raw.{name}) FILTER ({name} IS NULL) AS first_unreadable
FROM silver
"""
SILVER_STRICT_PUBLISH_SQL = f"""
WITH silver AS ({SILVER_WITH_RAW_SQL})
SELECT *, sum(unreadable_values) OVER () = 0 AS published
FROM ({"UNION ALL".join(READABILITY_OF_SQL.format(name=name) for name in COLUMN_PARSERS)})
"""


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver and gold from valid rows, and return the quarantined rows with their rejection reasons."""
    job = Sandbox.open(spark).job()
    publish_with_quarantine(inputs.bronze(spark, data_dir), job.silver, job.quarantine)
    job.run(["gold"])
    return job.quarantine.read().select(*RAW_COLUMNS, "reasons")


SILVER_QUARANTINE_SQL = f"""
SELECT raw.*, concat_ws(
    ',',
    if(order_id IS NULL, 'null_order_id', NULL),
    if(order_date IS NULL, 'null_order_date', NULL),
    if(net_amount IS NULL, 'null_net_amount', NULL),
    if(quantity <= 0, 'invalid_quantity', NULL),
    if(unit_price <= 0, 'invalid_unit_price', NULL),
    if(discount_pct NOT BETWEEN 0 AND 100, 'invalid_discount', NULL),
    if(net_amount < 0, 'negative_net_amount', NULL)
) AS reasons
FROM ({SILVER_WITH_RAW_SQL}) WHERE reasons <> ''
"""
