"""Input datasets in a data directory, and the layers derived from them without being materialized."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oreline.sales.layers import to_gold, to_silver
from oreline.sales.tables import DELETION_SCHEMA, DELIVERY_SCHEMA, EXTRACT_SCHEMA
from oreline.sources.datasets import Dataset
from oreline.sources.lineage import RESCUED, with_lineage

LATEST_EXTRACT = Dataset("sales_transactions", EXTRACT_SCHEMA)
PREVIOUS_EXTRACT = Dataset("sales_previous_extract", EXTRACT_SCHEMA)
DELIVERIES = Dataset("sales_deliveries", DELIVERY_SCHEMA)
DELETIONS = Dataset("sales_deletions", DELETION_SCHEMA)
LANDING_FILES = Dataset(
    "landing_files", "file_path string, landed_at timestamp, csv_text string"
)
JOB_ENVIRONMENTS = Dataset(
    "job_environments",
    "env_name string, param_catalog string, param_schema string, param_volume_path string, config_json string",
)


def bronze(
    spark: SparkSession, data_dir: str, extract: Dataset = LATEST_EXTRACT
) -> DataFrame:
    """Read an extract as bronze, using its Parquet file paths for lineage."""
    return with_lineage(extract.spread(spark, data_dir)).withColumn(
        RESCUED, F.lit(None).cast("string")
    )


def silver(
    spark: SparkSession, data_dir: str, extract: Dataset = LATEST_EXTRACT
) -> DataFrame:
    """Return the cleaned rows of an extract, without lineage columns."""
    return to_silver(extract.scan(spark, data_dir))


def gold(
    spark: SparkSession, data_dir: str, extract: Dataset = LATEST_EXTRACT
) -> DataFrame:
    """Return the gold aggregates for an extract."""
    return to_gold(silver(spark, data_dir, extract))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records delivered after the latest extract, including redelivered duplicates."""
    return to_silver(DELIVERIES.scan(spark, data_dir))


SILVER_OF_SQL = r"""
SELECT order_id, order_date, customer_id, product_name, category, quantity, unit_price, discount_pct,
       payment_method, region, order_status,
       (quantity::DECIMAL(19,0) * unit_price)::DECIMAL(21,2) AS gross_amount,
       round(gross_amount * (100 - discount_pct)::DECIMAL(6,2) * 0.01, 2)::DECIMAL(27,2) AS net_amount{carried}
FROM (
    SELECT * REPLACE (
        CASE WHEN day.y > '0000' THEN try_cast(
            concat_ws('-', day.y, coalesce(nullif(day.m, ''), '1'), coalesce(nullif(day.d, ''), '1')) AS DATE
        ) END AS order_date,
        CASE WHEN regexp_full_match(quantity, '[\s\v]*[+-]?\d+[\s\v]*')
             THEN try_cast(quantity AS INTEGER) END AS quantity,
        CASE WHEN regexp_full_match(unit_price, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
             THEN try_cast(unit_price AS DECIMAL(10,2)) END AS unit_price,
        CASE WHEN regexp_full_match(discount_pct, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
             THEN try_cast(discount_pct AS DECIMAL(5,2)) END AS discount_pct,
        trim(product_name, ' ') AS product_name,
        trim(category, ' ') AS category,
        trim(payment_method, ' ') AS payment_method,
        trim(region, ' ') AS region,
        upper(replace(trim(order_status, ' '), 'ß', 'SS')) AS order_status
    )
    FROM (
        SELECT *, regexp_extract(
            order_date, '(?s)^[\s\v]*(\d\d\d\d)(?:-(\d\d?)(?:-(\d\d?)(?:[T ].*)?)?)?[\s\v]*$', ['y', 'm', 'd']
        ) AS day
        FROM {bronze}
    )
)
"""

# Mean rounded to the cent. Computed in integer millionths because DuckDB divides decimals as doubles.
MEAN_OF_SQL = """(
    sign({total}) * (((20000 * abs(100 * {total})::HUGEINT + {count}) // nullif(2 * {count}, 0) + 5000) // 10000)
)::DECIMAL(30,0) * 0.01"""

GOLD_OF_SQL = f"""
SELECT order_date, region, category, count(*) AS total_transactions, sum(quantity)::BIGINT AS total_units_sold,
       sum(gross_amount)::DECIMAL(31,2) AS total_gross_revenue, sum(net_amount)::DECIMAL(37,2) AS total_net_revenue,
       {MEAN_OF_SQL.format(total="sum(net_amount)", count="count(net_amount)")} AS avg_transaction_value
FROM ({{silver}}) WHERE order_status = 'COMPLETED' GROUP BY order_date, region, category
"""

SILVER_SQL = SILVER_OF_SQL.format(bronze=LATEST_EXTRACT.name, carried="")
PREVIOUS_SILVER_SQL = SILVER_OF_SQL.format(bronze=PREVIOUS_EXTRACT.name, carried="")
GOLD_SQL = GOLD_OF_SQL.format(silver=SILVER_SQL)
PREVIOUS_GOLD_SQL = GOLD_OF_SQL.format(silver=PREVIOUS_SILVER_SQL)
RECORDS_SQL = SILVER_OF_SQL.format(
    bronze=f"(SELECT DISTINCT * FROM {DELIVERIES.name})",
    carried=", record_id, _source_file_path, _ingested_at",
)
