"""Customer and product analytics, and models trained on the sales data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from oreline.models import forecast, segments
from oreline.models.recommendations import recommend
from oreline.models.return_risk import score_return_risk
from oreline.plans.dashboard import refresh_buyer_sketches
from oreline.queries import inputs
from oreline.queries.inputs import LATEST_EXTRACT, SILVER_SQL
from oreline.queries.sandbox import Sandbox
from oreline.reports import customers, product_affinity

# Train/test split: models are trained on earlier dates and evaluated from this date onward.
HELD_OUT_FROM = date(2024, 10, 1)


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by completed net revenue and add a running total."""
    return customers.customer_value(inputs.silver(spark, data_dir))


CUSTOMER_VALUE_SQL = f"""
SELECT *, row_number() OVER ranking AS rank_no, sum(net_revenue) OVER ranking AS running_net
FROM (
    SELECT customer_id, count(*) AS order_rows, count(*) FILTER (sold) AS completed_rows,
           count(*) FILTER (order_status = 'RETURNED') AS returned_rows,
           min(order_date) FILTER (sold) AS first_purchase, max(order_date) FILTER (sold) AS last_purchase,
           coalesce(sum(net_amount) FILTER (sold), 0) AS net_revenue
    FROM (SELECT *, order_status = 'COMPLETED' AS sold FROM ({SILVER_SQL})) WHERE customer_id IS NOT NULL GROUP BY ALL
)
WINDOW ranking AS (ORDER BY net_revenue DESC, customer_id)
"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention by first-purchase cohort."""
    return customers.cohort_retention(inputs.silver(spark, data_dir))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH purchases AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM ({SILVER_SQL}) WHERE order_status = 'COMPLETED' AND customer_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention,
       coalesce(sum(net_amount), 0) AS net_revenue
FROM purchases JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a buyer sketch per region and month, then use the sketches to estimate distinct buyers at three grains."""
    sketches = refresh_buyer_sketches(
        Sandbox.open(spark).schema, inputs.silver(spark, data_dir)
    )
    return customers.distinct_buyers(sketches.read())


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers that account for a large share of all orders."""
    return customers.find_heavy_hitter_customers(LATEST_EXTRACT.scan(spark, data_dir))


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(inputs.silver(spark, data_dir), as_of)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs frequently bought by the same customer on the same day."""
    return product_affinity.bought_together(inputs.silver(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_name) AS baskets
    FROM (SELECT DISTINCT customer_id, order_date, product_name FROM ({SILVER_SQL}) WHERE order_status = 'COMPLETED')
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product_name IS NOT NULL
), shop AS (SELECT count(DISTINCT (customer_id, order_date)) FROM items)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b, count(*) * (FROM shop) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b USING (customer_id, order_date) WHERE a.product_name < b.product_name
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 2 AND count(*) * 2000 >= (FROM shop)
"""


def sales_mix_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected order counts by month, region and category to reveal unusual combinations."""
    return product_affinity.expected_mix(inputs.gold(spark, data_dir))


def revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = HELD_OUT_FROM
) -> DataFrame:
    """Forecast four weeks of daily net revenue per region and category, alongside the holdout actuals."""
    return forecast.revenue_forecast(inputs.gold(spark, data_dir), cutoff)


def return_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = HELD_OUT_FROM
) -> DataFrame:
    """Train on orders before the cutoff and predict the return probability of each order on or after it."""
    return score_return_risk(inputs.silver(spark, data_dir), cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = HELD_OUT_FROM
) -> DataFrame:
    """Recommend five products per customer, using a model trained on purchases before the cutoff."""
    return recommend(inputs.silver(spark, data_dir), cutoff)
