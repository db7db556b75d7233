"""Revenue reports from gold and silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oreline.plans.dashboard import refresh_dashboard
from oreline.queries import inputs
from oreline.queries.inputs import (
    GOLD_SQL,
    MEAN_OF_SQL,
    PREVIOUS_EXTRACT,
    PREVIOUS_GOLD_SQL,
    SILVER_SQL,
)
from oreline.queries.layers import create_job_with_silver
from oreline.reports import gold_reports, sales_reports
from oreline.sales.rules import PAYMENT_METHODS


def gold_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct dates, regions and categories in gold."""
    return gold_reports.cardinality(inputs.gold(spark, data_dir))


GOLD_CARDINALITY_SQL = f"""
FROM (SELECT count(*), count(DISTINCT COLUMNS(['order_date', 'region', 'category'])) FROM ({GOLD_SQL}))
    AS counted(gold_rows, distinct_dates, distinct_regions, distinct_categories)
"""


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all regions by net revenue from completed orders."""
    return gold_reports.revenue_ranking(inputs.gold(spark, data_dir), "region")


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by net revenue from completed orders."""
    return gold_reports.revenue_ranking(inputs.gold(spark, data_dir), "category")


RANKING_OF_SQL = """
SELECT {key}, sum(net_amount) AS net_revenue, count(*) AS transactions, sum(quantity)::BIGINT AS units_sold,
       row_number() OVER (ORDER BY sum(net_amount) DESC NULLS LAST, {key} NULLS LAST)::INT AS rank_no
FROM ({silver}) WHERE order_status = 'COMPLETED' GROUP BY {key}
"""
TOP_REGIONS_SQL = RANKING_OF_SQL.format(key="region", silver=SILVER_SQL)
TOP_CATEGORIES_SQL = RANKING_OF_SQL.format(key="category", silver=SILVER_SQL)


def gold_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for every combination of month, region and category."""
    return gold_reports.cube(inputs.gold(spark, data_dir))


GOLD_CUBE_SQL = f"""
SELECT grouping(order_month) = 0 AS by_month, grouping(region) = 0 AS by_region, grouping(category) = 0 AS by_category,
       order_month, region, category, count(*) AS transactions, sum(quantity)::BIGINT AS units_sold,
       sum(gross_amount) AS gross_revenue, sum(net_amount) AS net_revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM ({SILVER_SQL}))
WHERE order_status = 'COMPLETED' GROUP BY CUBE (order_month, region, category) HAVING count(*) > 0
"""


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in each region's monthly net revenue."""
    return gold_reports.monthly_growth(inputs.gold(spark, data_dir))


MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH monthly AS (
    SELECT region, date_trunc('month', order_date)::DATE AS order_month, sum(total_net_revenue) AS net_revenue
    FROM ({GOLD_SQL}) WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT now.*, m.net_revenue AS previous_month_net, y.net_revenue AS previous_year_net,
       CASE WHEN m.net_revenue > 0 THEN (now.net_revenue - m.net_revenue) / m.net_revenue END AS month_growth,
       CASE WHEN y.net_revenue > 0 THEN (now.net_revenue - y.net_revenue) / y.net_revenue END AS year_growth
FROM monthly now
LEFT JOIN monthly m ON m.region IS NOT DISTINCT FROM now.region AND m.order_month + INTERVAL 1 MONTH = now.order_month
LEFT JOIN monthly y ON y.region IS NOT DISTINCT FROM now.region AND y.order_month + INTERVAL 1 YEAR = now.order_month
"""


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-day, 28-day and year-to-date net revenue for each gold row with a non-null date."""
    return gold_reports.rolling_revenue(inputs.gold(spark, data_dir))


ROLLING_REVENUE_SQL = f"""
SELECT *, sum(net_revenue) OVER (series RANGE INTERVAL 6 DAYS PRECEDING) AS net_7_days,
       sum(net_revenue) OVER (series RANGE INTERVAL 27 DAYS PRECEDING) AS net_28_days,
       sum(net_revenue) OVER (PARTITION BY region, category, year(order_date) ORDER BY order_date) AS net_year_to_date
FROM (SELECT order_date, region, category, coalesce(total_net_revenue, 0) AS net_revenue FROM ({GOLD_SQL}))
WHERE order_date IS NOT NULL
WINDOW series AS (PARTITION BY region, category ORDER BY order_date)
"""


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a region's revenue is an outlier against its trailing four-week baseline."""
    return gold_reports.revenue_anomalies(inputs.gold(spark, data_dir))


DAILY_REVENUE_ANOMALIES_SQL = f"""
WITH daily AS (
    SELECT region, order_date, coalesce(sum(total_net_revenue), 0) AS net_revenue FROM ({GOLD_SQL}) GROUP BY ALL
)
SELECT today.*, avg(past.net_revenue) AS baseline_mean, stddev_samp(past.net_revenue) AS baseline_stddev,
       (today.net_revenue - baseline_mean) / baseline_stddev AS z_score
FROM daily today JOIN daily past ON past.region = today.region AND today.order_date - past.order_date BETWEEN 1 AND 28
GROUP BY today.region, today.order_date, today.net_revenue
HAVING count(*) >= 14 AND count(DISTINCT past.net_revenue) > 1 AND abs(z_score) > 3
"""


def gold_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a region has no completed sales, which may indicate missing data."""
    return gold_reports.missing_days(inputs.gold(spark, data_dir))


GOLD_MISSING_DAYS_SQL = f"""
SELECT region, order_date + 1 AS gap_start,
       lead(order_date) OVER (PARTITION BY region ORDER BY order_date) - 1 AS gap_end,
       (gap_end - order_date)::INT AS missing_days
FROM (SELECT DISTINCT region, order_date FROM ({GOLD_SQL}) WHERE region IS NOT NULL AND order_date IS NOT NULL)
QUALIFY missing_days > 0
"""


def reconcile_stale_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold rows that explain a revenue mismatch between the previous run and the latest extract."""
    return gold_reports.diff_gold_tables(
        inputs.gold(spark, data_dir, PREVIOUS_EXTRACT), inputs.gold(spark, data_dir)
    )


RECONCILE_STALE_GOLD_SQL = f"""
SELECT coalesce(s.order_date, f.order_date) AS order_date, coalesce(s.region, f.region) AS region,
       coalesce(s.category, f.category) AS category,
       CASE WHEN s.total_transactions IS NULL THEN 'missing' WHEN f.total_transactions IS NULL THEN 'obsolete'
            ELSE 'changed' END AS finding,
       s.total_transactions AS stored_transactions, f.total_transactions AS fresh_transactions,
       s.total_net_revenue AS stored_net, f.total_net_revenue AS fresh_net,
       coalesce(fresh_net, 0) - coalesce(stored_net, 0) AS net_difference
FROM ({PREVIOUS_GOLD_SQL}) s FULL JOIN ({GOLD_SQL}) f
    ON s.order_date IS NOT DISTINCT FROM f.order_date AND s.region IS NOT DISTINCT FROM f.region
    AND s.category IS NOT DISTINCT FROM f.category
WHERE s.total_transactions IS DISTINCT FROM f.total_transactions
    OR s.total_units_sold IS DISTINCT FROM f.total_units_sold
    OR s.total_gross_revenue IS DISTINCT FROM f.total_gross_revenue
    OR s.total_net_revenue IS DISTINCT FROM f.total_net_revenue
"""


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly revenue bridge from total gross order value to net revenue in gold."""
    return sales_reports.revenue_bridge(inputs.silver(spark, data_dir))


REVENUE_BRIDGE_SQL = f"""
SELECT date_trunc('month', order_date)::DATE AS order_month,
       coalesce(sum(gross_amount), 0) AS gross_ordered,
       coalesce(sum(gross_amount) FILTER (NOT sold), 0) AS gross_excluded,
       coalesce(sum(gross_amount) FILTER (sold IS NULL), 0) AS gross_no_status,
       coalesce(sum(gross_amount) FILTER (sold AND net_amount IS NULL), 0) AS gross_without_net,
       coalesce(sum(gross_amount - net_amount) FILTER (sold), 0) AS discounts,
       coalesce(sum(net_amount) FILTER (sold), 0) AS net_revenue
FROM (SELECT *, order_status = 'COMPLETED' AS sold FROM ({SILVER_SQL})) GROUP BY ALL
"""


def revenue_price_volume_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's yearly net revenue change into volume, price, product mix and credit effects."""
    return sales_reports.price_volume_mix(inputs.silver(spark, data_dir))


REVENUE_PRICE_VOLUME_MIX_SQL = f"""
WITH yearly AS (
    SELECT (category, product_name) AS product, year(order_date)::INT AS order_year, true AS in_gold,
           sum(quantity) FILTER (quantity > 0 AND net_amount IS NOT NULL)::BIGINT AS units,
           sum(net_amount) FILTER (quantity > 0) AS net, sum(net_amount) AS revenue
    FROM ({SILVER_SQL}) WHERE order_status = 'COMPLETED' GROUP BY 1, 2
), earlier AS (
    SELECT product, order_year + 1 AS order_year, units AS old_units, net AS old_net, revenue AS old_revenue,
           {MEAN_OF_SQL.format(total="net", count="units")} AS old_price
    FROM yearly WHERE order_year IS NOT NULL
)
SELECT product[1] AS category, order_year, coalesce(sum(old_revenue), 0) AS previous_net,
       coalesce(sum((units - old_units) * old_price), 0) AS volume_effect,
       coalesce(sum(net - old_net), 0) - volume_effect AS price_effect,
       coalesce(sum(net) FILTER (old_net IS NULL), 0) AS new_products,
       coalesce(sum(-old_net) FILTER (net IS NULL), 0) AS lost_products,
       coalesce(sum(revenue), 0) - previous_net - volume_effect - price_effect - new_products - lost_products
           AS credit_effect,
       sum(revenue) AS net_revenue
FROM yearly FULL JOIN earlier USING (product, order_year) GROUP BY 1, 2 HAVING bool_or(in_gold)
"""


def top_products(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the top products in each region and category by net revenue from completed orders."""
    return sales_reports.top_products(inputs.silver(spark, data_dir), limit)


TOP_PRODUCTS_SQL = f"""
SELECT region, category,
       row_number() OVER (PARTITION BY region, category ORDER BY sum(net_amount) DESC NULLS LAST, product_name)::INT
           AS rank_no,
       product_name, count(*) AS transactions, sum(quantity)::BIGINT AS units_sold, sum(net_amount) AS net_revenue
FROM ({SILVER_SQL}) WHERE order_status = 'COMPLETED' AND product_name IS NOT NULL
GROUP BY region, category, product_name QUALIFY rank_no <= 5
"""


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue from completed orders by month and region, pivoted on payment method."""
    return sales_reports.payment_mix(inputs.silver(spark, data_dir))


PAYMENT_METHOD_MIX_SQL = f"""
SELECT date_trunc('month', order_date)::DATE AS order_month, region,
       coalesce(sum(net_amount) FILTER (payment_method = 'Credit Card'), 0) AS credit_card,
       coalesce(sum(net_amount) FILTER (payment_method = 'Debit Card'), 0) AS debit_card,
       coalesce(sum(net_amount) FILTER (payment_method = 'PayPal'), 0) AS paypal,
       coalesce(sum(net_amount) FILTER (payment_method = 'Bank Transfer'), 0) AS bank_transfer,
       coalesce(sum(net_amount) FILTER (payment_method = 'Cash'), 0) AS cash,
       coalesce(sum(net_amount) FILTER ((payment_method IN {PAYMENT_METHODS}) IS NOT TRUE), 0) AS other_methods
FROM ({SILVER_SQL}) WHERE order_status = 'COMPLETED' GROUP BY ALL
"""


def discount_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize discount cost, cancellations and returns by category and discount band."""
    return sales_reports.discount_outcomes(inputs.silver(spark, data_dir))


DISCOUNT_BAND_OUTCOMES_SQL = f"""
SELECT category,
       CASE WHEN discount_pct IS NULL THEN 'unknown' WHEN discount_pct = 0 THEN 'none'
            WHEN discount_pct NOT BETWEEN 0 AND 30 THEN 'out_of_range'
            ELSE 'up_to_' || (10 * ceil(discount_pct * 0.1))::INT END AS discount_band,
       count(*) AS order_rows, count(*) FILTER (order_status = 'COMPLETED') AS completed_rows,
       count(*) FILTER (order_status = 'CANCELLED') AS cancelled_rows,
       count(*) FILTER (order_status = 'RETURNED') AS returned_rows,
       returned_rows / nullif(completed_rows + returned_rows, 0) AS return_rate,
       coalesce(sum(gross_amount - net_amount) FILTER (order_status = 'COMPLETED'), 0) AS discount_given
FROM ({SILVER_SQL}) GROUP BY 1, 2
"""


def discount_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of order quantity on discount for each category."""
    return sales_reports.discount_response(inputs.silver(spark, data_dir))


DISCOUNT_RESPONSE_FIT_SQL = f"""
SELECT category, count(*) AS order_rows,
       CASE WHEN count(DISTINCT discount_pct) > 1 THEN regr_slope(quantity, discount_pct) END AS slope,
       avg(quantity) - slope * avg(discount_pct) AS intercept
FROM ({SILVER_SQL}) WHERE order_status = 'COMPLETED' AND quantity > 0 AND discount_pct BETWEEN 0 AND 30
GROUP BY category
"""


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value, which gold's average does not capture."""
    return sales_reports.order_value_quantiles(inputs.silver(spark, data_dir))


def summary_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver and gold, rebuild the dashboard table from them, and return its rows."""
    job = create_job_with_silver(spark, data_dir)
    job.run(["gold"])
    return refresh_dashboard(job).read()


SUMMARY_DASHBOARD_REFRESH_SQL = f"""
WITH silver AS ({SILVER_SQL}), sold AS (FROM silver WHERE order_status = 'COMPLETED'), points AS (
    SELECT 'status' AS data_set, NULL::DATE AS period, order_status AS label, * FROM silver
    UNION ALL SELECT 'headline', NULL, NULL, * FROM sold
    UNION ALL SELECT 'day', order_date, NULL, * FROM sold
    UNION ALL SELECT 'month', date_trunc('month', order_date)::DATE, NULL, * FROM sold
    UNION ALL SELECT 'region', NULL, region, * FROM sold
    UNION ALL SELECT 'category', NULL, category, * FROM sold
)
SELECT data_set, period, label, count(*) AS transactions, sum(quantity)::BIGINT AS units_sold,
       sum(gross_amount) AS gross_revenue, sum(net_amount) AS net_revenue,
       {MEAN_OF_SQL.format(total="net_revenue", count="count(*)")} AS net_per_transaction
FROM points GROUP BY data_set, period, label
"""
