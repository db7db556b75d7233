"""Data-quality reports on bronze and silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oreline.operators.duplicates import diff_multisets
from oreline.operators.profiling import profile_text_columns
from oreline.queries import inputs
from oreline.queries.inputs import (
    LATEST_EXTRACT,
    PREVIOUS_EXTRACT,
    SILVER_OF_SQL,
    SILVER_SQL,
)
from oreline.reports import identifiers, inventory, repair_preview, silver_quality
from oreline.sales.repairs import VALUE_NORMALIZERS
from oreline.sales.rules import (
    CATEGORIES,
    DOMAINS,
    PAYMENT_METHODS,
    REGIONS,
    STATUSES,
    NULL_PROFILE_COLUMNS,
)
from oreline.sales.tables import CLEAN_COLUMNS, RAW_COLUMNS


def bronze_sample_rows(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return a preview of the bronze rows."""
    return inventory.preview(LATEST_EXTRACT.scan(spark, data_dir), rows)


def bronze_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows by raw order status, ranked by descending frequency."""
    return silver_quality.status_distribution(LATEST_EXTRACT.scan(spark, data_dir))


STATUS_COUNTS_OF_SQL = """
SELECT order_status, count(*) AS {name},
       row_number() OVER (ORDER BY count(*) DESC, order_status NULLS LAST)::INT AS rank_no
FROM {rows} GROUP BY order_status
"""
BRONZE_STATUS_DISTRIBUTION_SQL = STATUS_COUNTS_OF_SQL.format(
    name="row_count", rows="sales_transactions"
)


def silver_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rows by order status to show which variants remain after cleaning."""
    return silver_quality.status_distribution(inputs.silver(spark, data_dir))


SILVER_STATUS_DISTRIBUTION_SQL = STATUS_COUNTS_OF_SQL.format(
    name="row_count", rows=f"({SILVER_SQL})"
)


def excluded_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rows for each order status excluded from gold."""
    return silver_quality.excluded_statuses(inputs.silver(spark, data_dir))


EXCLUDED_STATUSES_SQL = STATUS_COUNTS_OF_SQL.format(
    name="excluded_count", rows=f"({SILVER_SQL}) WHERE order_status <> 'COMPLETED'"
)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null, blank, padded and distinct counts, maximum length and most frequent value."""
    return profile_text_columns(LATEST_EXTRACT.scan(spark, data_dir), RAW_COLUMNS)


COLUMN_PROFILE_OF_SQL = """
SELECT '{name}' AS column_name,
       coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_values,
       coalesce(sum(n) FILTER (trim(text, ' ') = ''), 0)::BIGINT AS blank_values,
       coalesce(sum(n) FILTER (trim(text, ' ') NOT IN ('', text)), 0)::BIGINT AS padded_values,
       count(text) AS distinct_values, max(length(text))::INT AS max_length,
       first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_value,
       max(n) FILTER (text IS NOT NULL) AS top_value_rows
FROM (SELECT {name} AS text, count(*) AS n FROM sales_transactions GROUP BY ALL)
"""
BRONZE_COLUMN_PROFILE_SQL = "UNION ALL".join(
    COLUMN_PROFILE_OF_SQL.format(name=name) for name in RAW_COLUMNS
)


def silver_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each of the seven profiled silver columns, and in total across the three key columns."""
    return silver_quality.null_profile(inputs.silver(spark, data_dir))


SILVER_NULL_PROFILE_SQL = f"""
SELECT {", ".join(f"sum(({name} IS NULL)::INT)::BIGINT AS null_{name}" for name in NULL_PROFILE_COLUMNS)},
       null_order_id + null_order_date + null_net_amount AS total_key_nulls
FROM ({SILVER_SQL})
"""


def silver_invalid_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rows with invalid quantities, prices, discounts or net amounts."""
    return silver_quality.invalid_profile(inputs.silver(spark, data_dir))


SILVER_INVALID_PROFILE_SQL = f"""
SELECT sum((COLUMNS(*) IS TRUE)::INT)::BIGINT
FROM (
    SELECT quantity <= 0 AS invalid_quantity, unit_price <= 0 AS invalid_unit_price,
           discount_pct NOT BETWEEN 0 AND 100 AS invalid_discount, net_amount < 0 AS negative_net_amount
    FROM ({SILVER_SQL})
)
"""


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver values outside the documented value domains and discount range."""
    return silver_quality.domain_violations(inputs.silver(spark, data_dir))


DOMAIN_VIOLATIONS_SQL = f"""
WITH silver AS ({SILVER_SQL}), findings(column_name, bad_value) AS (
    SELECT 'category', category FROM silver WHERE category NOT IN {CATEGORIES}
    UNION ALL SELECT 'payment_method', payment_method FROM silver WHERE payment_method NOT IN {PAYMENT_METHODS}
    UNION ALL SELECT 'region', region FROM silver WHERE region NOT IN {REGIONS}
    UNION ALL SELECT 'order_status', order_status FROM silver WHERE order_status NOT IN {STATUSES}
    UNION ALL SELECT 'discount_pct', discount_pct::VARCHAR FROM silver WHERE discount_pct NOT BETWEEN 0 AND 30
)
SELECT *, count(*) AS row_count FROM findings GROUP BY ALL
"""


def monthly_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift in category, payment method, region and status."""
    return silver_quality.mix_drift(inputs.silver(spark, data_dir))


MONTHLY_MIX_DRIFT_SQL = f"""
WITH shares AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, column_name, [label] AS label, count(*) AS n,
           n / sum(n) OVER (PARTITION BY order_month, column_name) AS share
    FROM ({SILVER_SQL}) UNPIVOT INCLUDE NULLS (label FOR column_name IN ({", ".join(DOMAINS)}))
    WHERE order_date IS NOT NULL GROUP BY 1, 2, 3
), gains AS (
    SELECT *, coalesce(share, 0) - coalesce(old_share, 0) AS gain
    FROM shares FULL JOIN (
        SELECT (order_month + INTERVAL 1 MONTH)::DATE AS order_month, column_name, label, share AS old_share FROM shares
    ) USING (order_month, column_name, label)
)
SELECT order_month, column_name, sum(n)::BIGINT AS row_count, sum(abs(gain)) / 2 AS shifted_share,
       first(label[1] ORDER BY gain DESC, label[1] DESC NULLS LAST) AS top_gainer, max(gain) AS top_gain
FROM gains GROUP BY ALL HAVING count(share) > 0 AND count(old_share) > 0
"""


def bronze_value_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw values, such as ``$9.50`` or ``Canceled``, that can be normalized unambiguously."""
    return repair_preview.value_repairs(LATEST_EXTRACT.scan(spark, data_dir))


LABEL_REPAIR_OF_SQL = r"""[
    label FOR label IN {labels}
    IF label <> {text} AND lower(trim(regexp_replace({text}, '[\s\v\xA0]+', ' ', 'g'), ' ')) IN (
        lower(label), CASE label WHEN 'CANCELLED' THEN 'canceled' WHEN 'COMPLETED' THEN 'complete' END
    )
][1]"""
REPAIRS_SQL = rf"""
SELECT raw, struct_pack(
    order_date := if(least(day_first, month_first) = greatest(day_first, month_first),
                     least(day_first, month_first)::DATE::VARCHAR, NULL),
    quantity := nullif(regexp_extract(quantity, '^\s*([+-]?\d+)(\.0*| *pcs)\s*$', 1), ''),
    unit_price := nullif(translate(regexp_extract(unit_price, '^\s*(\$\d+\.?\d*|\d+,\d\d?)\s*$', 1), ',$', '.'), ''),
    discount_pct := nullif(regexp_extract(discount_pct, '^\s*(\d+\.?\d*) *%\s*$', 1), ''),
    category := {LABEL_REPAIR_OF_SQL.format(text="trim(category, ' ')", labels=list(CATEGORIES))},
    payment_method := {LABEL_REPAIR_OF_SQL.format(text="trim(payment_method, ' ')", labels=list(PAYMENT_METHODS))},
    region := {LABEL_REPAIR_OF_SQL.format(text="trim(region, ' ')", labels=list(REGIONS))},
    order_status := {LABEL_REPAIR_OF_SQL.format(text="upper(trim(order_status, ' '))", labels=list(STATUSES))}
) AS fix
FROM (
    SELECT *, t AS raw, regexp_extract(order_date, '^\s*(\d\d?/\d\d?/[1-9]\d\d\d)\s*$', 1) AS slashed,
           try_strptime(slashed, '%d/%m/%Y') AS day_first, try_strptime(slashed, '%m/%d/%Y') AS month_first
    FROM sales_transactions t
)
"""
REPAIRED_COLUMNS = [*VALUE_NORMALIZERS, *DOMAINS]
BRONZE_VALUE_REPAIRS_SQL = f"""
WITH repairs AS ({REPAIRS_SQL}), proposals(column_name, raw_value, repaired_value) AS (
    {" UNION ALL ".join(f"SELECT '{name}', raw.{name}, fix.{name} FROM repairs" for name in REPAIRED_COLUMNS)}
)
SELECT *, count(*) AS row_count FROM proposals WHERE repaired_value IS NOT NULL GROUP BY ALL
"""


def repairable_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed sales that gold would gain each month if repairable raw values were normalized."""
    return repair_preview.repairable_revenue(LATEST_EXTRACT.scan(spark, data_dir))


REPAIRED_BRONZE_SQL = f"""(
    SELECT raw.order_id, raw.customer_id, raw.product_name,
           {", ".join(f"coalesce(fix.{name}, raw.{name}) AS {name}" for name in REPAIRED_COLUMNS)}
    FROM ({REPAIRS_SQL})
)"""
REPAIRABLE_REVENUE_SQL = f"""
SELECT date_trunc('month', order_date)::DATE AS order_month,
       count(*) FILTER (NOT repaired) AS transactions, count(*) FILTER (repaired) AS repaired_transactions,
       coalesce(sum(net_amount) FILTER (NOT repaired), 0) AS net_revenue,
       coalesce(sum(net_amount) FILTER (repaired), 0) AS repaired_net_revenue,
       repaired_net_revenue - net_revenue AS recovered
FROM (
    SELECT *, false AS repaired FROM ({SILVER_SQL})
    UNION ALL SELECT *, true FROM ({SILVER_OF_SQL.format(bronze=REPAIRED_BRONZE_SQL, carried="")})
)
WHERE order_status = 'COMPLETED' GROUP BY 1
"""


def silver_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver by order ID."""
    return silver_quality.deduplicate(inputs.silver(spark, data_dir))


SILVER_DEDUPLICATE_SQL = f"""
SELECT *, if(order_id IS NULL, 1, count(*) OVER (PARTITION BY order_id)) AS source_rows
FROM ({SILVER_SQL})
QUALIFY order_id IS NULL OR row_number() OVER (
    PARTITION BY order_id ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in CLEAN_COLUMNS[1:])}
) = 1
"""


def duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order IDs with exact or conflicting duplicates, along with the affected revenue."""
    return silver_quality.duplicate_order_ids(inputs.silver(spark, data_dir))


DUPLICATE_ORDER_IDS_SQL = f"""
SELECT order_id, count(*) AS row_count, count(DISTINCT silver) AS distinct_rows,
       count(*) FILTER (order_status = 'COMPLETED') AS completed_rows,
       coalesce(sum(net_amount) FILTER (order_status = 'COMPLETED'), 0) AS completed_net
FROM ({SILVER_SQL}) silver WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the extract's order ID sequence, which may indicate orders lost upstream."""
    return identifiers.order_id_gaps(LATEST_EXTRACT.scan(spark, data_dir))


ORDER_ID_GAPS_SQL = r"""
WITH numbered AS (
    SELECT upper(trim(order_id, ' ')) AS code, regexp_extract(code, '^\D*') AS id_prefix,
           try_cast(code[len(id_prefix) + 1:] AS BIGINT) AS number
    FROM sales_transactions WHERE regexp_full_match(code, '\D*\d+')
)
SELECT id_prefix, try(number + 1) AS first_missing,
       lead(number) OVER (PARTITION BY id_prefix ORDER BY number) - 1 AS last_missing,
       last_missing - number AS missing_orders, NULL AS oversized_id
FROM numbered QUALIFY missing_orders > 0
UNION SELECT id_prefix, NULL, NULL, NULL, code FROM numbered WHERE number IS NULL
"""


def customer_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose orders are split across IDs that differ only in case or padding."""
    return identifiers.customer_id_variants(inputs.silver(spark, data_dir))


CUSTOMER_ID_VARIANTS_SQL = f"""
WITH spellings AS (
    SELECT customer_id, upper(trim(customer_id, ' ')) AS customer_key, count(*) AS n,
           coalesce(sum(net_amount) FILTER (order_status = 'COMPLETED'), 0) AS net,
           row_number() OVER (PARTITION BY customer_key ORDER BY n DESC, customer_id) > 1 AS strays
    FROM ({SILVER_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_key, count(*) AS spellings, min(customer_id) FILTER (NOT strays) AS usual_id,
       sum(n)::BIGINT AS order_rows, (sum(n) FILTER (strays))::BIGINT AS stray_rows,
       sum(net) FILTER (strays) AS stray_net
FROM spellings GROUP BY ALL HAVING count(*) > 1
"""


def extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that a full refresh from the latest extract would add, remove or change."""
    return diff_multisets(
        PREVIOUS_EXTRACT.scan(spark, data_dir),
        LATEST_EXTRACT.scan(spark, data_dir),
        "order_id",
    )


EXTRACT_CHANGES_SQL = """
WITH marked(order_id, mark) AS (
    SELECT order_id, 'previous' FROM sales_previous_extract
    UNION ALL SELECT order_id, 'current' FROM sales_transactions
    UNION ALL SELECT order_id, 'gone' FROM (FROM sales_previous_extract EXCEPT ALL FROM sales_transactions)
    UNION ALL SELECT order_id, 'new' FROM (FROM sales_transactions EXCEPT ALL FROM sales_previous_extract)
), counted AS (
    SELECT order_id,
           count(*) FILTER (mark = 'previous') AS previous_rows, count(*) FILTER (mark = 'current') AS current_rows,
           count(*) FILTER (mark = 'gone') AS rows_gone, count(*) FILTER (mark = 'new') AS rows_new
    FROM marked GROUP BY ALL
)
SELECT order_id,
       CASE WHEN previous_rows = 0 THEN 'added' WHEN current_rows = 0 THEN 'removed' ELSE 'changed' END AS change_type,
       * EXCLUDE (order_id)
FROM counted WHERE rows_gone + rows_new > 0
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose unit price is far from the product's median, e.g. because of a missing decimal point."""
    return silver_quality.price_outliers(inputs.silver(spark, data_dir))


PRICE_OUTLIERS_SQL = f"""
WITH priced AS (FROM ({SILVER_SQL}) WHERE unit_price > 0), medians AS (
    SELECT product_name, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY ALL
)
SELECT order_id, order_date, product_name, unit_price, median_price
FROM priced JOIN medians USING (product_name) WHERE unit_price > 3 * median_price OR 3 * unit_price < median_price
"""


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of silver, stratified by region and category, to audit amounts manually."""
    return silver_quality.audit_sample(inputs.silver(spark, data_dir), size, seed)
