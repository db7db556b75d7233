"""Reports on the gold layer. Windows run over days or months, so partition size is bounded by the date range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oreline.functions.calendar import month_number, month_start
from oreline.functions.money import amount_or_zero, total
from oreline.operators.joins import join_null_safe
from oreline.operators.ranking import rank_by_measure
from oreline.sales.layers import filter_not_null
from oreline.sales.tables import GOLD_KEYS

# Maps report column names to the additive measures in gold.
TOTALS = {
    "transactions": "total_transactions",
    "units_sold": "total_units_sold",
    "gross_revenue": "total_gross_revenue",
    "net_revenue": "total_net_revenue",
}


def sum_measures(*names: str) -> list[Column]:
    """Return a sum expression for each named measure in ``TOTALS``."""
    return [F.sum(TOTALS[name]).alias(name) for name in names]


def cardinality(gold: DataFrame) -> DataFrame:
    """Count the rows and the distinct dates, regions and categories in gold."""
    return gold.agg(
        F.count("*").alias("gold_rows"),
        F.count_distinct("order_date").alias("distinct_dates"),
        F.count_distinct("region").alias("distinct_regions"),
        F.count_distinct("category").alias("distinct_categories"),
    )


def revenue_ranking(gold: DataFrame, key: str) -> DataFrame:
    """Rank all values of ``key`` (region or category) by net revenue."""
    return rank_by_measure(
        gold.groupBy(key).agg(
            *sum_measures("net_revenue", "transactions", "units_sold")
        ),
        "net_revenue",
        key,
    )


def cube(gold: DataFrame) -> DataFrame:
    """Build a cube over month, region and category. The ``by_`` flags distinguish subtotals from null values."""
    dimensions = {
        "by_month": "order_month",
        "by_region": "region",
        "by_category": "category",
    }
    monthly = gold.groupBy(
        month_start("order_date").alias("order_month"), "region", "category"
    ).agg(*sum_measures(*TOTALS))
    cubed = monthly.cube(*dimensions.values()).agg(
        *((F.grouping(column) == 0).alias(flag) for flag, column in dimensions.items()),
        *(F.sum(name).alias(name) for name in TOTALS),
    )
    return cubed.select(*dimensions, *dimensions.values(), *TOTALS)


def monthly_growth(gold: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth in monthly net revenue per region."""
    monthly = (
        filter_not_null(gold, "order_date")
        .groupBy("region", month_start("order_date").alias("order_month"))
        .agg(*sum_measures("net_revenue"))
        .withColumn("month_no", month_number("order_month"))
    )

    def lag_revenue(months: int) -> Column:
        lag_window = (
            Window.partitionBy("region")
            .orderBy("month_no")
            .rangeBetween(-months, -months)
        )
        return F.max("net_revenue").over(lag_window)

    def growth(base_col: str) -> Column:
        change = F.col("net_revenue") - F.col(base_col)
        return F.when(
            F.col(base_col) > 0, change.cast("double") / F.col(base_col).cast("double")
        )

    return (
        monthly.withColumns(
            {"previous_month_net": lag_revenue(1), "previous_year_net": lag_revenue(12)}
        )
        .withColumns(
            {
                "month_growth": growth("previous_month_net"),
                "year_growth": growth("previous_year_net"),
            }
        )
        .drop("month_no")
    )


def rolling_revenue(gold: DataFrame) -> DataFrame:
    """Compute rolling 7-day, 28-day and year-to-date net revenue per region and category, excluding undated rows."""
    daily = filter_not_null(gold, "order_date").select(
        *GOLD_KEYS,
        amount_or_zero("total_net_revenue").alias("net_revenue"),
        F.unix_date("order_date").alias("day"),
    )
    base_window = Window.partitionBy("region", "category").orderBy("day")
    windows = {
        "net_7_days": base_window.rangeBetween(-6, 0),
        "net_28_days": base_window.rangeBetween(-27, 0),
        "net_year_to_date": Window.partitionBy(
            "region", "category", F.year("order_date")
        ).orderBy("day"),
    }
    return daily.withColumns(
        {name: F.sum("net_revenue").over(window) for name, window in windows.items()}
    ).drop("day")


def missing_days(gold: DataFrame) -> DataFrame:
    """Find date ranges with no completed sales between each region's first and last sale."""
    sale_dates = (
        filter_not_null(gold, "order_date", "region")
        .select("region", "order_date")
        .distinct()
    )
    lagged = sale_dates.withColumn(
        "before",
        F.lag("order_date").over(Window.partitionBy("region").orderBy("order_date")),
    )
    return lagged.select(
        "region",
        F.date_add("before", 1).alias("gap_start"),
        F.date_sub("order_date", 1).alias("gap_end"),
        (F.datediff("order_date", "before") - 1).alias("missing_days"),
    ).filter(F.col("missing_days") > 0)


def revenue_anomalies(
    gold: DataFrame, lookback: int = 28, min_days: int = 14, threshold: float = 3.0
) -> DataFrame:
    """Find days when a region's revenue is more than ``threshold`` standard deviations from its trailing mean."""
    net = F.col("net_revenue")
    daily = (
        filter_not_null(gold, "order_date", "region")
        .groupBy("region", "order_date")
        .agg(total("total_net_revenue").alias("net_revenue"))
        .withColumn("day", F.unix_date("order_date"))
    )
    window = Window.partitionBy("region").orderBy("day").rangeBetween(-lookback, -1)
    with_baseline = daily.withColumns(
        {
            "baseline_mean": F.sum(net).over(window).cast("double")
            / F.count(net).over(window),
            "baseline_stddev": F.stddev_samp(net).over(window),
            "comparable": (F.count(net).over(window) >= min_days)
            & (F.min(net).over(window) < F.max(net).over(window)),
        }
    )
    scored = with_baseline.withColumn(
        "z_score", F.try_divide(net - F.col("baseline_mean"), "baseline_stddev")
    )
    return scored.filter(F.col("comparable") & (F.abs("z_score") > threshold)).drop(
        "day", "comparable"
    )


def diff_gold_tables(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Return the rows that differ between two gold tables, with the difference in net revenue."""

    def pack_measures(gold: DataFrame, alias: str) -> DataFrame:
        return gold.select(*GOLD_KEYS, F.struct(*TOTALS.values()).alias(alias))

    old, new = F.col("stored"), F.col("fresh")
    joined = join_null_safe(
        pack_measures(stored, "stored"),
        pack_measures(fresh, "fresh"),
        GOLD_KEYS,
        "full",
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        *GOLD_KEYS,
        F.when(old.isNull(), "missing")
        .when(new.isNull(), "obsolete")
        .otherwise("changed")
        .alias("finding"),
        old["total_transactions"].alias("stored_transactions"),
        new["total_transactions"].alias("fresh_transactions"),
        old["total_net_revenue"].alias("stored_net"),
        new["total_net_revenue"].alias("fresh_net"),
        (
            amount_or_zero(new["total_net_revenue"])
            - amount_or_zero(old["total_net_revenue"])
        ).alias("net_difference"),
    )
