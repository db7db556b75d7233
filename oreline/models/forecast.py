"""Forecast daily net revenue per region and category from the gold table, alongside actuals.

Each forecast is the series level multiplied by a weekday factor. The level is the median of the last eight weeks
after removing weekday seasonality, which makes it robust to promotions, closures and mistyped prices. Days are
offsets from the cutoff, so past days are negative.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreline.sales.layers import filter_not_null
from oreline.sales.tables import GOLD_KEYS
from oreline.scratch import materialize

SERIES_KEYS = ["region", "category"]
MIN_HISTORY_ROWS = 28
LEVEL_DAYS = 56
YEAR_DAYS = 364


def revenue_forecast(gold: DataFrame, cutoff: date, horizon: int = 28) -> DataFrame:
    """Forecast ``horizon`` days starting at ``cutoff``, using only earlier data.

    ``naive_net``, the value ``horizon`` days earlier, is the baseline. A series uses this baseline as its forecast
    when the baseline's recent error is less than half the model's, as happens with standing orders.
    """
    series = materialize(_build_series(gold, cutoff, horizon))
    factors = F.lit(_compute_weekday_factors(series))
    day = F.col("day")
    zero = F.lit(0.0)

    def predict_seasonal(offset: Column) -> Column:
        return F.greatest("level", zero) * factors[_weekday(offset)]

    def predict_naive(offset: Column) -> Column:
        return F.greatest(_net_on_day(offset - horizon), zero)

    def recent_error(predict: Callable[[Column], Column]) -> Column:
        backtest_days = F.sequence(F.lit(-horizon), F.lit(-1))
        return F.aggregate(
            backtest_days, zero, lambda acc, d: acc + F.abs(predict(d) - _net_on_day(d))
        )

    level_days = F.sequence(F.greatest("first_day", F.lit(-LEVEL_DAYS)), F.lit(-1))
    deseasonalized = F.array_sort(
        F.transform(level_days, lambda d: _net_on_day(d) / factors[_weekday(d)])
    )
    return (
        series.withColumn(
            "level", deseasonalized[F.floor(F.size(level_days) / 2).cast("int")]
        )
        .withColumn(
            "repeats", 2 * recent_error(predict_naive) < recent_error(predict_seasonal)
        )
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))))
        .select(
            *SERIES_KEYS,
            F.date_add(F.lit(cutoff), day).alias("forecast_date"),
            _net_on_day(day).alias("actual_net"),
            _net_on_day(day - horizon).alias("naive_net"),
            F.when(F.col("repeats"), predict_naive(day))
            .otherwise(predict_seasonal(day))
            .alias("forecast_net"),
        )
    )


def _build_series(gold: DataFrame, cutoff: date, horizon: int) -> DataFrame:
    """Return one row per series with enough history: revenue near the cutoff and a year of daily order counts."""
    day = F.col("day")
    daily = filter_not_null(gold, *GOLD_KEYS).withColumn(
        "day", F.datediff("order_date", F.lit(cutoff))
    )
    net_entry = F.when(
        day.between(-max(LEVEL_DAYS, 2 * horizon), horizon - 1),
        F.struct(day, "total_net_revenue"),
    )
    orders_entry = F.when(
        day.between(-YEAR_DAYS, -1), F.struct(day, "total_transactions")
    )
    series = daily.groupBy(SERIES_KEYS).agg(
        F.count_if(day < 0).alias("history_rows"),
        F.min(day).alias("first_day"),
        F.map_from_entries(F.collect_list(net_entry)).alias("net_by_day"),
        F.collect_list(orders_entry).alias("last_year"),
    )
    return series.filter(F.col("history_rows") >= MIN_HISTORY_ROWS)


def _net_on_day(day: Column) -> Column:
    return F.coalesce(F.col("net_by_day")[day], F.lit(0)).cast("decimal(37,2)")


def _weekday(day: Column) -> Column:
    return F.pmod(day, F.lit(7))


def _compute_weekday_factors(series: DataFrame) -> list[float]:
    """Return each weekday's seasonal factor: its median order count across all series, relative to the average."""
    orders = dict(
        series.select(F.inline("last_year"))
        .groupBy("day")
        .sum("total_transactions")
        .collect()
    )
    days = range(min([-7, *orders]), 0)
    medians = [
        median(orders.get(day, 0) for day in days if day % 7 == weekday) + 1
        for weekday in range(7)
    ]
    return [7 * count / sum(medians) for count in medians]
