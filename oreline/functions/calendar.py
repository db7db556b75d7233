"""Calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
HOURS_PER_WEEK = 168


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def month_number(date: Column | str) -> Column:
    """Return a month index that increases by one with each calendar month."""
    return F.year(date) * 12 + F.month(date)


def period_number(instant: Column | str, hours: int) -> Column:
    """Return the index of the ``hours``-long period containing the timestamp, counted from the Unix epoch."""
    epoch_micros = F.unix_micros(instant)
    period_micros = F.lit(hours * MICROS_PER_HOUR)
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    ).cast("int")


def week_number(instant: Column | str) -> Column:
    """Return the number of whole weeks from the Unix epoch to the timestamp."""
    return period_number(instant, HOURS_PER_WEEK)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(instant, 24))


def add_hours(instant: Column | str, hours: int) -> Column:
    """Add a fixed number of elapsed hours to a timestamp, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(instant) + hours * MICROS_PER_HOUR)
