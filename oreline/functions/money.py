"""Exact decimal arithmetic for monetary amounts. Rounding is HALF_UP (ties round away from zero)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"


def apply_discount(amount: Column, percent: Column) -> Column:
    """Apply a percentage discount to ``amount``, rounding only the final result to cents."""
    return F.round(amount * (100 - percent) * F.expr("0.01BD"), 2)


def mean_amount(total_amount: Column, count: Column) -> Column:
    """Return the mean rounded to six places, as in SQL's decimal AVG, then to cents. Null if ``count`` is zero."""
    return F.round(F.round(F.try_divide(total_amount, count), 6), 2)


def amount_or_zero(amount: Column | str) -> Column:
    """Cast the amount to ``MONEY_TYPE``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Return an aggregate for the exact sum of ``amount`` over rows matching ``where``, or 0 if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return amount_or_zero(F.sum(amount if where is None else F.when(where, amount)))
