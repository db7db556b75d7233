"""Business validation rules for silver rows. Each rule is a predicate that is true for rows that violate it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from oreline.operators.profiling import null_rules

# The documented values of the label columns, and the documented range of discounts in percent.
CATEGORIES = ("Electronics", "Clothing", "Home & Kitchen", "Sports", "Books")
PAYMENT_METHODS = ("Credit Card", "Debit Card", "PayPal", "Bank Transfer", "Cash")
REGIONS = ("North", "South", "East", "West", "Central")
STATUSES = COMPLETED, CANCELLED, RETURNED, PENDING = (
    "COMPLETED",
    "CANCELLED",
    "RETURNED",
    "PENDING",
)
DISCOUNT_RANGE = (0, 30)

DOMAINS = {
    "category": CATEGORIES,
    "payment_method": PAYMENT_METHODS,
    "region": REGIONS,
    "order_status": STATUSES,
}

# A null in a key column fails the run. Null counts are reported for a wider set of columns.
KEY_COLUMNS = ("order_id", "order_date", "net_amount")
NULL_PROFILE_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "quantity",
    "unit_price",
    "gross_amount",
    "net_amount",
)


def has_status(*statuses: str) -> Column:
    """Check whether a silver row has one of ``statuses``. Evaluates to null if its status is null."""
    return F.col("order_status").isin(*statuses)


def key_rules() -> dict[str, Column]:
    """Return rules that flag a null order id, order date or net amount."""
    return null_rules(KEY_COLUMNS)


def value_rules() -> dict[str, Column]:
    """Return rules that flag invalid quantities, prices, discounts and net amounts."""
    return {
        "invalid_quantity": F.col("quantity") <= 0,
        "invalid_unit_price": F.col("unit_price") <= 0,
        "invalid_discount": ~F.col("discount_pct").between(0, 100),
        "negative_net_amount": F.col("net_amount") < 0,
    }


def domain_rules() -> dict[str, Column]:
    """Return per-column rules that flag values that are possible but outside the documented domain."""
    label_rules = {
        name: ~F.col(name).isin(*allowed) for name, allowed in DOMAINS.items()
    }
    return {
        **label_rules,
        "discount_pct": ~F.col("discount_pct").between(*DISCOUNT_RANGE),
    }
