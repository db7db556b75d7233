"""Repairs for malformed but unambiguous raw values that would become null in silver or be misgrouped in gold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreline.functions.spelling import (
    repair_label,
    normalize_date,
    resolve_label,
    normalize_count,
    normalize_percent,
    normalize_price,
)
from oreline.sales.layers import LABEL_NORMALIZERS
from oreline.sales.rules import CANCELLED, COMPLETED, DOMAINS

VALUE_NORMALIZERS = {
    "order_date": normalize_date,
    "quantity": normalize_count,
    "unit_price": normalize_price,
    "discount_pct": normalize_percent,
}

# Known alternative spellings of documented labels.
ALIASES = {"order_status": {"CANCELED": CANCELLED, "COMPLETE": COMPLETED}}


def build_repair_expressions() -> dict[str, Column]:
    """Map raw columns to expressions for their repaired text, which is null if a repair is unnecessary or unsafe."""
    value_repairs = {
        name: normalize(F.col(name)) for name, normalize in VALUE_NORMALIZERS.items()
    }
    label_repairs = {
        name: repair_label(
            LABEL_NORMALIZERS[name](F.col(name)), allowed, ALIASES.get(name)
        )
        for name, allowed in DOMAINS.items()
    }
    return value_repairs | label_repairs


def apply_repairs(bronze: DataFrame) -> DataFrame:
    """Return the bronze rows with all repairs applied."""
    resolved_labels = {
        name: resolve_label(F.col(name), allowed, ALIASES.get(name))
        for name, allowed in DOMAINS.items()
    }
    return bronze.withColumns(
        {
            name: F.coalesce(repair, name)
            for name, repair in (build_repair_expressions() | resolved_labels).items()
        }
    )
