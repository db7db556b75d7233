"""Identifier quality reports: gaps in order id sequences and inconsistently formatted customer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oreline.functions.money import total
from oreline.functions.parsing import parse_code
from oreline.operators.gaps import find_missing_ranges
from oreline.sales.layers import filter_not_null
from oreline.sales.rules import COMPLETED, has_status

NUMBERED_ID = r"\A(\D*+)(\d++)\z"


def order_id_gaps(sales: DataFrame) -> DataFrame:
    """Find gaps in the order id sequence for each prefix, which may indicate orders lost upstream.

    Case, padding and leading zeros are ignored, and ids that are not a prefix followed by a number are skipped. An id
    whose number overflows 64 bits is excluded from the sequence and reported in a separate row as ``oversized_id``.
    """
    order_id = parse_code(F.col("order_id"))
    parsed = sales.filter(order_id.rlike(NUMBERED_ID)).select(
        F.regexp_extract(order_id, NUMBERED_ID, 1).alias("id_prefix"),
        F.regexp_extract(order_id, NUMBERED_ID, 2).try_cast("bigint").alias("number"),
        order_id.alias("oversized_id"),
    )
    gaps = find_missing_ranges(
        filter_not_null(parsed, "number"), ["id_prefix"], "number"
    )
    gap_sizes = gaps.withColumn(
        "missing_orders", F.col("last_missing") - F.col("first_missing") + 1
    )
    return gap_sizes.unionByName(
        parsed.filter(F.isnull("number")).drop("number").distinct(),
        allowMissingColumns=True,
    )


def customer_id_variants(silver: DataFrame) -> DataFrame:
    """Find customers with multiple id variants, with the rows and revenue outside the most frequent variant."""
    variants = (
        filter_not_null(silver, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("rows"),
            total("net_amount", where=has_status(COMPLETED)).alias("net"),
        )
    )
    most_frequent = F.min(
        F.struct((-F.col("rows")).alias("rarity"), "customer_id", "rows", "net")
    )
    customers = variants.groupBy(
        parse_code(F.col("customer_id")).alias("customer_key")
    ).agg(
        F.count("*").alias("spellings"),
        most_frequent["customer_id"].alias("usual_id"),
        F.sum("rows").alias("order_rows"),
        (F.sum("rows") - most_frequent["rows"]).alias("stray_rows"),
        (F.sum("net") - most_frequent["net"]).alias("stray_net"),
    )
    return customers.filter(F.col("spellings") > 1)
