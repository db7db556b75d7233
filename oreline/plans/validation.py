"""Validation and reconciliation checks across the bronze, silver and gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oreline.functions.money import MONEY_TYPE, total
from oreline.operators.checks import Check, evaluate, combine_measures
from oreline.operators.profiling import (
    count_total_violations,
    row_counts,
    union_with_label,
)
from oreline.sales.layers import filter_completed
from oreline.sales.rules import COMPLETED, has_status, key_rules


def layer_checks(
    bronze: DataFrame,
    silver: DataFrame,
    gold: DataFrame,
    quarantine: DataFrame | None = None,
) -> DataFrame:
    """Evaluate a run's five blocking checks in a single job, scanning each table once.

    Rows in ``quarantine``, if given, are added to the silver row count when reconciling against bronze.
    """
    measures = combine_measures(
        _count_rows(bronze, "bronze_rows"),
        _silver_measures(silver),
        _gold_measures(gold),
        *([] if quarantine is None else [_count_rows(quarantine, "quarantined_rows")]),
    )
    return evaluate(
        measures,
        [
            Check(
                1, "bronze rows", F.col("bronze_rows"), "some", F.col("bronze_rows") > 0
            ),
            _row_count_check(quarantined=quarantine is not None),
            Check(
                3,
                "nulls in silver key columns",
                F.col("key_nulls"),
                "none",
                F.col("key_nulls") == 0,
            ),
            Check(4, "gold rows", F.col("gold_rows"), "some", F.col("gold_rows") > 0),
            _revenue_match_check(),
        ],
    )


def quarantine_check(
    bronze: DataFrame, silver: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Check that the silver and quarantine row counts add up to the bronze row count."""
    measures = combine_measures(
        _count_rows(bronze, "bronze_rows"),
        _count_rows(silver, "silver_rows"),
        _count_rows(quarantine, "quarantined_rows"),
    )
    return evaluate(measures, [_row_count_check(quarantined=True)])


def revenue_check(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Check that gold net revenue matches that of completed silver rows, to the cent."""
    return evaluate(
        combine_measures(_silver_measures(silver), _gold_measures(gold)),
        [_revenue_match_check()],
    )


def layer_totals(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Return a single row with each layer's row count and gold net revenue."""
    return combine_measures(
        _count_rows(bronze, "bronze_rows"),
        _count_rows(silver, "silver_rows"),
        _gold_measures(gold),
    )


def layer_row_counts(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Return the row count of each layer."""
    return row_counts({"bronze": bronze, "silver": silver, "gold": gold}, "layer")


def reconcile_revenue(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Return revenue and transaction totals for completed silver rows and for gold, one row per source."""
    silver_totals = filter_completed(silver).agg(
        F.sum("net_amount").cast(MONEY_TYPE).alias("total_net_revenue"),
        F.sum("gross_amount").cast(MONEY_TYPE).alias("total_gross_revenue"),
        F.count("*").alias("transaction_count"),
    )
    gold_totals = gold.agg(
        F.sum("total_net_revenue").alias("total_net_revenue"),
        F.sum("total_gross_revenue").alias("total_gross_revenue"),
        F.sum("total_transactions").alias("transaction_count"),
    )
    return union_with_label(
        {"silver_completed": silver_totals, "gold_aggregated": gold_totals}, "source"
    )


def _count_rows(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(F.count("*").alias(alias))


def _silver_measures(silver: DataFrame) -> DataFrame:
    return silver.agg(
        F.count("*").alias("silver_rows"),
        count_total_violations(key_rules()).alias("key_nulls"),
        total("net_amount", where=has_status(COMPLETED)).alias("silver_net"),
    )


def _gold_measures(gold: DataFrame) -> DataFrame:
    return gold.agg(
        F.count("*").alias("gold_rows"), total("total_net_revenue").alias("gold_net")
    )


def _row_count_check(quarantined: bool) -> Check:
    count = (
        F.col("silver_rows") + F.col("quarantined_rows")
        if quarantined
        else F.col("silver_rows")
    )
    subject = "silver and quarantined rows" if quarantined else "silver rows"
    return Check(
        2,
        subject,
        count,
        F.format_string("%d, as in bronze", "bronze_rows"),
        count == F.col("bronze_rows"),
    )


def _revenue_match_check() -> Check:
    abs_diff = F.abs(F.col("silver_net") - F.col("gold_net"))
    return Check(
        5, "net revenue gap between silver and gold", abs_diff, "none", abs_diff == 0
    )
