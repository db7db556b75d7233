"""Tests for the bronze-to-silver and silver-to-gold transformations and cross-layer validation checks."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from oreline.operators.checks import CheckFailed, CheckResults
from oreline.plans.validation import layer_checks, reconcile_revenue
from oreline.reports import gold_reports, silver_quality
from oreline.sales.layers import filter_completed, to_gold, to_silver
from oreline.sales.tables import GOLD, GOLD_KEYS, SILVER
from tests import awkward
from tests.compare import assert_same_rows, records, tuples
from tests.samples import make_raw_df, make_sale, make_silver_df


def test_silver_and_gold_match_declared_schemas(spark):
    silver = make_silver_df(spark, [make_sale()])
    for df, spec in ((silver, SILVER), (to_gold(silver), GOLD)):
        assert df.dtypes == [(field.name, field.type) for field in spec.fields]


def test_labels_are_trimmed_but_ids_are_not(spark):
    padded = {name: f" {value} " for name, value in make_sale().items()}
    assert tuples(to_silver(make_raw_df(spark, [padded]))) == [
        (
            " ORD-1 ",
            date(2024, 3, 5),
            " CUST-1 ",
            "Lamp",
            "Books",
            2,
            10,
            10,
            "Cash",
            "North",
            "COMPLETED",
            20,
            18,
        )
    ]


@pytest.mark.parametrize(
    ("quantity", "price", "discount", "gross", "net"),
    [
        ("3", "2.50", "7.5", "7.50", "6.94"),
        ("1", "0.05", "10", "0.05", "0.05"),
        ("-1", "0.05", "10", "-0.05", "-0.05"),
        ("2", "10", "150", "20", "-10"),
        (
            "2147483647",
            "99999999.99",
            "-999.99",
            "214748364678525163.53",
            "2362210536627308946.31",
        ),
        ("2", "10", "none", "20", None),
        (None, "10", "0", None, None),
    ],
)
def test_amounts_are_exact(spark, quantity, price, discount, gross, net):
    silver = make_silver_df(
        spark, [make_sale(quantity=quantity, unit_price=price, discount_pct=discount)]
    )
    assert tuples(silver.select("gross_amount", "net_amount")) == [
        (gross and Decimal(gross), net and Decimal(net))
    ]


def test_gold_counts_completed_rows_and_sums_non_null_values(spark):
    completed_rows = [
        make_sale(),
        make_sale(),
        make_sale(discount_pct=None),
        make_sale(region=None, quantity=None),
    ]
    excluded_rows = [
        make_sale(order_status=status) for status in ("Returned", "Completed\t", None)
    ]
    order_date = date(2024, 3, 5)
    assert_same_rows(
        to_gold(make_silver_df(spark, completed_rows + excluded_rows)),
        [
            (order_date, "North", "Books", 3, 6, 60, 36, 18),
            (order_date, None, "Books", 1, None, None, None, None),
        ],
    )


@pytest.fixture(scope="module")
def awkward_silver(spark):
    return make_silver_df(spark, awkward.generate_extract_rows(Random(1)))


def test_gold_average_matches_sql_avg(awkward_silver):
    expected = (
        filter_completed(awkward_silver)
        .groupBy(GOLD_KEYS)
        .agg(F.round(F.avg("net_amount"), 2))
    )
    assert_same_rows(
        to_gold(awkward_silver).select(*GOLD_KEYS, "avg_transaction_value"), expected
    )


def test_gold_excluded_and_null_status_counts_sum_to_silver_count(awkward_silver):
    gold_count = sum(
        row["total_transactions"] for row in records(to_gold(awkward_silver))
    )
    excluded_count = sum(
        row["excluded_count"]
        for row in records(silver_quality.excluded_statuses(awkward_silver))
    )
    assert (
        gold_count
        + excluded_count
        + awkward_silver.filter("order_status IS NULL").count()
        == awkward_silver.count()
    )


def test_revenue_reconciles_across_gold_rollups(awkward_silver):
    gold = to_gold(awkward_silver)
    detail, summary = tuples(reconcile_revenue(awkward_silver, gold).drop("source"))
    assert detail == summary
    for key in ("region", "category"):
        ranking = records(gold_reports.revenue_ranking(gold, key))
        assert sum(row["net_revenue"] or 0 for row in ranking) == detail[0]
        assert [row["rank_no"] for row in ranking] == list(range(1, len(ranking) + 1))


def test_amount_mismatches_detects_modified_amount(spark):
    silver = make_silver_df(
        spark, [make_sale(), make_sale(quantity=None), make_sale(order_id="edited")]
    )
    modified_df = silver.withColumn(
        "net_amount", F.col("net_amount") + (F.col("order_id") == "edited").cast("int")
    )
    assert tuples(silver_quality.amount_mismatches(modified_df)) == [(3, 1)]


def verdict(spark, bronze, silver=None, gold_of=None):
    silver = bronze if silver is None else silver
    gold = to_gold(make_silver_df(spark, silver if gold_of is None else gold_of))
    return CheckResults.of(
        layer_checks(make_raw_df(spark, bronze), make_silver_df(spark, silver), gold)
    )


def test_valid_layers_pass_checks_and_report_observed_values(spark):
    check_results = verdict(spark, [make_sale(), make_sale()]).enforce()
    assert [result.observed for result in check_results.results] == [2, 2, 0, 1, 0]
    assert check_results.summary().count("passed") == 5


@pytest.mark.parametrize(
    ("layers", "message"),
    [
        ({"bronze": []}, "Check 1 failed: bronze rows = 0"),
        ({"bronze": [], "silver": [make_sale(order_id=None)]}, "Check 1 failed"),
        (
            {"bronze": [make_sale()] * 3, "silver": [make_sale()] * 2},
            "Check 2 failed: silver rows = 2, expected 3",
        ),
        (
            {"bronze": [make_sale(order_id=None, order_date="N/A", quantity="two")]},
            "Check 3 failed: .* = 3",
        ),
        (
            {"bronze": [make_sale(order_status="Pending")]},
            "Check 4 failed: gold rows = 0",
        ),
        (
            {"bronze": [make_sale()], "gold_of": [make_sale(discount_pct="9.95")]},
            r"Check 5 failed: .* = 0\.01",
        ),
    ],
)
def test_first_failed_check_stops_run(spark, layers, message):
    with pytest.raises(CheckFailed, match=message) as exc_info:
        verdict(spark, **layers).enforce()
    assert [result.stops_run for result in exc_info.value.verdict.results].count(
        True
    ) == 1


def test_null_check_returns_none_and_fails_on_empty_silver(spark):
    null_check = verdict(spark, []).results[2]
    assert (null_check.observed, null_check.passed) == (None, False)
