"""Tests for approximate, fitting and sampling queries against exact results computed in Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product
from operator import itemgetter

import pytest

from oreline.queries import inputs, insights, quality, revenue
from oreline.reports.silver_quality import AMOUNT_COLUMNS
from tests.awkward import write_edge_case_datasets
from tests.compare import assert_same_rows, records, tuples


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.01")
    return write_edge_case_datasets(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def silver(spark, data_dir):
    return records(inputs.silver(spark, data_dir))


@pytest.fixture(scope="module")
def sold(silver):
    return [row for row in silver if row["order_status"] == "COMPLETED"]


def get_order_month(row):
    return row["order_date"] and row["order_date"].replace(day=1)


def test_approx_distinct_customers_is_within_five_percent(spark, data_dir, sold):
    customer_ids = defaultdict(list)
    for row in (row for row in sold if row["customer_id"] is not None):
        region = row["region"]
        month = get_order_month(row)
        for group in (
            ("region_month", region, month),
            ("region", region, None),
            ("all", None, None),
        ):
            customer_ids[group].append(row["customer_id"])
    expected = [
        (*group, len(ids), pytest.approx(len(set(ids)), rel=0.05, abs=2))
        for group, ids in customer_ids.items()
    ]
    assert_same_rows(insights.approx_distinct_customers(spark, data_dir), expected)


def test_approx_heavy_customers_finds_all_heavy_hitters(spark, data_dir, silver):
    exact = Counter(
        row["customer_id"] for row in silver if row["customer_id"] is not None
    )
    actual = tuples(insights.approx_heavy_customers(spark, data_dir))
    row_count = exact.total()
    assert {
        customer for customer, count in exact.items() if count >= 0.002 * row_count
    } <= {row[0] for row in actual}
    for customer, estimate, total in actual:
        assert (
            exact[customer] >= 0.001 * row_count
            and abs(estimate - exact[customer]) <= 0.001 * row_count
            and total == row_count
        )


def test_approx_order_value_quantiles_are_within_rank_tolerance(spark, data_dir, sold):
    amounts = defaultdict(list)
    for row in (row for row in sold if row["net_amount"] is not None):
        amounts[row["region"], row["category"]].append(row["net_amount"])
    actual = tuples(revenue.approx_order_value_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in actual],
        [(*group, len(values)) for group, values in amounts.items()],
    )
    for region, category, size, *estimates in actual:
        values = amounts[region, category]
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.001) * size + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.001) * size - 1
            )


def test_expected_sales_mix_matches_iterative_proportional_fitting(
    spark, data_dir, sold
):
    keys = [(get_order_month(row), row["region"], row["category"]) for row in sold]
    order_counts = Counter(key for key in keys if None not in key)
    expected = dict.fromkeys(product(*map(set, zip(*order_counts, strict=True))), 1.0)
    for margin in [itemgetter(0, 1), itemgetter(0, 2), itemgetter(1, 2)] * 10:
        targets, sums = Counter(), Counter()
        for cell, value in expected.items():
            targets[margin(cell)] += order_counts[cell]
            sums[margin(cell)] += value
        expected = {
            cell: value * targets[margin(cell)] / (sums[margin(cell)] or 1)
            for cell, value in expected.items()
        }
    expected_rows = [
        (*cell, order_counts[cell], value) for cell, value in expected.items()
    ]
    assert_same_rows(insights.sales_mix_expected(spark, data_dir), expected_rows)


def test_samples_are_subsets_of_source_rows(spark, data_dir, silver):
    preview = Counter(tuples(quality.bronze_sample_rows(spark, data_dir)))
    assert preview.total() == 10 and preview <= Counter(
        tuples(inputs.LATEST_EXTRACT.scan(spark, data_dir))
    )

    columns = ["region", "category", *AMOUNT_COLUMNS]
    sampled_rows = tuples(
        quality.stratified_audit_sample(spark, data_dir).select(columns)
    )
    strata = Counter((row["region"], row["category"]) for row in silver)
    assert Counter(sampled_rows) <= Counter(
        tuple(row[name] for name in columns) for row in silver
    )
    assert Counter(row[:2] for row in sampled_rows) == {
        stratum: min(size, 10) for stratum, size in strata.items()
    }
