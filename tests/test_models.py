"""Test models against holdout sales and simple baselines, and estimates against exact counts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from oreline.models.forecast import revenue_forecast
from oreline.models.recommendations import recommend
from oreline.models.return_risk import score_return_risk
from oreline.models.segments import customer_segments
from oreline.queries import inputs, insights
from oreline.sales.layers import to_gold
from tests import awkward
from tests.compare import assert_same_rows, records, tuples
from tests.samples import make_sale, make_silver_df

CUTOFF = insights.HELD_OUT_FROM
NEW_YEAR = date(2025, 1, 1)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def silver(spark, data_dir):
    return records(inputs.silver(spark, data_dir))


@pytest.fixture(scope="module")
def sold(silver):
    return [row for row in silver if row["order_status"] == "COMPLETED"]


def compute_auc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_forecast_beats_four_week_seasonal_naive_baseline(spark, data_dir):
    days = records(insights.revenue_forecast(spark, data_dir))

    def total_absolute_error(column):
        return sum(abs(float(day[column]) - float(day["actual_net"])) for day in days)

    assert len(days) == 28 * len({(day["region"], day["category"]) for day in days}) > 0
    assert all(0 <= day["forecast_net"] < math.inf for day in days)
    assert total_absolute_error("forecast_net") < total_absolute_error("naive_net")


def test_forecast_ignores_outliers_short_series_and_future_data(spark):
    def make_sales(offsets, **overrides):
        return [
            make_sale(order_date=str(CUTOFF + timedelta(offset)), **overrides)
            for offset in offsets
        ]

    rows = (
        make_sales(set(range(-56, 0)) - {-28})
        + make_sales([-28], unit_price="100000")
        + make_sales([1], quantity="50")
    )
    rows += (
        make_sales(range(-27, 9), region="Short")
        + make_sales(range(-56, 0), region=None)
        + [make_sale(order_date=None)]
    )
    rows += make_sales(range(-56, 0), region="Refunds", quantity="-2") + make_sales(
        [-14] * 200
    )
    forecast_df = revenue_forecast(to_gold(make_silver_df(spark, rows)), CUTOFF)
    assert_same_rows(
        forecast_df.where(f"forecast_date < '{CUTOFF + timedelta(2)}'"),
        [
            ("North", "Books", CUTOFF, 0, 180_000, 18.0),
            ("North", "Books", CUTOFF + timedelta(1), 450, 18, 18.0),
            ("Refunds", "Books", CUTOFF, 0, -18, 0.0),
            ("Refunds", "Books", CUTOFF + timedelta(1), 0, -18, 0.0),
        ],
    )


@pytest.mark.parametrize(
    ("history", "period"), [(30, 1), (60, 14)], ids=["young_and_steady", "fortnightly"]
)
def test_forecast_is_exact_for_periodic_series(spark, history, period):
    offsets = range(-history, 28)
    rows = [
        make_sale(
            order_date=str(CUTOFF + timedelta(offset)),
            quantity=str(1 + offset % period),
        )
        for offset in offsets
    ]
    days = records(revenue_forecast(to_gold(make_silver_df(spark, rows)), CUTOFF))
    assert len(days) == 28 and all(
        day["forecast_net"] == day["actual_net"] for day in days
    )


def test_return_risk_auc_beats_category_baseline(spark, data_dir, silver):
    labeled_rows = [
        row
        for row in silver
        if row["order_status"] in ("COMPLETED", "RETURNED") and row["order_date"]
    ]
    train_pdf = pd.DataFrame(row for row in labeled_rows if row["order_date"] < CUTOFF)
    is_returned = train_pdf["order_status"] == "RETURNED"
    return_rates = is_returned.groupby(train_pdf["category"]).mean()
    scored_rows = records(insights.return_risk_model(spark, data_dir))
    labels = [row["was_returned"] for row in scored_rows]
    baseline_auc = compute_auc(
        [return_rates.get(row["category"], is_returned.mean()) for row in scored_rows],
        labels,
    )
    probabilities = [row["return_probability"] for row in scored_rows]
    assert len(scored_rows) == len(labeled_rows) - len(train_pdf)
    assert compute_auc(probabilities, labels) > baseline_auc
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.03)


def test_return_risk_is_robust_to_duplicate_training_rows(spark):
    def make_orders(method, n_returned, n_completed, **overrides):
        statuses = ["Returned"] * n_returned + ["Completed"] * n_completed
        return [
            make_sale(payment_method=method, order_status=status, **overrides)
            for status in statuses
        ]

    rows = make_orders("PayPal", 0, 5000, product_name="Copied")
    for name in map(str, range(40)):
        rows += make_orders("PayPal", 4, 6, product_name=name) + make_orders(
            "Cash", 1, 9, product_name=name
        )
    rows += [
        make_sale(order_id=method, payment_method=method, order_date=str(CUTOFF))
        for method in ("PayPal", "Cash")
    ]
    risks = dict(
        tuples(
            score_return_risk(make_silver_df(spark, rows), CUTOFF).select(
                "order_id", "return_probability"
            )
        )
    )
    assert risks["PayPal"] > 2 * risks["Cash"]


def test_return_risk_preserves_category_order_with_duplicate_holdout_rows(spark):
    def make_orders(category, method, n_returned, **overrides):
        statuses = ["Returned"] * n_returned + ["Completed"] * (100 - n_returned)
        return [
            make_sale(
                category=category,
                payment_method=method,
                order_status=status,
                **overrides,
            )
            for status in statuses
        ]

    groups = [
        ("Clothing", "Cash", 4),
        ("Clothing", "PayPal", 40),
        ("Books", "Cash", 2),
        ("Books", "PayPal", 30),
    ]
    rows = [
        row
        for group in groups
        for day in ("2024-01-01", str(CUTOFF))
        for row in make_orders(*group, order_date=day)
    ]
    rows += make_orders("Clothing", "Cash", 100, order_date=str(CUTOFF)) * 30
    scored_df = (
        score_return_risk(make_silver_df(spark, rows), CUTOFF)
        .select("return_probability", "category")
        .distinct()
    )
    assert [category for _, category in sorted(tuples(scored_df))] == [
        "Books",
        "Books",
        "Clothing",
        "Clothing",
    ]


def test_return_risk_scores_null_and_unseen_features_without_label_leakage(spark):
    rng = Random(1)
    train_rows = [
        awkward.random_sale(rng) | {"order_date": "2024-01-01"} for _ in range(300)
    ]
    null_features = dict.fromkeys(
        [
            "product_name",
            "category",
            "quantity",
            "unit_price",
            "discount_pct",
            "payment_method",
        ]
    )
    orders = {
        "usual": {"product_name": "Item 1"},
        "null": null_features,
        "unseen": dict.fromkeys(null_features, "777"),
    }
    holdout_rows = [
        make_sale(
            order_id=name, order_date=str(CUTOFF), order_status=status, **features
        )
        for name, features in orders.items()
        for status in ("Completed", "Returned", "Pending")
    ]

    def score_orders(rows):
        scored_df = score_return_risk(make_silver_df(spark, train_rows + rows), CUTOFF)
        return set(tuples(scored_df.select("order_id", "return_probability")))

    scores = score_orders(holdout_rows)
    assert len(scores) == len(orders) and all(
        0 < probability < 1 for _, probability in scores
    )
    assert score_orders(holdout_rows + holdout_rows[1:2] * 50) == scores


@pytest.mark.parametrize(
    "past",
    [
        pytest.param([], id="empty"),
        pytest.param([make_sale()] * 9, id="one_sided"),
        pytest.param([make_sale(), make_sale(order_status="Returned")], id="all_alike"),
        pytest.param(
            [make_sale(), make_sale(order_status="Returned", category="Returned")] * 40,
            id="clear_cut",
        ),
        pytest.param(
            [
                make_sale(order_status=s, category=c)
                for s in ("Completed", "Returned")
                for c in "ab"
            ],
            id="even",
        ),
    ],
)
def test_return_risk_handles_degenerate_training_data(spark, past):
    scored_df = score_return_risk(
        make_silver_df(
            spark, [*past, make_sale(order_date=str(CUTOFF), category="Returned")]
        ),
        CUTOFF,
    )
    ((probability,),) = tuples(scored_df.select("return_probability"))
    assert 0 < probability < 1


def test_segments_converge_and_are_tighter_than_revenue_tiers(spark, data_dir, sold):
    customers_pdf = pd.DataFrame(records(insights.customer_segments(spark, data_dir)))
    purchase_counts = Counter(
        row["customer_id"] for row in sold if (row["order_date"] or NEW_YEAR) < NEW_YEAR
    )
    del purchase_counts[None]
    assert (
        dict(zip(customers_pdf["customer_id"], customers_pdf["frequency"], strict=True))
        == purchase_counts
    )

    customers_pdf = customers_pdf.sort_values(["net_revenue", "customer_id"])
    points = np.log1p(
        customers_pdf[["recency_days", "frequency", "net_revenue"]]
        .to_numpy(float)
        .clip(0)
    )
    points = (points - points.mean(0)) / points.std(0)
    segments = customers_pdf["segment_no"].to_numpy()
    centroids = np.array(
        [points[segments == segment_no].mean(0) for segment_no in range(1, 6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assigned_distances = distances[np.arange(len(points)), segments - 1]
    assert np.mean(assigned_distances <= distances.min(1)) >= 0.95
    assert assigned_distances.sum() <= sum(
        ((tier - tier.mean(0)) ** 2).sum() for tier in np.array_split(points, 5)
    )


def test_identical_customers_share_a_segment(spark):
    rows = [make_sale(customer_id=name, unit_price=None) for name in "abcdefg"] + [
        make_sale(customer_id=None)
    ]
    rows += [
        make_sale(customer_id="a", order_date=str(NEW_YEAR)),
        make_sale(customer_id="undated", order_date=None),
    ]
    recency = (NEW_YEAR - date(2024, 3, 5)).days
    segments_df = customer_segments(make_silver_df(spark, rows), NEW_YEAR)
    assert_same_rows(segments_df, [(name, recency, 1, 0, 1) for name in "abcdefg"])


def split_baskets_at_cutoff(sales):
    before, after = defaultdict(set), defaultdict(set)
    for row in sales:
        if None not in (row["customer_id"], row["product_name"], row["order_date"]):
            (before if row["order_date"] < CUTOFF else after)[row["customer_id"]].add(
                row["product_name"]
            )
    return before, after


def assert_valid_recommendations(recommendations, baskets):
    products = set().union(*baskets.values())
    by_customer = defaultdict(list)
    for customer, *recommendation in sorted(recommendations):
        by_customer[customer].append(recommendation)
    assert by_customer.keys() <= baskets.keys()
    for customer, purchased in baskets.items():
        ranks, names, scores = (
            [recommendation[i] for recommendation in by_customer[customer]]
            for i in range(3)
        )
        assert ranks == list(range(1, min(5, len(products) - len(purchased)) + 1))
        assert (
            len(set(names)) == len(names)
            and set(names) <= products
            and not purchased & set(names)
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )


def test_recommendations_beat_best_seller_baseline(spark, data_dir, sold):
    train_baskets, holdout_baskets = split_baskets_at_cutoff(sold)
    recommendations = tuples(insights.product_recommendations(spark, data_dir))
    assert_valid_recommendations(recommendations, train_baskets)
    buyer_counts = Counter(
        name for purchased in train_baskets.values() for name in purchased
    )
    best_sellers = sorted(buyer_counts, key=lambda name: (-buyer_counts[name], name))
    baseline_hits = sum(
        len(
            holdout_baskets[customer].intersection(
                [
                    name
                    for name in best_sellers[: len(purchased) + 5]
                    if name not in purchased
                ][:5]
            )
        )
        for customer, purchased in train_baskets.items()
    )
    assert (
        sum(
            name in holdout_baskets[customer]
            for customer, _, name, _ in recommendations
        )
        > baseline_hits
    )


def test_recommends_remaining_products_when_few_are_unpurchased(spark, any_size):
    rng = Random(2)
    rows = [awkward.random_sale(rng) for _ in range(200)]
    names = sorted({row["product_name"] for row in rows} - {None})
    rows += [
        make_sale(customer_id="has all", product_name=name, category=None)
        for name in names
    ]
    rows += [
        make_sale(customer_id="lacks two", product_name=name) for name in names[:-2]
    ]
    silver_df = make_silver_df(spark, rows)
    train_baskets, _ = split_baskets_at_cutoff(
        records(silver_df.where("order_status = 'COMPLETED'"))
    )
    assert_valid_recommendations(tuples(recommend(silver_df, CUTOFF)), train_baskets)
