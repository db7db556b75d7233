"""Test the generic operators against brute-force results, covering hot keys, nulls and ties."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, combinations, pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from oreline.operators.clustering import k_means, assign_cluster
from oreline.operators.cooccurrence import find_frequent_pairs
from oreline.operators.duplicates import greatest_per_key, diff_multisets
from oreline.operators.gaps import find_missing_ranges
from oreline.operators.proportional_fit import build_full_grid, proportional_fit
from oreline.operators.quantiles import approx_quantiles, exact_quantiles
from oreline.operators.ranking import add_global_rank, value_counts
from oreline.operators.repeat import repeat_rows
from oreline.operators.sampling import stratified_sample
from oreline.operators.sequences import KeyedSequences
from oreline.operators.sketches import (
    build_distinct_sketches,
    find_frequent_values,
    roll_up_sketches,
)
from oreline.session import temporary_conf, create_local_df
from tests.compare import assert_same_rows, tuples
from tests.samples import LARGE_DATA_SETTINGS


def generate_skewed_keys(rng, n_rows):
    return [
        rng.choice(["hot", None, f"key {rng.randrange(40)}"]) for _ in range(n_rows)
    ]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_keyed_sequences_match_window_semantics(spark, any_size):
    rng = Random(1)
    keys = generate_skewed_keys(rng, 400)
    rows = [
        (key, position, position if rng.random() < 0.02 else None)
        for position, key in enumerate(keys)
    ]
    expected = []
    for key, group_rows in group_by_key(
        (key, (position, mark)) for key, position, mark in rows
    ).items():
        previous = None
        for row_number, (position, mark) in enumerate(group_rows, start=1):
            expected.append(
                (key, position, mark, previous, row_number, len(group_rows))
            )
            previous = previous if mark is None else mark
    rng.shuffle(rows)
    sequences = KeyedSequences.of(
        create_local_df(spark, rows, "key string, place int, mark int"),
        ["key"],
        ["place"],
    )
    sequences = sequences.with_previous("previous", F.col("mark")).with_running_count(
        "number", F.lit(1)
    )
    assert_same_rows(sequences.with_total_count("size", F.lit(1)).rows, expected)


def test_hot_key_is_split_across_tasks(spark):
    df = spark.range(9000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    with temporary_conf(spark, LARGE_DATA_SETTINGS):
        sequences = KeyedSequences.of(df, ["key"], ["id"])
        slice_sizes = [
            size for _, size in tuples(sequences.sliced.groupBy("_slice").count())
        ]
    assert sum(slice_sizes) == 3000 and max(slice_sizes) < 1500


def test_ranks_and_running_totals_continue_across_range_partitions(spark, any_size):
    rng = Random(2)
    rows = [
        (row_id, Decimal(rng.randrange(-(10**20), 10**20)).scaleb(-2))
        for row_id in range(300)
    ]
    amounts_df = create_local_df(spark, rows, "id int, amount decimal(38,2)")
    rows.sort(key=lambda row: -row[1])
    totals = accumulate(amount for _, amount in rows)
    expected = [
        (*row, rank, total)
        for rank, (row, total) in enumerate(zip(rows, totals, strict=True), start=1)
    ]
    assert_same_rows(
        add_global_rank(
            amounts_df, [F.desc("amount"), F.asc("id")], {"running": "amount"}
        ),
        expected,
    )


def test_value_counts_breaks_ties_by_code_point_with_nulls_last(spark):
    values = [None, "\U0001f600", "\uff5e", "a", "B", "often", "often"]
    counts_df = value_counts(
        create_local_df(spark, [(value,) for value in values], "value string"), "value"
    )
    assert [row[0] for row in tuples(counts_df)] == [
        "often",
        "B",
        "a",
        "\uff5e",
        "\U0001f600",
        None,
    ]


def test_greatest_per_key_selects_entire_row(spark):
    df = create_local_df(
        spark,
        [("a", 9, 1), ("a", None, 2), ("a", 1, 2), ("b", None, None)],
        "key string, x int, t int",
    )
    assert_same_rows(
        greatest_per_key(df, "key", ["t"]), [("a", 1, 2), ("b", None, None)]
    )


def test_diff_multisets_reports_extra_duplicate_as_change(spark):
    common_rows = [("same", None), ("copied", 1), (None, 1)]
    schema = "key string, x int"
    previous = [*common_rows, ("gone", 1), (None, 2)]
    current = [*common_rows, ("copied", 1), ("new", 1)]
    assert_same_rows(
        diff_multisets(
            create_local_df(spark, previous, schema),
            create_local_df(spark, current, schema),
            "key",
        ),
        [
            ("copied", "changed", 1, 2, 0, 1),
            ("gone", "removed", 1, 0, 1, 0),
            ("new", "added", 0, 1, 0, 1),
            (None, "changed", 2, 1, 1, 0),
        ],
    )


def test_missing_ranges(spark, any_size):
    rng = Random(8)
    numbers = {
        "dense": [number for number in range(-70, 700) if rng.random() < 0.97],
        "edges": [0, 62, 63, 64, 127, 129, 191, 192, *range(256, 384), 10**17],
        None: [5, 5, 7],
        "single": [1],
    }
    df = create_local_df(
        spark,
        [(key, n) for key in numbers for n in [*numbers[key], None]],
        "key string, n bigint",
    )
    expected = [
        (key, a + 1, b - 1)
        for key in numbers
        for a, b in pairwise(numbers[key])
        if b - a > 1
    ]
    assert_same_rows(find_missing_ranges(df, ["key"], "n"), expected)


def test_repeat_rows_numbers_copies_across_runs(spark):
    df = create_local_df(spark, [(0,), (-1,), (None,), (3,), (7,)], "times int")
    expected = [(times, copy_no) for times in (3, 7) for copy_no in range(1, times + 1)]
    assert_same_rows(repeat_rows(df, F.col("times"), run_length=3), expected)


def test_exact_quantiles(spark, any_size):
    rng = Random(3)
    quantiles = {"low": 0.1, "median": 0.5, "top": 1.0}
    rows = [
        (key, rng.choice([None, *range(30)])) for key in generate_skewed_keys(rng, 500)
    ]
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(Fraction(str(q)) * len(values)) - 1]
                for q in quantiles.values()
            ),
        )
        for key, values in group_by_key(
            row for row in rows if row[1] is not None
        ).items()
    ]
    assert_same_rows(
        exact_quantiles(
            create_local_df(spark, rows, "key string, x int"), ["key"], "x", quantiles
        ),
        expected,
    )


@pytest.mark.parametrize("offset", [0, 10**18], ids=["usual", "too_long_for_a_double"])
def test_approx_quantiles_returns_input_values_within_rank_tolerance(spark, offset):
    amount_expr = f"cast({offset} + pmod(xxhash64(id), 1000000) * 0.01 AS decimal(27,2)) AS amount"
    df = spark.range(120_000).selectExpr(
        "CASE WHEN id < 3 THEN 'few' END AS key", amount_expr
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    groups = {key: sorted(values) for key, values in group_by_key(tuples(df)).items()}
    actual = tuples(approx_quantiles(df, ["key"], "amount", quantiles))
    assert {key: size for key, size, *_ in actual} == {"few": 3, None: 119_997}
    for key, size, *estimates in actual:
        for q, estimate in zip(quantiles.values(), estimates, strict=True):
            n_below = bisect_left(groups[key], estimate)
            n_at_or_below = bisect_right(groups[key], estimate)
            assert (
                n_below < n_at_or_below
                and n_below <= (q + 0.001) * size + 1
                and n_at_or_below >= (q - 0.001) * size - 1
            )


def test_sketches_count_each_value_once_across_groups(spark):
    df = spark.range(150_000).selectExpr(
        "id div 50000 AS part", "string(id % 70000) AS value"
    )
    df = df.unionByName(
        create_local_df(spark, [(3, ""), (3, None)], "part bigint, value string")
    )
    sketches_df = build_distinct_sketches(df, ["part"], "value")
    estimate = F.hll_sketch_estimate("sketch")
    expected = {0: 50_000, 1: 50_000, 2: 50_000, 3: 1}
    assert dict(tuples(sketches_df.select("part", estimate))) == pytest.approx(
        expected, rel=0.05
    )
    assert tuples(roll_up_sketches(sketches_df, []).select("row_count", estimate)) == [
        (150_001, pytest.approx(70_001, rel=0.05))
    ]


def test_finds_frequent_values_in_high_cardinality_column(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 480 = 1 THEN '' WHEN id % 1050 = 2 THEN 'below' ELSE hex(id) END"
    df = spark.range(300_000).selectExpr(f"{value_expr} AS value")
    actual = tuples(find_frequent_values(df, "value", 0.002))
    assert {value: row_count for value, row_count, _ in actual} == pytest.approx(
        {"hot": 100_000, "": 625}, abs=300
    )
    assert {total for *_, total in actual} == {300_000}


def test_stratified_sample_depends_on_seed_but_not_row_order(spark, any_size):
    rng = Random(4)
    rows = [
        (key, rng.choice([None, *range(20)])) for key in generate_skewed_keys(rng, 300)
    ]

    def draw_sample(population, seed):
        df = create_local_df(spark, population, "key string, x int")
        return Counter(tuples(stratified_sample(df, ["key"], 4, seed, buckets=2)))

    sample = draw_sample(rows, 1)
    stratum_sizes = Counter(key for key, _ in rows)
    assert sample == draw_sample(rows[::-1], 1) != draw_sample(rows, 2)
    assert Counter((key, x) for key, _, _, x in sample) <= Counter(rows)
    expected = [
        (key, i + 1, size)
        for key, size in stratum_sizes.items()
        for i in range(min(size, 4))
    ]
    assert_same_rows([row[:3] for row in sample.elements()], expected)


def test_stratified_sample_selects_duplicate_rows_with_equal_probability(spark):
    # In each of 1,000 strata, 5 of the 20 rows are identical. Sampling 4 uniformly selects about 1,000 of them (std dev 25).
    df = spark.range(20_000).selectExpr(
        "id div 20 AS stratum", "if(id % 20 < 5, -1, id) AS x"
    )
    assert stratified_sample(df, ["stratum"], 4, seed=0).filter(
        "x = -1"
    ).count() == pytest.approx(1000, abs=100)


@pytest.mark.parametrize(
    "narrow_basket", [64, 4, 0], ids=["listed", "both", "multiplied"]
)
def test_frequent_pairs(spark, narrow_basket):
    rng = Random(5)
    items = [f"item {i}" for i in range(25)]
    baskets = [
        sorted(rng.sample(items, rng.choice([1, 2, 3, 3, 12]))) for _ in range(60)
    ] * 2 + [sorted(items)]
    item_counts = Counter(item for basket in baskets for item in basket)
    expected = [
        (
            a,
            b,
            pair_count,
            item_counts[a],
            item_counts[b],
            pair_count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), pair_count in Counter(
            pair for basket in baskets for pair in combinations(basket, 2)
        ).items()
        if pair_count * 20 >= len(baskets)
    ]
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket + basket[:1]
    ]
    purchases_df = create_local_df(spark, rows, "basket int, item string")
    assert 0 < len(expected) < math.comb(len(items), 2)
    assert_same_rows(
        find_frequent_pairs(
            purchases_df, ["basket"], "item", 2, Fraction(1, 20), narrow_basket, 8
        ),
        expected,
    )


def test_proportional_fit_matches_numpy_reference(spark):
    observed = np.random.default_rng(6).integers(-14, 9, (4, 3, 5)).clip(0)
    observed[0, :, 0] = observed[:, 0, 1] = observed[1, 1, :] = 2
    expected = np.ones(observed.shape)
    for axis in (2, 1, 0) * 5:
        marginals = expected.sum(axis, keepdims=True)
        expected *= observed.sum(axis, keepdims=True) / np.where(
            marginals > 0, marginals, 1
        )
    cells = list(product(*map(range, observed.shape)))
    nonzero_rows = [(*cell, int(observed[cell])) for cell in cells if observed[cell]]
    grid_df = build_full_grid(
        create_local_df(spark, nonzero_rows, "a int, b int, c int, n bigint"), "abc"
    ).fillna(0)
    fitted_df = proportional_fit(
        grid_df, "n", list(combinations("abc", 2)), 5, "expected"
    )
    assert (expected == 0).any()
    assert_same_rows(
        fitted_df,
        [(*cell, int(observed[cell]), float(expected[cell])) for cell in cells],
    )


def test_k_means_recovers_clusters_from_noisy_initialization(spark):
    rng = Random(7)
    true_centroids = [(-1.5, -1.0), (0.0, 1.5), (1.5, -0.5)]
    rows = [
        (
            cluster,
            rng.choice([cluster, cluster, 0, 1, 2]),
            rng.gauss(x, 0.1),
            rng.gauss(y, 0.1),
        )
        for cluster, (x, y) in enumerate(true_centroids)
        for _ in range(100)
    ]
    points_df = create_local_df(spark, rows, "home int, start int, x double, y double")
    centroids = k_means(points_df, ["x", "y"], F.col("start"))
    assert_same_rows(
        points_df.select("home", assign_cluster(["x", "y"], centroids)).distinct(),
        [(0, 1), (1, 2), (2, 3)],
    )


@pytest.mark.parametrize(
    ("values", "groups"), [([0.0] * 30 + [1.0, 1.001, 9.0], 4), ([0.0] * 30 + [1.0], 2)]
)
def test_k_means_has_no_empty_clusters_given_enough_distinct_points(
    spark, values, groups
):
    rows = [(4 * i // len(values), value) for i, value in enumerate(values)]
    points_df = create_local_df(spark, rows, "start int, x double")
    clusters_df = points_df.select(
        assign_cluster(["x"], k_means(points_df, ["x"], F.col("start")))
    ).distinct()
    assert_same_rows(clusters_df, [(cluster,) for cluster in range(1, groups + 1)])
