"""Tests for near-duplicate grouping and connected components, checked against brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations, pairwise
from random import Random

import pytest

from oreline.llm import queries
from oreline.llm.components import connected_components
from oreline.llm.minhash import MinHash
from oreline.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from oreline.session import temporary_conf, create_local_df
from tests.compare import assert_same_rows, tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_documents_df_with_ids,
    generate_prose,
    words,
)
from tests.samples import LARGE_DATA_SETTINGS


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(texts, shingle_size):
    token_lists = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in token_lists
    ]
    nodes = range(len(shingles))
    edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]) > 0
    ]
    return [
        (node, len(shingles[node]), root, node == root)
        for node, root in find_connected_components(nodes, edges).items()
    ]


def test_finds_components_in_chain_star_and_random_graphs(spark):
    random = Random(4)
    edges = [
        *pairwise(random.sample(range(40), 40)),
        *((leaf, 199) for leaf in range(100, 199)),
    ]
    edges += [
        (random.randrange(-90, 0), random.randrange(-90, 0)) for _ in range(60)
    ] * 2
    roots_df = connected_components(
        create_local_df(spark, [*edges, (500, 500), (None, 1)], "a long, b long")
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(
        roots_df, [(node, root) for node, root in expected.items() if node != root]
    )


@pytest.mark.parametrize(
    ("settings", "block_bytes"),
    [({}, 1 << 20), (LARGE_DATA_SETTINGS, 20_000)],
    ids=["small", "large"],
)
def test_groups_match_brute_force_for_dense_cluster_near_similarity_threshold(
    spark, settings, block_bytes
):
    random = Random(5)
    base_words = words(random, 100)
    variants = [
        [word + "x" * (random.random() < 0.03) for word in base_words]
        for _ in range(40)
    ]
    texts = [
        " ".join(
            word + "y" * (random.random() < 0.01) for word in random.choice(variants)
        )
        for _ in range(160)
    ]
    boundary_words = words(random, 54)
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:44]),
        " ".join(boundary_words[11:]),
        "Two words",
        "two\tWORDS ",
        "É",
        "é",
    ]
    texts += EDGE_CASE_TEXTS * 2 + [generate_prose(random)] * 60
    with temporary_conf(spark, settings):
        assert_same_rows(
            near_duplicate_groups(
                make_documents_df(spark, texts), MinHash(), block_bytes
            ),
            brute_force_near_duplicates(texts, 5),
        )


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = generate_prose(Random(6))
    rows = [
        (2, text),
        (2, text),
        (3, text + " more"),
        (4, "other"),
        (5, None),
        (6, None),
        (None, text),
    ]
    assert_same_rows(
        drop_near_duplicates(make_documents_df_with_ids(spark, rows)),
        [rows[0], *rows[3:]],
    )


def test_near_duplicates_report_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = [
        row["text"]
        for row in collect_sorted_by_id(queries.read(spark, data_dir, "documents"))
    ]
    assert sorted(
        tuples(queries.near_duplicates_report(spark, data_dir))
    ) == brute_force_near_duplicates(texts, 4)
