"""Tests for benchmark contamination detection, checked against a brute-force sliding-window reference."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from oreline.llm.decontamination import (
    SeedConfig,
    drop_contaminated,
    flag_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_prose,
    words,
)


def make_benchmark_df(spark, texts):
    return make_documents_df(spark, texts).withColumnRenamed("doc_id", "item_id")


def brute_force_overlap(doc, items):
    """Count the overlapping benchmark items and the document words they cover.

    Each 13-word window with at least 11 matches covers the span from its first matching word to its last.
    """
    matched_item_ids, covered_positions = set(), set()
    for item_id, item in enumerate(items):
        for doc_start in range(len(doc) - 12):
            for item_start in range(len(item) - 12):
                matches = [
                    doc_start + offset
                    for offset in range(13)
                    if doc[doc_start + offset] == item[item_start + offset]
                ]
                if len(matches) >= 11:
                    matched_item_ids.add(item_id)
                    covered_positions.update(range(matches[0], matches[-1] + 1))
    return len(matched_item_ids), len(covered_positions)


def test_flags_overlaps_with_at_most_two_substitutions(spark):
    item = [f"word{i}" for i in range(13)]
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join("other" if i in positions else word for i, word in enumerate(item))
        for positions in substitutions
    ]
    flagged_rows = collect_sorted_by_id(
        flag_contamination(
            make_documents_df(spark, texts), make_benchmark_df(spark, [" ".join(item)])
        )
    )
    assert [row["contaminated"] for row in flagged_rows] == [
        len(positions) <= 2 for positions in substitutions
    ]


def test_overlap_counts_match_brute_force(spark, any_size):
    random = Random(7)
    items = [words(random, random.randint(13, 30)) for _ in range(4)]
    docs = []
    for _ in range(80):
        sampled_items = random.sample(items, 2)
        passages = [
            item[random.randrange(8) :] + words(random, random.randrange(5))
            for item in sampled_items
        ]
        docs.append(
            [
                word + "x" * (random.random() < 0.2)
                for passage in passages
                for word in passage
            ]
        )
    flagged_df = flag_contamination(
        make_documents_df(spark, map(" ".join, docs)),
        make_benchmark_df(spark, map(" ".join, items)),
    )
    assert [
        (row["n_items"], row["n_overlap_words"])
        for row in collect_sorted_by_id(flagged_df)
    ] == [brute_force_overlap(d, items) for d in docs]


def test_ignores_case_and_punctuation_and_requires_full_match_for_short_items(spark):
    short_item = "which élan vital moves the seven old stones"
    filler = generate_prose(Random(8), 3000)
    clean_texts = [
        *EDGE_CASE_TEXTS,
        filler,
        short_item.replace("stones", "rocks"),
        "yes or no",
        short_item[:23],
        short_item[23:],
    ]
    contaminated_texts = [
        f"{filler}\n“Which ÉLAN-vital”, moves\nthe (seven) old stones?"
    ]
    clean_df = drop_contaminated(
        make_documents_df(spark, clean_texts + contaminated_texts),
        make_benchmark_df(spark, [None, "", "yes or no", short_item, short_item]),
    )
    assert [row["text"] for row in collect_sorted_by_id(clean_df)] == clean_texts


def test_rejects_seed_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SeedConfig(masks=("1111111",))
