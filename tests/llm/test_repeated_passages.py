"""Test suffix sorting and repeated passage removal against brute-force implementations."""

from __future__ import annotations

import os
import re
import tracemalloc
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oreline.llm import queries
from oreline.llm.induced_sorting import sort_suffixes
from oreline.llm.repeated_passages import RepeatSearchConfig, remove_repeated_passages
from oreline.llm.spill import BucketQueue, Workspace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_documents_df_with_ids,
    generate_prose,
)


def brute_force_remove_passages(texts, min_bytes):
    """Yield the removed spans and remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + min_bytes]
        for data in encoded_texts
        for i in range(len(data) - min_bytes + 1)
    )
    for data in encoded_texts:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - min_bytes + 1):
            if window_counts[data[i : i + min_bytes]] > 1:
                removal_mask[i : i + min_bytes] = b"x" * min_bytes
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        yield spans, bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )


@settings(max_examples=120)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(1, 5), max_size=9), st.integers(1, 12)),
        max_size=6,
    ),
    st.integers(9, 18),
)
def test_suffix_and_lcp_arrays_match_naive_sort(runs, log2_memory_bytes):
    text = [symbol for pattern, n_repeats in runs for symbol in pattern * n_repeats] + [
        0
    ]
    blocks = list(
        sort_suffixes(np.array(text, np.uint16), 6, Workspace(1 << log2_memory_bytes))
    )
    positions, lcp = (
        np.concatenate(column).tolist() for column in zip(*blocks, strict=True)
    )
    assert positions == sorted(range(len(text)), key=lambda i: text[i:], reverse=True)
    assert lcp == [0] + [
        len(os.path.commonprefix([text[a:], text[b:]])) for a, b in pairwise(positions)
    ]


def test_external_sort_peak_memory_is_below_suffix_array_size():
    text = np.append(
        np.random.default_rng(1).integers(1, 9, 600_000, np.uint16), np.uint16(0)
    )
    data = text.astype(np.uint8).tobytes()
    n_sorted = 0
    tracemalloc.start()
    try:
        for positions, lcp in sort_suffixes(text, 9, Workspace(256 << 10)):
            n_sorted += len(positions)
            if len(positions) > 1:
                greater, smaller = (data[i : i + 40] for i in positions[-2:])
                assert (
                    greater > smaller
                    and len(os.path.commonprefix([greater, smaller])) == lcp[-1]
                )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_sorted == len(text) and peak_bytes < 8 * len(text)


def test_bucket_queue_preserves_order_when_spilling_to_disk():
    queue = BucketQueue(2, 1, np.int32, Workspace(8))
    for start in (0, 3, 6):
        queue.push(
            np.array([0, 1, 1]), np.arange(start, start + 3, dtype=np.int32)[None]
        )
    popped = [queue.pop(1, 3), queue.pop(1, 3), queue.pop(0, 9), queue.pop(0, 9)]
    queue.close()
    assert [batch[0].tolist() for batch in popped] == [
        [1, 2, 4, 5],
        [7, 8],
        [0, 3, 6],
        [],
    ]


@pytest.mark.parametrize(
    "search",
    [RepeatSearchConfig(40), RepeatSearchConfig(40, 2500, Workspace(1 << 16))],
    ids=["plain", "hot"],
)
def test_passage_removal_matches_brute_force(spark, search):
    rng = Random(3)
    passage = generate_prose(rng, 1)
    long_text = generate_prose(rng, 400)
    texts = EDGE_CASE_TEXTS + [
        f"{generate_prose(rng, 1)}{passage}{generate_prose(rng, 1)}" for _ in range(120)
    ]
    texts += [
        long_text,
        long_text[-41:],
        long_text[28_000:28_900],
        "ab" * 20,
        "cd" * 21,
        "y" * 3000,
        "z" * 40,
    ]
    texts += [
        f"{delimiter}{'0123456789' * 3}ABCDEFGHI{delimiter}" for delimiter in "()"
    ]
    actual_rows = collect_sorted_by_id(
        remove_repeated_passages(make_documents_df(spark, texts), search)
    )
    assert [(row["spans"], row["kept"]) for row in actual_rows] == list(
        brute_force_remove_passages(texts, 40)
    )


def test_rows_are_identified_by_text_not_doc_id(spark):
    rows = [
        (1, "same words twice"),
        (1, "same words twice"),
        (1, "quite another"),
        (None, "nameless same words"),
    ]
    result_df = remove_repeated_passages(
        make_documents_df_with_ids(spark, rows), RepeatSearchConfig(5)
    )
    assert Counter(row["kept"] for row in collect_sorted_by_id(result_df)) == {
        b"": 2,
        b"quite another": 1,
        b"nameless ": 1,
    }


def test_report_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = [
        row["text"]
        for row in collect_sorted_by_id(queries.read(spark, data_dir, "documents"))
    ]
    expected = [
        (len(spans), len(remaining_bytes), sha256(remaining_bytes).hexdigest())
        for spans, remaining_bytes in brute_force_remove_passages(texts, 400)
    ]
    actual_rows = collect_sorted_by_id(
        queries.repeated_passages_report(spark, data_dir)
    )
    assert [
        (row["n_spans"], row["n_bytes"] - row["n_removed"], row["kept_sha256"])
        for row in actual_rows
    ] == expected
