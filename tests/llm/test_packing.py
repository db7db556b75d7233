"""Tests for sequence packing: every token ID is preserved exactly once, with little padding."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from oreline.llm import queries, tokenizing
from oreline.llm.packing import (
    assemble_sequences,
    pack_pieces,
    pack_tightly,
    plan_patterns,
    plan_transfers,
)
from oreline.llm.tokenizing import (
    ID_TYPE,
    NormalizingEncoder,
    TextEncoder,
    Vocabulary,
    WordEncoder,
    tokenize_documents,
)
from oreline.session import create_local_df
from tests.compare import assert_same_rows, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_prose,
)


def vocabulary_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def check_and_count_sequence_tokens(pieces):
    """Assert that each sequence's pieces are contiguous and return the token count per sequence."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == token_counts[piece["sequence_id"]]
        token_counts[piece["sequence_id"]] += piece["length"]
    assert sorted(token_counts) == list(range(len(token_counts)))
    return list(token_counts.values())


@settings(max_examples=200)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 10**12)))
def test_plan_places_every_piece_with_bounded_pattern_count(histogram):
    patterns = plan_patterns(histogram, 30)
    placed_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.used
            == sum(length * copies for length, copies in pattern.pieces.items())
            <= 30
        )
        placed_counts.update(
            {
                length: copies * pattern.count
                for length, copies in pattern.pieces.items()
            }
        )
    assert placed_counts == histogram and len(patterns) <= 2 * len(histogram)


def test_plan_fills_shortest_pack_first():
    patterns = plan_patterns({8: 1, 6: 2, 2: 1}, 10)
    assert [(pattern.count, pattern.pieces) for pattern in patterns] == [
        (1, {8: 1}),
        (1, {6: 1, 2: 1}),
        (1, {6: 1}),
    ]


@pytest.mark.parametrize("kind", [WordEncoder, NormalizingEncoder])
def test_cached_word_encoding_matches_full_text_encoding(monkeypatch, kind):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 20_000)
    tokenizer_json = Path(vocabulary_path(queries.VOCABULARY_FILE)).read_text(
        encoding="utf-8"
    )
    word_encoder = kind(tokenizer_json)
    text_encoder = TextEncoder(tokenizer_json)
    rng = Random(17)
    # Synthetic input: combining marks that compose in only one case, special casing, punctuation and unusual whitespace.
    fragments = [
        *"aJjISsÉéßÿµİΣ×7.,!?'\u030c\u0301\u0307\xa0\x85\x1c\t    ",
        "Rain",
        "'S",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    batches = [
        [""],
        ["", " "],
        [f"{char} a{char} {char}B. a{char}," for char in map(chr, range(0x250))],
    ]
    batches += [
        ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
        for _ in range(10)
    ]
    for texts in map(pa.array, batches):
        for actual, expected in zip(
            word_encoder.encode(texts), text_encoder.encode(texts), strict=True
        ):
            assert actual.tolist() == expected.tolist()


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_documents_round_trip_through_packed_sequences(
    spark, monkeypatch, name, by_word
):
    monkeypatch.setattr(tokenizing, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 15_000)
    rng = Random(15)
    texts = EDGE_CASE_TEXTS + [
        "It's 12 <|endoftext|>x é ́a ΟΔΟΣ İ \x1c\x85 'll",
        *["same"] * 600,
    ]
    texts += [generate_prose(rng, n_lines) for n_lines in range(1, 30)]
    packed_df = pack_pieces(
        tokenize_documents(
            make_documents_df(spark, texts),
            Vocabulary(vocabulary_path(name), 2, by_word),
            100,
        ),
        100,
    )
    sequences = {
        row["sequence_id"]: row
        for row in records(assemble_sequences(packed_df, 7, 100))
    }
    pieces = records(packed_df)
    actual = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = np.frombuffer(sequences[piece["sequence_id"]]["ids"], ID_TYPE)
        actual[piece["doc_id"]] += token_ids[piece["offset"] :][
            : piece["length"]
        ].tolist()

    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert actual == dict(enumerate(expected))
    assert max(check_and_count_sequence_tokens(pieces)) == 100
    for row in sequences.values():
        padding = np.frombuffer(row["ids"], ID_TYPE)[row["n_tokens"] :].tolist()
        assert padding == (
            [] if row["n_tokens"].bit_count() == 1 else [7] * (100 - row["n_tokens"])
        )


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(spark):
    rows = [(doc_id, 0, 1 + doc_id % 3, "mine", 5) for doc_id in range(900)] + [
        (None, None, 2, None, None)
    ] * 3
    pieces_df = create_local_df(
        spark, rows, "doc_id long, start long, length long, rank string, offset int"
    )
    packed_df = pack_pieces(pieces_df, 16)
    assert_same_rows(pack_pieces(pieces_df.repartition(5), 16), packed_df)
    assert (
        sum(check_and_count_sequence_tokens(records(packed_df))) == 1806
        and packed_df.filter("rank = 'mine'").count() == 900
    )
    with pytest.raises(ValueError, match="300 pieces"):
        pack_pieces(pieces_df, 2)


@settings(max_examples=300)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 10**12) | st.integers(1, 5)),
    st.integers(1, 8),
)
def test_transfers_move_all_source_tokens_and_bound_padding(histogram, min_gap):
    patterns = plan_patterns(histogram, 30)
    transfers = plan_transfers(patterns, 30, min_gap)
    n_retained = min(
        (transfer.first_source for transfer in transfers),
        default=sum(pattern.count for pattern in patterns),
    )
    source_tokens, moved_tokens = Counter(), Counter()
    for pattern in patterns:
        source_tokens[pattern.used] += pattern.used * max(
            min(pattern.first + pattern.count - n_retained, pattern.count), 0
        )
    for source_length, _, shift, first_target, gap, capacity in transfers:
        assert gap >= min_gap and first_target + capacity // gap <= n_retained
        moved_tokens[source_length] += min(
            shift + source_tokens[source_length], capacity
        ) - max(shift, 0)
    assert moved_tokens == source_tokens and len(transfers) <= 30
    assert (
        30 * n_retained - sum(length * count for length, count in histogram.items())
        < (min_gap - 1) * n_retained + 30
    )


@pytest.mark.parametrize(
    "lengths",
    [
        [],
        [7],
        [51] * 300,
        [34] * 99,
        [90] * 50,
        [100, 99, 1] * 9,
        Random(16).choices(range(40, 101), k=400),
    ],
    ids=["none", "one", "over_half", "over_a_third", "narrow_gaps", "fitting", "mixed"],
)
def test_tight_packing_preserves_tokens_and_minimizes_sequence_count(spark, lengths):
    ids_by_doc = {
        doc_id: np.arange(length, dtype=ID_TYPE) + 1000 * doc_id
        for doc_id, length in enumerate(lengths)
    }
    rows = [
        (doc_id, 200, len(token_ids), token_ids.tobytes(), "mine")
        for doc_id, token_ids in ids_by_doc.items()
    ]
    input_df = create_local_df(
        spark, rows, "doc_id long, start long, length long, ids binary, gap string"
    )
    pieces = records(pack_tightly(input_df, 100, min_gap=1))
    actual = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == 200 + len(actual[piece["doc_id"]]) // 4
        assert len(piece["ids"]) == 4 * piece["length"] > 0 and piece["gap"] == "mine"
        actual[piece["doc_id"]] += piece["ids"]
    assert actual == {
        doc_id: token_ids.tobytes() for doc_id, token_ids in ids_by_doc.items()
    }
    token_counts = check_and_count_sequence_tokens(pieces)
    assert max(token_counts, default=0) <= 100 and len(token_counts) == -(
        -sum(lengths) // 100
    )


def test_no_transfers_when_gap_is_too_small_or_no_sequence_is_saved():
    assert plan_transfers(plan_patterns({97: 1000}, 100), 100, min_gap=4) == []
    assert plan_transfers(plan_patterns({60: 2}, 100), 100, min_gap=4) == []


def test_packing_report_has_high_utilization_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.VOCABULARY_FILE))
    texts = [
        row["text"]
        for row in collect_sorted_by_id(queries.read(spark, data_dir, "documents"))
    ]
    ids_by_doc = [
        np.array([*encoding.ids, 2], ID_TYPE)
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    pieces = records(queries.packing_report(spark, data_dir))
    for piece in pieces:
        token_ids = ids_by_doc[piece["doc_id"]]
        assert piece["doc_tokens"] == len(token_ids)
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]]
        )
    token_counts = check_and_count_sequence_tokens(pieces)
    assert max(token_counts) <= 4096 and sum(token_counts) == sum(
        map(len, ids_by_doc)
    ) > 0.99 * 4096 * len(token_counts)
