"""Tests for conversation formatting and parsing. All turns are synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql import functions as F

from oreline.llm.chat import (
    PART_TYPE,
    format_conversations,
    extract_loss_text,
    parse_turns,
    find_segmented_conversations,
    text_parts,
)
from oreline.session import create_local_df
from tests.llm.corpus import collect_sorted_by_id


def make_text_turns_df(spark, rows):
    turns_df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.withColumn("parts", text_parts(F.col("text")))


def test_round_trip_preserves_arbitrary_roles_and_text(spark):
    random = Random(14)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<|image|>",
        "assistant",
        "\n",
        "\\",
        "|",
        "<",
        "\U0001f600",
        "$1",
        "x" * 900,
    ]

    def generate_text():
        return "".join(random.choices(fragments, k=random.randrange(7)))

    conversations = [
        [
            (random.choice(["assistant", "user", generate_text()]), generate_text())
            for _ in range(size)
        ]
        for size in range(1, 60)
    ]
    conversations.append([("assistant", "\\<|" * 200_000)])
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(conversations)
        for turn, message in enumerate(turns)
    ]
    formatted_df = format_conversations(
        make_text_turns_df(spark, random.sample(rows, len(rows)))
    )
    parsed_df = formatted_df.withColumns(
        {
            "turns": parse_turns(F.col("text")),
            "trained": extract_loss_text(F.col("text"), F.col("loss_spans")),
        }
    )
    for turns, row in zip(
        conversations, collect_sorted_by_id(parsed_df, "conv_id"), strict=True
    ):
        assert [(turn["role"], turn["text"]) for turn in row["turns"]] == turns
        assert row["trained"] == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert row["text"].count("<|") == 2 * len(turns)


def test_formats_attachments_as_ordered_placeholders_with_token_counts(spark):
    question = [
        {"type": "image", "uri": "a.png", "width": 1024, "height": 513},
        {"type": "text", "text": "<"},
        {"type": "text", "text": "|image|>"},
        {"type": "audio", "uri": "b.wav", "seconds": 2.1},
        None,
    ]
    answer = [
        {"type": "text", "text": "See"},
        {"type": "document", "uri": None},
        {"type": "gesture", "text": "!"},
    ]
    rows = [(1, 0, "user", question), (1, 1, "assistant", answer), (1, 2, "user", None)]
    turns_df = create_local_df(
        spark, rows, f"conv_id long, turn int, role string, parts array<{PART_TYPE}>"
    )
    (row,) = collect_sorted_by_id(format_conversations(turns_df), "conv_id")
    assert row["text"] == (
        "<|im_start|>user\n<|image|><\\|image|><|audio|><|im_end|>\n"
        "<|im_start|>assistant\nSee<|document|>!<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [
        (row["text"][a["start"] : a["end"]], a["uri"], a["tokens"])
        for a in row["attachments"]
    ] == [
        ("<|image|>", "a.png", 1024),
        ("<|audio|>", "b.wav", 75),
        ("<|document|>", None, 768),
    ]
    assert row["attachment_tokens"] == 1867
    assert [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]] == [
        "See",
        "!",
    ]


def test_orders_ties_nulls_and_duplicates_deterministically_across_segments(spark):
    rows = [
        (None, -1, None, None),
        (None, 0, "a", "x"),
        (None, 0, "a", "x"),
        (None, 0, "a", "y"),
        (None, 0, "b", "w"),
    ]
    rows += [(None, 5, "a", "z"), (None, None, "a", "last")]
    turns_df = make_text_turns_df(spark, rows[::-1]).withColumns(
        {"segment": F.lit("own"), "turns": F.lit(1)}
    )
    segments = collect_sorted_by_id(
        format_conversations(turns_df, turns_per_segment=2), "segment"
    )
    assert len(segments) == 4
    assert "".join(row["text"] for row in segments) == "".join(
        f"<|im_start|>{role or ''}\n{text or ''}<|im_end|>\n"
        for _, _, role, text in rows
    )
    assert format_conversations(turns_df.limit(0)).count() == 0


def test_segments_rows_with_duplicate_or_null_turn_numbers(spark, any_size):
    turns_by_conv = {1: [7] * 10, 2: [0, 1], None: [None] * 9}
    rows = [
        (conv_id, turn, "user", str(n // 6))
        for conv_id, turns in turns_by_conv.items()
        for n, turn in enumerate(turns)
    ]
    turns_df = make_text_turns_df(spark, rows[::-1])
    segments = collect_sorted_by_id(
        format_conversations(turns_df, turns_per_segment=4), "segment"
    )
    for conv_id, expected_sizes in {1: [4, 4, 2], 2: [2], None: [4, 4, 1]}.items():
        texts = [row["text"] for row in segments if row["conv_id"] == conv_id]
        assert [text.count("<|im_end|>") for text in texts] == expected_sizes
        assert "".join(texts) == "".join(
            f"<|im_start|>user\n{row[3]}<|im_end|>\n"
            for row in rows
            if row[0] == conv_id
        )
    assert [
        row["conv_id"]
        for row in collect_sorted_by_id(
            find_segmented_conversations(turns_df, 4), "conv_id"
        )
    ] == [1, None]


def test_finds_segmented_conversations_without_formatting(spark):
    turns_by_conv = {
        1: [0, 3],
        2: [3, 4],
        3: [8, 11],
        4: [None, None],
        5: [-1, 0],
        None: [0, None],
    }
    turns_df = make_text_turns_df(
        spark,
        [
            (conv_id, turn, "user", "hi")
            for conv_id, turns in turns_by_conv.items()
            for turn in turns
        ],
    )
    segmented_rows = collect_sorted_by_id(
        find_segmented_conversations(turns_df, turns_per_segment=4), "conv_id"
    )
    assert [row["conv_id"] for row in segmented_rows] == [2, 5, None]
