"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from oreline.session import create_local_df

SYLLABLES = "ba re mi to ku sa lé no vi da ül pe".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\x00",
    "\U0001f600 ﻿\N{NO-BREAK SPACE}é ",
    "x" * 300,
    "a\\b|<\n\nc\n",
]


def words(random: Random, count: int) -> list[str]:
    return [
        "".join(random.choices(SYLLABLES, k=random.randint(1, 4))) for _ in range(count)
    ]


def generate_prose(random: Random, n_lines: int = 6) -> str:
    return "\n".join(
        " ".join(words(random, random.randint(10, 25))).capitalize() + "."
        for _ in range(n_lines)
    )


def generate_corrupted_text(
    random: Random, corruption_type: int, n_lines: int = 6
) -> str:
    """Generate prose with one of four types of intentional corruption."""
    corrupt_word = [
        lambda word: word.upper() + "!!",
        "{}###".format,
        "{} |".format,
        " ".join(["{0}"] * 12).format,
    ][corruption_type % 4]
    return "\n".join(
        " ".join(map(corrupt_word, line.split()))
        for line in generate_prose(random, n_lines).split("\n")
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_documents_df_with_ids(spark, list(enumerate(texts)))


def make_documents_df_with_ids(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").coalesce(3)


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[id_col] is None, row[id_col])
    )
