"""Queries that run each operator with production settings, given a SparkSession and a directory of Parquet datasets.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and
``pages`` (page_id, url, html). Text and spans are summarised as counts and digests so that runs are easy to compare.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oreline.llm.decontamination import flag_contamination
from oreline.llm.html_extraction import extract_main_text
from oreline.llm.minhash import MinHash
from oreline.llm.near_duplicates import near_duplicate_groups
from oreline.llm.packing import MAX_TOKENS, pack_tightly
from oreline.llm.pii import find_pii
from oreline.llm.quality_classifier import QualityClassifier, classify_quality
from oreline.llm.quality_rules import score_by_rules
from oreline.llm.repeated_passages import remove_repeated_passages
from oreline.llm.secret_scan import find_secrets
from oreline.llm.tokenizing import Vocabulary, tokenize_documents

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 2


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet dataset from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 25% holdout split, whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_classifier(docs_df: DataFrame, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on the labels in ``data_dir``, excluding the holdout split."""
    return QualityClassifier.train(
        docs_df, read(docs_df.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def pack_documents(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents into 4096-token sequences, returning each piece's ``ids``, checksum and position.

    The vocabulary is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    pieces_df = tokenize_documents(
        docs_df,
        Vocabulary(path, END_ID, drops_white_space=True, folds_words=True),
        MAX_TOKENS,
    )
    packed_df = pack_tightly(pieces_df).withColumn("ids_crc32", F.crc32("ids"))
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document counts of emails, IP addresses, card numbers and phone numbers, plus all PII spans."""
    return _build_span_report(
        find_pii(read(spark, data_dir, "documents")), ["email", "ip", "card", "phone"]
    )


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report password assignments, access keys, long hex strings and other random-looking strings per document."""
    return _build_span_report(
        find_secrets(read(spark, data_dir, "documents")), ["assign", "access", "hex"]
    )


def _build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed by dropping all duplicated passages of at least 400 bytes."""
    return remove_repeated_passages(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the main text extracted from each page and its length."""
    return extract_main_text(read(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document shares a word 13-gram with a benchmark item, allowing up to two substitutions."""
    return flag_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def near_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group (four-word shingles) and whether deduplication retains it."""
    return near_duplicate_groups(
        read(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def quality_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's classifier score and prediction, and whether its label was held out from training."""
    docs_df = read(spark, data_dir, "documents")
    scored_df = classify_quality(docs_df, train_classifier(docs_df, data_dir))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic text signals and the result of the quality rules' weighted vote."""
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored_df = score_by_rules(read(spark, data_dir, "documents"))
    return scored_df.select(
        "doc_id", *signal_cols, "base_failed", "kept", "quality_probability"
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece in its training sequence."""
    return pack_documents(read(spark, data_dir, "documents")).drop("ids")
