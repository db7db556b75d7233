"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing ``labels`` and
``benchmark``. All stages except the last preserve their input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oreline.llm.columns import text_or_empty
from oreline.llm.decontamination import drop_contaminated
from oreline.llm.near_duplicates import drop_near_duplicates
from oreline.llm.pii import redact_pii
from oreline.llm.quality_classifier import drop_low_quality
from oreline.llm.queries import pack_documents, read, train_classifier
from oreline.scratch import stored


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled subset. Null and empty texts are dropped."""
    return drop_low_quality(docs, train_classifier(docs, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, from each cluster of near-duplicate documents.

    Documents are linked at 80% similarity of their five-word shingles. Texts with no words are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders like ``[EMAIL]`` and adjust ``n_chars`` if present. Nulls are preserved."""
    if "n_chars" not in docs.columns:
        return redact_pii(docs)
    n_chars = F.col("n_chars")
    text_length = F.length(text_or_empty("text"))
    return redact_pii(docs.withColumn("n_chars", n_chars - text_length)).withColumn(
        "n_chars", n_chars + text_length
    )


def tokenize_and_pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ids and pack them into sequences. A null text yields one EOS token."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("pii", redact_documents),
    ("packing", tokenize_and_pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Each stage's output is written to shared storage and read back."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
