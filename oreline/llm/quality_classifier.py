"""Score document quality with a conditional random field (CRF) that labels each line good or bad.

Each line is classified from its own features and those of its neighbours. A document's score is the length-weighted
mean of its lines' probabilities of being good, i.e. the expected fraction of good text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreline.llm.batches import limit_arrow_batch_size, map_batches
from oreline.llm.crf import LinearChainCRF, Chains
from oreline.llm.line_features import N_FEATURES, extract_line_features
from oreline.llm.words import blocks, concat_ranges, append_newline

MAX_EXAMPLES = 8000
LINES_PER_EXAMPLE = 16
MIN_SCORE = 0.7

# Prevents standardisation from amplifying features with near-zero variance in the training data.
MIN_FEATURE_SCALE = 0.02


@dataclass(frozen=True)
class QualityClassifier:
    """A CRF over line features, standardised by subtracting ``centre`` and dividing by ``spread``."""

    field: LinearChainCRF
    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def train(
        cls, docs_df: DataFrame, labels_df: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> QualityClassifier:
        """Train on documents (``doc_id``, ``text``) and their labels (``doc_id``, ``quality`` 0 or 1).

        An example is up to 16 consecutive lines, which inherit their document's label. At most ``max_examples`` are
        sampled by hash and collected. Pairs of examples are concatenated into chains so the CRF also sees label
        transitions. Labels that are null or have no text are ignored; if none remain, every line has probability 0.5.
        """
        examples = _sample_training_examples(docs_df, labels_df, max_examples)
        feature_lists = examples["features"].combine_chunks()
        features = feature_lists.flatten().to_numpy().reshape(-1, N_FEATURES)
        n_lines = feature_lists.value_lengths().to_numpy() // N_FEATURES
        mean = features.sum(axis=0) / max(len(features), 1)
        scale = (
            np.sqrt(((features - mean) ** 2).sum(axis=0) / max(len(features), 1))
            + MIN_FEATURE_SCALE
        )
        chains = Chains(np.add.reduceat(n_lines, np.arange(0, len(n_lines), 2)))
        line_labels = np.repeat(examples["quality"].to_numpy(), n_lines)
        crf = LinearChainCRF.fit(
            chains.with_neighbours((features - mean) / scale), line_labels, chains
        )
        return cls(crf, mean, scale)

    def score(self, text: Column) -> Column:
        """Return a quality score from 0 to 1 for the full text. Text that is null or has no words scores 0."""

        def score_batch(texts: pa.Array) -> pa.Array:
            block_scores = [
                self._scores(block["text"])
                for block in blocks([pa.record_batch({"text": texts})], "text")
            ]
            return pa.array(np.concatenate([np.empty(0), *block_scores]))

        return F.arrow_udf(score_batch, "double")(append_newline(text))

    def _scores(self, texts: pa.Array) -> np.ndarray:
        lines = extract_line_features(texts)
        chains = Chains(np.unique(lines.owners, return_counts=True)[1])
        p_good = self.field.marginals(
            chains.with_neighbours((lines.features - self.centre) / self.spread), chains
        )
        total_bytes = np.bincount(lines.owners, lines.n_bytes, len(texts))
        return np.bincount(
            lines.owners, p_good * lines.n_bytes, len(texts)
        ) / np.maximum(total_bytes, 1)


def _sample_training_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> pa.Table:
    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            lines = extract_line_features(block["text"])
            n_lines = np.bincount(lines.owners)
            line_nums = concat_ranges(np.zeros_like(n_lines), n_lines)
            starts = np.flatnonzero(line_nums % LINES_PER_EXAMPLE == 0)
            features = pa.ListArray.from_arrays(
                np.append(starts, len(line_nums)) * N_FEATURES, lines.features.ravel()
            )
            examples = block.drop_columns("text").take(lines.owners[starts])
            yield examples.append_column(
                "line", pa.array(line_nums[starts])
            ).append_column("features", features)

    valid_df = labels_df.filter("quality IN (0, 1)").select(
        F.col("doc_id").cast("long"), F.col("quality").cast("int")
    )
    sampled_df = _sample_by_hash(
        valid_df.join(docs_df.select("doc_id"), "doc_id", "left_semi"), max_examples
    )
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), append_newline("text").alias("text")
    )
    labelled_df = texts_df.join(F.broadcast(sampled_df), "doc_id")
    examples_df = map_batches(
        labelled_df,
        build_examples,
        "doc_id long, quality int, line long, features array<double>",
    )
    return (
        examples_df.orderBy(F.xxhash64("doc_id", "line"), "quality")
        .limit(max_examples)
        .toArrow()
    )


def _sample_by_hash(labels_df: DataFrame, n_rows: int) -> DataFrame:
    """Sample the labels with the lowest id hashes. A loose prefilter stops every task from sending ``n_rows`` rows."""
    id_hash = F.xxhash64("doc_id")
    fraction = min(2 * n_rows / max(labels_df.count(), 1), 1)
    return (
        labels_df.filter(id_hash <= (2 * fraction - 1) * 2.0**63)
        .orderBy(id_hash, "quality")
        .limit(n_rows)
    )


def classify_quality(
    docs_df: DataFrame, classifier: QualityClassifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return each row's ``doc_id``, the ``score`` of its ``text``, and ``predicted`` (1 if ``score >= min_score``).

    Scores depend only on the text, so duplicate rows and null ids need no special handling. Text that is null or has
    no words scores 0. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    scored_df = docs_df.select("doc_id", classifier.score(F.col("text")).alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs_df: DataFrame, classifier: QualityClassifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to the rows that ``classify_quality`` accepts, keeping all columns. Requires no shuffle."""
    limit_arrow_batch_size(docs_df.sparkSession)
    return docs_df.filter(classifier.score(F.col("text")) >= min_score)
