"""Tests for the quality rules and classifier: exact counts, exact inference, and accuracy on held-out documents."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from oreline.llm import queries
from oreline.llm.crf import LinearChainCRF, Chains
from oreline.llm.quality_classifier import QualityClassifier, classify_quality
from oreline.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    score_by_rules,
    compute_text_signals,
)
from oreline.session import create_local_df
from tests.compare import assert_same_rows, tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_corrupted_text,
    generate_prose,
    split_words,
)


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for k in range(3)
            }
        ),
    }


def test_text_signals_match_reference_counts(spark):
    rng = Random(9)
    fragments = ["a ", "b ", "A ", "#\U0001f600", "\n", "\r", "\x0b", "\x85", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n)) for n in range(120)),
        "a a a a",
        generate_prose(rng, 5000),
    ]
    for text, row in zip(
        texts,
        collect_sorted_by_id(compute_text_signals(make_documents_df(spark, texts))),
        strict=True,
    ):
        assert compute_expected_counts(text).items() <= row.items(), text


def test_label_model_recovers_accuracies_without_labels():
    rng = Random(10)
    accuracy_on_good = [0.95, 0.9, 0.7, 0.99]
    accuracy_on_bad = [0.9, 0.6, 0.8, 0.7]

    def sample_votes(is_good):
        correct, incorrect = (GOOD, BAD) if is_good else (BAD, GOOD)
        votes = (
            correct if rng.random() < accuracy else incorrect
            for accuracy in (accuracy_on_good if is_good else accuracy_on_bad)
        )
        return tuple(ABSTAIN if rng.random() < 0.2 else vote for vote in votes)

    model = LabelModel.fit(
        Counter(sample_votes(rng.random() < 0.7) for _ in range(40_000)), 4
    )
    estimates = [model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad]
    assert estimates == pytest.approx(
        [0.7, *accuracy_on_good, *accuracy_on_bad], abs=0.03
    )


@pytest.mark.parametrize("n_junk", [0, 60, 400])
def test_rules_reject_low_quality_text_but_tolerate_single_violation(spark, n_junk):
    rng = Random(11)
    repetitive_text = generate_prose(rng, 4) + "\nOh." * 8
    texts = [
        repetitive_text,
        *(generate_prose(rng) for _ in range(300)),
        "Too short.",
        *(generate_corrupted_text(rng, n) for n in range(n_junk)),
    ]
    scored_rows = collect_sorted_by_id(score_by_rules(make_documents_df(spark, texts)))
    assert BAD in scored_rows[0]["votes"]
    assert [row["kept"] for row in scored_rows] == [True] * 301 + [False] * (1 + n_junk)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(12)
    lengths = np.array([3, 1, 5])
    crf = LinearChainCRF(rng.normal(size=2), 0.3, rng.normal(size=(2, 2)))
    features = rng.normal(size=(9, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_normalizer = 0
    for emissions in np.split(
        features @ crf.weights + crf.bias, np.cumsum(lengths)[:-1]
    ):
        label_sequences = np.array(list(product((0, 1), repeat=len(emissions))))
        weights = np.exp(
            [
                labels @ emissions + sum(crf.transitions[p] for p in pairwise(labels))
                for labels in label_sequences
            ]
        )
        marginals += list(weights @ label_sequences / weights.sum())
        log_normalizer += np.log(weights.sum())
        for labels, probability in zip(
            label_sequences, weights / weights.sum(), strict=True
        ):
            np.add.at(transition_counts, (labels[:-1], labels[1:]), probability)
    inferred = crf.expectations(features, Chains(lengths))
    for actual, expected in zip(
        inferred, (marginals, transition_counts, log_normalizer), strict=True
    ):
        assert actual == pytest.approx(expected)


def test_classifier_score_is_fraction_of_good_text(spark):
    rng = Random(13)
    texts = [
        generate_prose(rng) if doc_id % 3 else generate_corrupted_text(rng, doc_id)
        for doc_id in range(240)
    ]
    labels_df = create_local_df(
        spark,
        [(doc_id, min(doc_id % 3, 1)) for doc_id in range(240)],
        "doc_id long, quality int",
    )
    classifier = QualityClassifier.train(
        make_documents_df(spark, texts), labels_df, max_examples=200
    )
    good_text = generate_prose(rng, 2000)
    bad_text = generate_corrupted_text(rng, 1, 2000)
    scored_rows = collect_sorted_by_id(
        classify_quality(
            make_documents_df(
                spark, [good_text, bad_text, f"{good_text}\n{bad_text}", None, " \n"]
            ),
            classifier,
        )
    )
    good_fraction = len(good_text.encode()) / len((good_text + bad_text).encode())
    assert [row["score"] for row in scored_rows] == pytest.approx(
        [1, 0, good_fraction, 0, 0], abs=0.02
    )
    assert [row["predicted"] for row in scored_rows] == [1, 0, 0, 0, 0]


def test_classifier_and_rules_agree_with_unseen_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = queries.read(spark, data_dir, "labels")
    classified_df = (
        queries.quality_classifier_report(spark, data_dir)
        .filter("held_out")
        .selectExpr("doc_id", "predicted = 1 AS kept")
    )
    for predictions_df in (
        classified_df,
        queries.quality_rules_report(spark, data_dir).filter("NOT base_failed"),
    ):
        keep_rates = dict(
            tuples(
                predictions_df.join(labels_df, "doc_id")
                .groupBy("quality")
                .agg(F.expr("avg(int(kept))"))
            )
        )
        assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    queries.read(spark, data_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    queries.read(spark, data_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(str(tmp_path / "labels.parquet"))
    assert_same_rows(
        queries.quality_classifier_report(spark, str(tmp_path)),
        queries.quality_classifier_report(spark, data_dir),
    )
