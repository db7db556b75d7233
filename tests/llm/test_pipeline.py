"""Test the pipeline on known cases and every operator on edge-case tables. All texts and addresses are synthetic."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from oreline.llm import queries
from oreline.llm.chat import format_conversations, text_parts
from oreline.llm.pii import redact_pii
from oreline.llm.quality_rules import compute_text_signals
from oreline.llm.secret_scan import find_secrets
from oreline.scratch import stored
from oreline.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_documents_df_with_ids,
    generate_corrupted_text,
    generate_prose,
)

PER_DOCUMENT_QUERIES = [
    queries.pii_report,
    queries.repeated_passages_report,
    queries.secrets_report,
    queries.contamination_report,
    queries.near_duplicates_report,
    queries.quality_classifier_report,
    queries.quality_rules_report,
    queries.packing_report,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = "spans kept score quality count id check data length start words votes root bucket item_id doc found".split()


def write_datasets(data_dir, docs_df, labels, benchmark_items):
    spark = docs_df.sparkSession
    docs_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("own"))
    ).write.parquet(str(data_dir / "documents.parquet"))
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    create_local_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    rng = Random(17)
    clean_texts = [generate_prose(rng) for _ in range(100)]
    benchmark_text = generate_prose(rng, 2)
    texts = [
        *clean_texts,
        f"{generate_prose(rng)} Write to ann@mail.example today.",
        f"{generate_prose(rng)}\n{benchmark_text}",
    ]
    texts += [
        clean_texts[0],
        f"{clean_texts[1]} Amen.",
        None,
        *(generate_corrupted_text(rng, kind) for kind in range(60)),
    ]
    docs_df = make_documents_df(spark, texts).select(
        "text", "doc_id", F.length("text").cast("long").alias("n_chars")
    )
    labels = [(doc_id, int(doc_id < 100)) for doc_id in [*range(80), *range(105, 150)]]
    data_dir = write_datasets(tmp_path, docs_df, labels, [(0, benchmark_text)])

    docs_df, ids_by_stage = queries.read(spark, data_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, stored(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == previous_df.dtypes
        ids_by_stage.append([row["doc_id"] for row in collect_sorted_by_id(docs_df)])
    assert ids_by_stage == [list(range(size)) for size in (104, 102, 101, 101)]
    expected_texts = [*clean_texts, texts[100].replace("ann@mail.example", "[EMAIL]")]
    assert [
        (row["text"], row["n_chars"], row["kept"])
        for row in collect_sorted_by_id(docs_df)
    ] == [(t, len(t), "own") for t in expected_texts]
    assert [
        row["doc_id"]
        for row in collect_sorted_by_id(
            corpus_pipeline.tokenize_and_pack(spark, docs_df, data_dir)
        )
    ] == list(range(101))


@pytest.mark.parametrize("n_copies", [0, 2], ids=["empty", "odd"])
def test_queries_return_one_result_per_input_row(spark, tmp_path, n_copies):
    text = generate_prose(Random(18))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        *((doc_id, text) for doc_id in (None, -(2**63), 2**63 - 1, 0)),
    ] * n_copies
    labels = [(None, 1), (0, None), (1, 7), (0, 1), (5, 0)] * n_copies
    benchmark_items = [(None, None), (1, "")] * n_copies
    data_dir = write_datasets(
        tmp_path, make_documents_df_with_ids(spark, rows), labels, benchmark_items
    )
    with ThreadPoolExecutor(4) as pool:
        results = list(
            pool.map(
                lambda query: query(spark, data_dir).toArrow(),
                [corpus_pipeline.run, *PER_DOCUMENT_QUERIES],
            )
        )
    assert "sequence_id" in results[0].column_names
    assert [result.num_rows for result in results[1:]] == [len(rows)] * len(
        PER_DOCUMENT_QUERIES
    )


def test_column_operators_avoid_python_udfs_and_document_shuffles(
    spark, data_root, capsys
):
    docs_df, turns_df = (
        queries.read(spark, str(data_root / "sf0.001"), name)
        for name in ("documents", "conversations")
    )
    for result_df in (
        redact_pii(docs_df),
        find_secrets(docs_df),
        compute_text_signals(docs_df),
    ):
        result_df.explain()
    assert not re.search("Exchange|Python|Arrow|Pandas", capsys.readouterr().out)
    format_conversations(
        turns_df.withColumn("parts", text_parts(F.col("text")))
    ).explain()
    assert re.findall("Exchange|Python|Arrow|Pandas", capsys.readouterr().out) == [
        "Exchange"
    ]
