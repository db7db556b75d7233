"""Tests that Arrow batches sent to Python workers are size-limited without truncating rows."""

from __future__ import annotations

import pyarrow as pa

from oreline.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    limit_arrow_batch_size,
    map_batches,
)


def test_limits_batch_size_and_preserves_oversized_row(spark):
    def get_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"sizes": [[len(text) for text in batch["text"].to_pylist()]]}
            )

    ids_df = spark.newSession().range(200, numPartitions=1)
    texts_df = ids_df.selectExpr(
        f"repeat('x', if(id = 199, {2 * BATCH_BYTES}, 100000)) AS text"
    )
    sizes_by_batch = [
        row["sizes"]
        for row in map_batches(
            texts_df, get_text_lengths, "sizes array<long>"
        ).collect()
    ]
    assert [size for sizes in sizes_by_batch for size in sizes] == [100_000] * 199 + [
        2 * BATCH_BYTES
    ]
    assert max(sum(sizes[:-1]) for sizes in sizes_by_batch) <= BATCH_BYTES


def test_preserves_existing_session_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "123456789")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "123456789"
