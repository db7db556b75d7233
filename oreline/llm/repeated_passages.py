"""Exact substring deduplication: remove every passage that repeats in a corpus, using sharded suffix arrays.

A window is a substring of ``min_bytes`` bytes, and its anchor (minimizer) is the minimum hash of the k-grams in it.
Identical windows have identical anchors, so partitioning by anchor never misses a duplicate:

1. Split texts into segments, each covering consecutive windows with the same anchor. Store only hashes and offsets.
2. Drop anchors that occur only once in the corpus, as they cannot repeat. Deduplicate segments and count their copies.
3. Partition the segment bytes into shards by anchor. In each shard's suffix array, a window is a duplicate if it
   shares a prefix of ``min_bytes`` with an adjacent suffix or its segment has multiple copies.
4. To avoid skew, handle hot anchors, whose distinct segments exceed the shard size, recursively: treat those segments
   as a new corpus and search it with longer k-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oreline.llm.induced_sorting import sort_suffixes
from oreline.llm.spill import Workspace, create_spill_file
from oreline.llm.words import ODD_MULTIPLIER, blocks, concat_text_bytes, mix64
from oreline.operators.joins import join_null_safe
from oreline.scratch import stored

# Documents are keyed by (id, text hash), and segments by (anchor, content hash).
TEXT_KEY_COLUMNS = ["id", "check"]
ANCHORED_SEGMENT_SCHEMA = "id long, check long, copies long, start long, end long, anchor long, uses long, digest long"
SEGMENT_SCHEMA = "id long, check long, copies long, data binary"
SPAN_SCHEMA = "id long, check long, start long, end long"
RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

POSITION_BITS = 24
WINDOWS_PER_STEP = 1 << 15
MAX_SEGMENT_WINDOWS = 1024
ANCHOR_NARROWING = 6

# Shard alphabet: 0 terminates the shard and SEPARATOR terminates each segment. Bytes are shifted up to reserve both.
SEPARATOR = 1
BYTE_SHIFT = 2


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Minimum duplicate length, shard size and per-task memory budget. The last two affect only performance."""

    min_bytes: int = 400
    shard_bytes: int = 4 << 20
    workspace: Workspace = Workspace()


def remove_repeated_passages(
    docs_df: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove from ``text`` every substring of ``min_bytes`` that also occurs at another offset, in any document.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans``, and the remaining UTF-8
    bytes in ``kept``; a span boundary may split a character. All occurrences are removed, including the first and
    those in duplicate rows. Null text is treated as empty, and ids may be null or non-unique. Other columns are
    ignored, and empty input produces empty output.
    """
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts_df = docs_df.select(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64(data).alias("check"),
        F.lit(1).cast("long").alias("copies"),
        data.alias("data"),
    )
    spans_df = _find_repeated_spans(
        texts_df, search, search.min_bytes - search.min_bytes // ANCHOR_NARROWING
    )
    text_spans_df = spans_df.groupBy(*TEXT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    joined_df = join_null_safe(
        texts_df, text_spans_df, TEXT_KEY_COLUMNS, "left"
    ).select("id", "data", "spans")
    return joined_df.mapInArrow(_remove_spans_from_batches, RESULT_SCHEMA)


def _find_repeated_spans(
    texts_df: DataFrame, search: RepeatSearchConfig, choices: int
) -> DataFrame:
    """Return spans covering all duplicate windows. A window's anchor is the minimum of ``choices`` k-gram hashes."""
    anchored_df = stored(
        texts_df.mapInArrow(
            partial(_segment_batches, search.min_bytes, choices),
            ANCHORED_SEGMENT_SCHEMA,
        ),
        "cuts",
    )
    repeated_anchors_df = (
        anchored_df.groupBy("anchor")
        .agg(F.expr("sum(uses * copies) AS uses"))
        .filter("uses > 1")
    )
    candidates_df = stored(
        join_null_safe(anchored_df, repeated_anchors_df, ["anchor"], "left_semi"),
        "candidates",
    )

    first_occurrence = F.min(F.struct(*TEXT_KEY_COLUMNS, "start", "end")).alias("first")
    distinct_df = candidates_df.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"), first_occurrence
    )
    is_hot = (F.expr("sum(first.end - first.start)") > search.shard_bytes) & F.lit(
        choices > 1
    )
    hot_flags_df = distinct_df.groupBy("anchor").agg(is_hot.alias("hot"))
    segments_df = stored(
        join_null_safe(distinct_df, hot_flags_df, ["anchor"])
        .select("*", "first.*")
        .drop("first"),
        "segments",
    )
    bytes_by_hot_flag = dict(
        segments_df.groupBy("hot").agg(F.expr("sum(end - start)")).collect()
    )

    shards_df = _fetch(texts_df, segments_df.filter("NOT hot")).repartition(
        bytes_by_hot_flag.get(False, 0) // search.shard_bytes + 1, "id"
    )
    spans_df = shards_df.mapInArrow(partial(_search_shard, search), SPAN_SCHEMA)
    if True in bytes_by_hot_flag:
        hot_df = stored(_fetch(texts_df, segments_df.filter("hot")), "hot-segments")
        spans_df = spans_df.union(
            _find_repeated_spans(hot_df, search, max(choices // ANCHOR_NARROWING, 1))
        )
    occurrences_df = candidates_df.join(
        spans_df.toDF("anchor", "digest", "first", "stop"), ["anchor", "digest"]
    )
    return occurrences_df.selectExpr(
        *TEXT_KEY_COLUMNS, "start + first AS start", "start + stop AS end"
    )


def _segment_batches(
    min_bytes: int, choices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "data"):
        row_indices, segments = [], []
        for row_index, data in enumerate(block["data"].to_pylist()):
            for offset in range(0, len(data) - min_bytes + 1, WINDOWS_PER_STEP):
                segments.append(
                    _find_segments(
                        data[offset : offset + WINDOWS_PER_STEP + min_bytes - 1],
                        min_bytes,
                        choices,
                    )
                )
                segments[-1][:2] += offset
                row_indices += [row_index] * segments[-1].shape[1]
        if row_indices:
            source_rows = block.drop_columns("data").take(row_indices)
            column_names = [
                *source_rows.column_names,
                "start",
                "end",
                "anchor",
                "uses",
                "digest",
            ]
            yield pa.record_batch(
                [*source_rows.columns, *np.concatenate(segments, axis=1)], column_names
            )


def _find_segments(data: bytes, min_bytes: int, choices: int) -> np.ndarray:
    """Return a matrix with one column per segment and rows for start, end, anchor, anchor count and content hash."""
    hashes = _hash_substrings(data, min_bytes - choices + 1).view(np.int64)
    minimizers = hashes << POSITION_BITS | np.arange(len(hashes))
    width = 1
    while width < choices:
        step = min(width, choices - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    run_starts = np.flatnonzero(
        np.concatenate(([True], minimizers[1:] != minimizers[:-1]))
    )
    anchors = hashes[minimizers[run_starts] & (1 << POSITION_BITS) - 1]
    chunk_ids = run_starts // MAX_SEGMENT_WINDOWS
    is_new_segment = (anchors[1:] != anchors[:-1]) | (chunk_ids[1:] != chunk_ids[:-1])
    edges = np.flatnonzero(np.concatenate(([True], is_new_segment, [True])))
    bounds = np.append(run_starts, len(minimizers))[edges]
    starts = bounds[:-1]
    ends = bounds[1:] + min_bytes - 1
    digests = [
        xxhash.xxh3_64_intdigest(data[start:end]) - 2**63
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    return np.array(
        (starts, ends, anchors[edges[:-1]], edges[1:] - edges[:-1], digests)
    )


def _hash_substrings(data: bytes, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by repeatedly combining the hashes of two shorter substrings."""
    width = 8 if length >= 8 else 1
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    while width < length:
        step = min(width, length - width)
        factor = np.uint64(pow(int(ODD_MULTIPLIER), width, 2**64))
        hashes = hashes[:-step] * factor + hashes[step:]
        width = width + step
    return mix64(hashes)


def _fetch(texts_df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Extract each segment's bytes from the first text that contains it, and return them as standalone texts."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "data"):
            data, bounds = concat_text_bytes(block["data"])
            anchors, digests, copies, starts, ends = block["wanted"].flatten().flatten()
            offsets = np.repeat(bounds[:-1], block["wanted"].value_lengths())
            segment_data = [
                data[start:end]
                for start, end in zip(
                    offsets + starts.to_numpy(), offsets + ends.to_numpy(), strict=True
                )
            ]
            yield pa.record_batch(
                {
                    "id": anchors,
                    "check": digests,
                    "copies": copies,
                    "data": segment_data,
                }
            )

    text_segments_df = segments_df.groupBy(*TEXT_KEY_COLUMNS).agg(
        F.expr("collect_list(struct(anchor, digest, copies, start, end)) AS wanted")
    )
    return (
        join_null_safe(texts_df, text_segments_df, TEXT_KEY_COLUMNS)
        .select("data", "wanted")
        .mapInArrow(extract_segments, SEGMENT_SCHEMA)
    )


def _search_shard(
    search: RepeatSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    text, block_metadata = _build_shard_text(batches, search.workspace)
    is_repeated = search.workspace.array(len(text), bool)
    prev_position = 0
    for positions, lcp in sort_suffixes(text, 256 + BYTE_SHIFT, search.workspace):
        is_match = lcp >= search.min_bytes
        is_repeated[positions[is_match]] = is_repeated[
            np.append(prev_position, positions[:-1])[is_match]
        ] = True
        prev_position = positions[-1]

    block_start = 0
    for segments, sizes in block_metadata:
        row_indices = np.repeat(np.arange(len(sizes)), sizes)
        segment_ends = np.cumsum(sizes)
        repeat_mask = (
            is_repeated[block_start : block_start + len(row_indices)]
            | (segments["copies"].to_numpy() > 1)[row_indices]
        )
        repeat_mask &= (
            np.arange(len(row_indices)) + search.min_bytes < segment_ends[row_indices]
        )
        starts, stops = (
            np.flatnonzero(np.diff(repeat_mask, prepend=False)).reshape(-1, 2).T
        )
        offsets = (segment_ends - sizes)[row_indices[starts]]
        keys = segments.select(TEXT_KEY_COLUMNS).take(row_indices[starts]).columns
        yield pa.record_batch(
            [*keys, starts - offsets, stops - offsets + search.min_bytes - 1],
            [*TEXT_KEY_COLUMNS, "start", "end"],
        )
        block_start += len(row_indices)


def _build_shard_text(
    batches: Iterator[pa.RecordBatch], workspace: Workspace
) -> tuple[np.ndarray, list[tuple[pa.RecordBatch, np.ndarray]]]:
    """Return the shard's symbol array and per-block segment metadata: keys, copy counts and lengths in symbols."""
    block_metadata = []
    with create_spill_file() as file:
        for block in blocks(batches, "data"):
            data, bounds = concat_text_bytes(block["data"])
            file.write(
                np.insert(
                    np.frombuffer(data, np.uint8) + np.uint16(BYTE_SHIFT),
                    bounds[1:],
                    SEPARATOR,
                ).data
            )
            block_metadata.append(
                (
                    block.drop_columns("data").take(np.arange(block.num_rows)),
                    np.diff(bounds) + 1,
                )
            )
        text = workspace.array(file.tell() // 2 + 1, np.uint16)
        file.seek(0)
        file.readinto(text.data)
    return text, block_metadata


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "data"):
        texts = block["data"].to_pylist()
        spans = [
            _merge_spans(row_spans or []) for row_spans in block["spans"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": block["id"],
                "n_bytes": [len(data) for data in texts],
                "spans": pa.array(spans, SPANS_TYPE),
                "kept": list(map(_remove_spans, texts, spans)),
            }
        )


def _merge_spans(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["end"])
        else:
            merged.append((span["start"], span["end"]))
    return merged


def _remove_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    offsets = [0, *(offset for span in spans for offset in span), len(data)]
    return b"".join(
        data[start:end] for start, end in zip(offsets[::2], offsets[1::2], strict=True)
    )
