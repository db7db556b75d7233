"""Detect benchmark contamination in training text using spaced seeds, which tolerate word substitutions.

A seed is the hash of the words selected by a binary mask. The masks are chosen so that any window within the
substitution limit has at least one unchanged seed. Corpus and benchmark are joined on the seed, and each candidate
match is verified against its context. A size-capped Bloom filter prunes non-matching corpus seeds before the join,
with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreline.llm.batches import map_batches
from oreline.llm.columns import let, running_max_end, total
from oreline.llm.words import (
    WHITESPACE_PUNCTUATION_TABLE,
    ODD_MULTIPLIER,
    blocks,
    mix64,
    append_newline,
    hash_text_words,
)
from oreline.operators.joins import join_null_safe, prepare_lookup
from oreline.scratch import stored

SEED_SCHEMA = "id long, seed long, at int, context array<long>"
PADDING_HASH = 0

# Spaces and punctuation of the Latin-1, General Punctuation and CJK blocks.
UNICODE_PUNCTUATION = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

FILTER_BITS_PER_SEED = 128
MAX_FILTER_BITS = 1 << 29
FILTER_SHIFTS = (0, 17, 35)


@dataclass(frozen=True)
class SeedConfig:
    """Spaced seed settings. An overlap is ``window`` consecutive words with at most ``substitutions`` mismatches.

    A benchmark item shorter than the window must match exactly and in full. Items shorter than every mask are
    skipped, because their matches are indistinguishable from chance.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self) -> None:
        if self.window > 32:
            raise ValueError("The window can be at most 32 words")
        placements = [
            {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"The masks miss a window in which the words at {mismatches} differ"
                )

    @property
    def margin(self) -> int:
        """The number of context words a window can span on either side of a seed's first word."""
        return self.window - 1


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the seeds as an array of 64-bit words, capped at 64 MiB."""
    n_bits = min(
        max(1 << (seeds.count() * FILTER_BITS_PER_SEED).bit_length(), 64),
        MAX_FILTER_BITS,
    )
    probes = F.array(
        *(
            F.shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
            for shift in FILTER_SHIFTS
        )
    )
    nonzero_words = (
        seeds.select(F.explode(probes).alias("bit"))
        .groupBy(F.expr("bit div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("ones"))
        .toArrow()
    )
    bloom = np.zeros(n_bits // 64, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["ones"].to_numpy()
    return bloom


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    indices = np.arange(len(seeds))
    for shift in FILTER_SHIFTS:
        bit = (seeds >> np.uint64(shift)).view(np.int64) & 64 * len(bloom) - 1
        present = np.flatnonzero((bloom[bit >> 6] >> (bit & 63) & 1).astype(bool))
        indices, seeds = indices[present], seeds[present]
    return indices


def _extract_seeds(
    df: DataFrame, id_column: str, config: SeedConfig, bloom: Broadcast | None = None
) -> DataFrame:
    """Return one row per seed with its word offset and context word hashes, filtered by ``bloom`` if provided."""
    offsets = np.arange(-config.margin, config.margin + 1)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            normalized = pc.replace_substring_regex(
                pc.utf8_lower(block["text"]), UNICODE_PUNCTUATION, " "
            )
            word_hashes, bounds = hash_text_words(
                normalized, WHITESPACE_PUNCTUATION_TABLE
            )
            for mask_index, mask in enumerate(config.masks):
                seeds = _compute_masked_hashes(word_hashes, mask, mask_index)
                starts = (
                    np.arange(len(seeds))
                    if bloom is None
                    else _probe_bloom_filter(seeds, bloom.value)
                )
                row_indices = np.searchsorted(bounds, starts, side="right") - 1
                fits_in_row = starts + len(mask) <= bounds[row_indices + 1]
                starts = starts[fits_in_row]
                row_indices = row_indices[fits_in_row]
                positions = starts[:, None] + offsets
                in_bounds = (positions >= bounds[row_indices, None]) & (
                    positions < bounds[row_indices + 1, None]
                )
                context = np.where(
                    in_bounds,
                    word_hashes.view(np.int64).take(positions, mode="clip"),
                    PADDING_HASH,
                )
                yield pa.record_batch(
                    {
                        "id": block["id"].take(row_indices),
                        "seed": seeds[starts].view(np.int64),
                        "at": (starts - bounds[row_indices]).astype(np.int32),
                        "context": pa.ListArray.from_arrays(
                            np.arange(len(starts) + 1) * len(offsets), context.ravel()
                        ),
                    }
                )

    texts = df.select(
        F.col(id_column).cast("long").alias("id"), append_newline("text").alias("text")
    )
    return map_batches(texts, extract, SEED_SCHEMA)


def _compute_masked_hashes(word_hashes: np.ndarray, mask: str, salt: int) -> np.ndarray:
    seeds = np.full(max(len(word_hashes) - len(mask) + 1, 0), salt, np.uint64)
    for offset, bit in enumerate(mask):
        if bit == "1":
            seeds *= ODD_MULTIPLIER
            seeds += word_hashes[offset : offset + len(seeds)]
    return mix64(seeds)


def _verify_candidates(candidates: DataFrame, config: SeedConfig) -> DataFrame:
    """Compare document and item contexts using bitmasks (one bit per word) and return the spans of verified matches."""

    def to_bitmask(flags: Column) -> Column:
        return F.aggregate(
            F.reverse(flags),
            F.lit(0).cast("long"),
            lambda acc, flag: 2 * acc + flag.cast("long"),
        )

    in_item = F.col("in_item")
    in_doc = F.col("in_doc")
    equal = F.col("equal")
    compared = candidates.select(
        "doc_id",
        "item_id",
        "at",
        F.inline(
            F.array(
                F.struct(
                    to_bitmask(
                        F.transform("item_context", lambda word: word != PADDING_HASH)
                    ).alias("in_item"),
                    to_bitmask(
                        F.transform("context", lambda word: word != PADDING_HASH)
                    ).alias("in_doc"),
                    to_bitmask(
                        F.zip_with("context", "item_context", lambda a, b: a == b)
                    ).alias("equal"),
                )
            )
        ),
    )
    is_short_exact_match = (F.bit_count(in_item) < config.window) & (
        equal.bitwiseAND(in_item) == in_item
    )
    match_mask = F.when(is_short_exact_match, in_item).otherwise(0)
    for shift in range(config.window):
        window_mask = F.lit((1 << config.window) - 1 << shift).cast("long")
        in_bounds = in_item.bitwiseAND(in_doc).bitwiseAND(window_mask) == window_mask
        is_match = (
            F.bit_count(equal.bitwiseAND(window_mask))
            >= config.window - config.substitutions
        )
        match_mask = match_mask.bitwiseOR(
            F.when(in_bounds & is_match, equal.bitwiseAND(window_mask)).otherwise(0)
        )

    flags = F.reverse(F.bin("agreeing"))
    offset = F.col("at") - config.margin
    start = (offset + F.instr(flags, "1") - 1).alias("start")
    end = (offset + F.length(flags)).alias("end")
    return (
        compared.withColumn("agreeing", match_mask)
        .filter("agreeing != 0")
        .select("doc_id", "item_id", start, end)
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Find overlaps between documents (``doc_id``, ``text``) and benchmark items (``item_id``, ``text``).

    Returns one row per verified match with ``doc_id``, ``item_id`` and the ``start`` and ``end`` word offsets in the
    document, so a long passage produces many overlapping spans. Case and punctuation are ignored. Null and empty
    texts never match, and other columns are ignored.
    """
    item_seeds = stored(
        _extract_seeds(benchmark, "item_id", config).drop("at").distinct(),
        "benchmark-seeds",
    )
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(item_seeds))
    doc_seeds = _extract_seeds(docs, "doc_id", config, bloom).withColumnRenamed(
        "id", "doc_id"
    )
    candidates = doc_seeds.join(
        item_seeds.withColumnsRenamed({"id": "item_id", "context": "item_context"}),
        "seed",
    )
    return _verify_candidates(candidates, config)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and counts of matched items and overlapping words.

    Rows with the same id, including null, are evaluated as one group. If the benchmark is empty, no rows are flagged.
    """

    def count_words(spans: Column) -> Column:
        increments = F.zip_with(
            spans,
            running_max_end(spans),
            lambda span, max_end: span["end"] - F.greatest(span["start"], max_end),
        )
        return total(F.filter(increments, lambda n_words: n_words > 0))

    spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    overlap_stats = (
        find_overlaps(docs, benchmark, config)
        .groupBy("doc_id")
        .agg(
            F.size(F.collect_set(F.struct("item_id"))).alias("n_items"),
            let(spans, count_words).alias("n_overlap_words"),
        )
    )
    return join_null_safe(
        docs.select("doc_id"), overlap_stats, ["doc_id"], "left"
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        *(
            F.coalesce(column, F.lit(0)).cast("long").alias(column)
            for column in ("n_items", "n_overlap_words")
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving all columns."""
    contaminated = prepare_lookup(
        find_overlaps(docs, benchmark, config).select("doc_id").distinct()
    )
    return docs.alias("doc").join(
        contaminated.alias("found"), F.expr("doc.doc_id <=> found.doc_id"), "left_anti"
    )
