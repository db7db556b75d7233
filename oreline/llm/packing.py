"""Pack document pieces into training sequences with shortest-pack-first histogram packing.

The plan has at most two patterns per distinct length, regardless of the number of pieces. Each piece is assigned a
slot by its rank among pieces of the same length. Based on Krell et al., "Efficient sequence packing" (2021).

Whole pieces cannot always fill a sequence, e.g. when all are just over half its length. ``pack_tightly`` then splits
the shortest packs across the gaps in the others. That step is also planned from counts alone.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oreline.scratch import stored
from oreline.session import create_local_df

MAX_TOKENS = 4096
ID_BYTES = 4

# Minimum gap, in tokens, worth splitting a piece to fill.
MIN_GAP = 32

# Pieces of the same length are ranked in slices. There are at most MAX_SLICES slices, plus one per length.
MIN_SLICE_ROWS = 256
MAX_SLICES = 1 << 16

SLOT_SCHEMA = "length long, first_rank long, end_rank long, per_pack long, first_sequence long, first_offset long, fill long"


@dataclass(order=True)
class PackingPattern:
    """Layout of ``count`` sequences from id ``first``: each has ``used`` tokens and ``pieces`` (length -> count)."""

    used: int
    first: int
    count: int = field(compare=False)
    pieces: dict[int, int] = field(compare=False, default_factory=dict)

    def split_off(self, count: int) -> PackingPattern:
        """Keep the first ``count`` sequences and return the rest as a new pattern."""
        remainder = PackingPattern(
            self.used, self.first + count, self.count - count, dict(self.pieces)
        )
        self.count = count
        return remainder

    def add(self, length: int, per_pack: int) -> int:
        """Add ``per_pack`` pieces of ``length`` tokens to each sequence and return the total number added."""
        self.used += length * per_pack
        self.pieces[length] = self.pieces.get(length, 0) + per_pack
        return self.count * per_pack


class TokenTransfer(NamedTuple):
    """A transfer of tokens from source sequences of one fill level into the gaps of target sequences.

    Sequences with ``source_fill`` tokens, starting at ``first_source``, are concatenated from position ``shift``.
    Tokens in ``[0, room)`` move to the sequences starting at ``first_target``, ``gap`` tokens per sequence.
    """

    source_fill: int
    first_source: int
    shift: int
    first_target: int
    gap: int
    room: int


def plan_patterns(
    histogram: Mapping[int, int], max_tokens: int
) -> list[PackingPattern]:
    """Assign lengths in descending order to the shortest packs with capacity, opening new packs as needed.

    Patterns are sorted, and their sequences numbered, by descending token count.
    """
    heap: list[PackingPattern] = []
    n_sequences = 0
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            if heap and heap[0].used + length <= max_tokens:
                pattern, per_pack = heapq.heappop(heap), 1
                if pattern.count > n_remaining:
                    heapq.heappush(heap, pattern.split_off(n_remaining))
            else:
                per_pack = min(max_tokens // length, n_remaining)
                pattern = PackingPattern(0, n_sequences, n_remaining // per_pack)
                n_sequences += pattern.count
            n_remaining -= pattern.add(length, per_pack)
            heapq.heappush(heap, pattern)
    sorted_patterns = sorted(heap, key=lambda pattern: (-pattern.used, pattern.first))
    next_id = 0
    for pattern in sorted_patterns:
        pattern.first, next_id = next_id, next_id + pattern.count
    return sorted_patterns


def plan_transfers(
    patterns: Sequence[PackingPattern], max_tokens: int, min_gap: int
) -> list[TokenTransfer]:
    """Plan to move as many of the shortest packs as fit into gaps of at least ``min_gap``, largest gaps first."""
    counts_by_fill: Counter[int] = Counter()
    for pattern in patterns:
        counts_by_fill[pattern.used] += pattern.count

    sources, targets, first_id = [], [], 0
    unassigned_tokens = sum(fill * count for fill, count in counts_by_fill.items())
    for fill, count in counts_by_fill.items():
        gap = max_tokens - fill if max_tokens - fill >= min_gap else 0
        n_kept = min(count, -(-unassigned_tokens // (fill + gap)))
        unassigned_tokens = max(unassigned_tokens - n_kept * (fill + gap), 0)
        if gap and n_kept:
            targets.append((first_id, gap, n_kept * gap))
        if n_kept < count:
            sources.append((fill, first_id + n_kept, (count - n_kept) * fill))
        first_id += count

    transfers, shift = [], 0
    for fill, first_source, n_tokens in sources:
        while shift + n_tokens > 0:
            transfers.append(TokenTransfer(fill, first_source, shift, *targets[-1]))
            if shift + n_tokens < transfers[-1].room:
                break
            shift -= transfers[-1].room
            targets.pop()
        shift += n_tokens
    return transfers


def _iter_slots(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``SLOT_SCHEMA`` row per pattern and length, with its rank range and starting position."""
    next_rank: Counter[int] = Counter()
    for pattern in patterns:
        offset = 0
        for length, per_pack in pattern.pieces.items():
            first_rank = next_rank[length]
            next_rank[length] += pattern.count * per_pack
            yield length, first_rank, next_rank[
                length
            ], per_pack, pattern.first, offset, pattern.used
            offset += length * per_pack


def pack_pieces(pieces_df: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Assign each piece (``doc_id``, ``start``, ``length``) a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0, and their pieces are contiguous from offset 0. The result is independent of input
    partitioning. Duplicate rows and rows with a null id each get their own slot. Other columns pass through, but
    existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input returns an empty DataFrame. Raises
    ``ValueError`` if a length is null or not between 1 and ``max_tokens``.
    """
    assigned_df, _ = _assign_sequences(pieces_df, max_tokens)
    return assigned_df.select("piece.*", "sequence_id", "offset")


def pack_tightly(
    pieces_df: DataFrame, max_tokens: int = MAX_TOKENS, min_gap: int = MIN_GAP
) -> DataFrame:
    """Pack pieces that have ``ids`` like ``pack_pieces``, splitting some where that reduces the sequence count.

    Each fragment has its own ``start``, ``length`` and ``ids``, and inherits the other columns of its piece. For any
    length distribution, total padding stays below ``min_gap`` tokens per sequence plus one full sequence.
    """
    assigned_df, patterns = _assign_sequences(pieces_df, max_tokens)
    schema = ", ".join(f"{name} long" for name in TokenTransfer._fields)
    transfers_df = create_local_df(
        pieces_df.sparkSession, plan_transfers(patterns, max_tokens, min_gap), schema
    )

    piece = F.col("piece")
    gap = F.col("gap")
    capacity = F.col("room")
    begin = F.expr("shift + (sequence_id - first_source) * fill + offset")
    end = begin + F.col("length")

    def build_fragment(target: Column) -> Column:
        fragment_begin = F.greatest(begin, target * gap)
        piece_offset = fragment_begin - begin
        length = F.least(end, (target + 1) * gap) - fragment_begin
        return (
            piece.withField("start", piece["start"] + piece_offset)
            .withField("length", length)
            .withField(
                "ids",
                F.substring(
                    piece["ids"], piece_offset * ID_BYTES + 1, length * ID_BYTES
                ),
            )
            .withField("sequence_id", F.col("first_target") + target)
            .withField("offset", max_tokens - gap + fragment_begin % gap)
        )

    join_condition = (
        F.expr("fill = source_fill AND sequence_id >= first_source")
        & (end > 0)
        & (begin < capacity)
    )
    bounds = F.greatest(begin, F.lit(0)), F.least(end, capacity) - 1
    targets = F.sequence(
        *(F.call_function("div", position, gap) for position in bounds)
    )
    unsplit_piece = piece.withField("sequence_id", F.col("sequence_id")).withField(
        "offset", F.col("offset")
    )
    fragments = F.when(capacity.isNull(), F.array(unsplit_piece)).otherwise(
        F.transform(targets, build_fragment)
    )
    return assigned_df.join(F.broadcast(transfers_df), join_condition, "left").select(
        F.inline(fragments)
    )


def _assign_sequences(
    pieces_df: DataFrame, max_tokens: int
) -> tuple[DataFrame, list[PackingPattern]]:
    """Return the assignments (``piece``, ``length``, sequence ``fill``, ``sequence_id``, ``offset``) and patterns."""
    pieces_df = stored(pieces_df.drop("sequence_id", "offset"), "pieces")
    valid_length = F.when(F.col("length").between(1, max_tokens), F.col("length"))
    histogram = dict(pieces_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have 1 to {max_tokens} tokens"
        )
    patterns = plan_patterns(histogram, max_tokens)
    slots_df = create_local_df(
        pieces_df.sparkSession, list(_iter_slots(patterns)), SLOT_SCHEMA
    )

    joined_df = _rank_within_length(pieces_df, histogram).join(
        F.broadcast(slots_df), "length"
    )
    assigned_df = joined_df.filter("rank >= first_rank AND rank < end_rank").select(
        "piece",
        "length",
        "fill",
        F.expr("first_sequence + (rank - first_rank) div per_pack").alias(
            "sequence_id"
        ),
        F.expr("first_offset + (rank - first_rank) % per_pack * length").alias(
            "offset"
        ),
    )
    return assigned_df, patterns


def _rank_within_length(
    pieces_df: DataFrame, histogram: Mapping[int, int]
) -> DataFrame:
    """Return each ``piece``, its ``length`` and its ``rank`` within that length, salting frequent lengths."""
    rows_per_slice = max(MIN_SLICE_ROWS, sum(histogram.values()) // MAX_SLICES + 1)
    slice_counts = [
        (length, count // rows_per_slice + 1) for length, count in histogram.items()
    ]
    slice_counts_df = create_local_df(
        pieces_df.sparkSession, slice_counts, "length long, n_slices long"
    )
    salted_df = (
        pieces_df.select(
            "length",
            F.struct("*").alias("piece"),
            F.xxhash64("doc_id", "start").alias("lot"),
        )
        .join(F.broadcast(slice_counts_df), "length")
        .withColumn("slice", F.pmod("lot", "n_slices"))
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    offsets_df = (
        salted_df.groupBy("length", "slice")
        .count()
        .withColumn("before", running_count - F.col("count"))
    )
    slice_window = Window.partitionBy("length", "slice").orderBy(
        "lot", F.xxhash64("piece")
    )
    rank = F.col("before") + F.row_number().over(slice_window) - 1
    return salted_df.join(F.broadcast(offsets_df), ["length", "slice"]).select(
        "piece", "length", rank.alias("rank")
    )


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``n_tokens``, piece ``offsets`` and padded ``ids``.

    A sequence is padded to ``max_tokens`` unless its length is a power of two, which is already a valid batch shape.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    n_tokens = F.col("n_tokens")
    n_pad_tokens = (
        F.when(F.bit_count(n_tokens) == 1, 0)
        .otherwise(max_tokens - n_tokens)
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(ID_BYTES, "little").hex()), n_pad_tokens)
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.concat(ids, padding).alias("ids"),
    )
