"""Suffix and LCP array construction by external-memory induced sorting (Bingmann, Fischer and Osipov, 2013).

A suffix is L-type if it is greater than the next one and S-type otherwise. An LMS (leftmost S-type) suffix, or valley,
is an S-type suffix that follows an L-type suffix. LCP is the length of the longest common prefix.

1. A first induction sorts the LMS substrings and names each one by its rank, so equal substrings share a name.
2. The reduced text of names, at most half as long, is sorted recursively. This orders the LMS suffixes.
3. A second induction derives the order of all suffixes from the LMS suffixes: an ascending pass places the L-type
   suffixes and a descending pass the S-type ones. Each suffix pushes its predecessor and LCP into a priority queue.

Data is processed in blocks. The queues and all text-sized arrays spill to disk when they exceed the memory budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing

import numpy as np

from oreline.llm.spill import BucketQueue, Workspace

# Row indices of a suffix tuple matrix. COMMON is the LCP with the previous suffix in scan order.
SYMBOL, POSITION, COMMON = range(3)

# Tuple origins: popped from the queue, induced within the band, or seeded. Also the sort order within a symbol.
QUEUED, CHASED, SEEDED = range(3)

TARGET_BANDS = 48
MIN_BAND_SUFFIXES = 2048
MAX_COMPARED_SYMBOLS = 1 << 18

# Consecutive tuples in scan order, and the origin of each.
Batch = tuple[np.ndarray, np.ndarray]


def sort_suffixes(
    text: np.ndarray, n_symbols: int, workspace: Workspace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of positions in descending suffix order, along with each suffix's LCP with the previous one.

    All symbols in ``text`` must be below ``n_symbols``. The text must end with a sentinel 0 that occurs nowhere else.
    """
    level = _RecursionLevel(text, n_symbols, workspace)
    if len(text) == 1:
        yield np.zeros(1, level.index_type), np.zeros(1, level.index_type)
        return
    for tuples, _ in level.induce(level.sorted_valleys()):
        yield tuples[POSITION], tuples[COMMON]


class _RecursionLevel:
    """The text at one recursion level. Its alphabet is partitioned into bands, which serve as queue priorities.

    A band is either a single frequent symbol or a range of symbols whose suffixes fit in one block.
    """

    def __init__(self, text: np.ndarray, n_symbols: int, workspace: Workspace) -> None:
        self.text = text
        self.n_symbols = n_symbols
        self.workspace = workspace
        self.index_type = np.int32 if len(text) < 2**30 else np.int64
        self.band_suffixes = min(
            max(len(text) // TARGET_BANDS, MIN_BAND_SUFFIXES), workspace.block // 2
        )
        self.band_edges = self._cut_alphabet()

    def tuples(self, width: int, size: int) -> np.ndarray:
        return self.workspace.array(width * size, self.index_type).reshape(width, size)

    def bands_of(self, symbols: np.ndarray) -> np.ndarray:
        """Return the band index of each symbol. ``symbols`` must be in ascending order."""
        counts = np.diff(np.searchsorted(symbols, self.band_edges))
        return np.repeat(np.arange(len(counts), dtype=np.int32), counts)

    def queue(self, width: int) -> closing[BucketQueue]:
        return closing(
            BucketQueue(len(self.band_edges), width, self.index_type, self.workspace)
        )

    def induce(self, lms_tuples: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Induce all suffixes from ascending LMS tuples, yielding blocks in descending order with an S-type mask."""
        l_tuples = self.tuples(
            len(lms_tuples), len(self.text) - lms_tuples.shape[1] + 1
        )
        n_l_tuples = 0
        for tuples, is_induced in _InductionPass(
            self, len(lms_tuples), upwards=True
        ).run(lms_tuples):
            induced = tuples.compress(is_induced, axis=1)
            l_tuples[:, n_l_tuples : n_l_tuples + induced.shape[1]] = induced
            n_l_tuples += induced.shape[1]
        del lms_tuples
        for chunk in self.workspace.stretches(n_l_tuples):
            l_tuples[COMMON:, chunk] = l_tuples[
                COMMON:, chunk.start + 1 : chunk.stop + 1
            ]
        yield from _InductionPass(self, len(l_tuples), upwards=False).run(
            l_tuples[:, :n_l_tuples]
        )

    def sorted_valleys(self) -> np.ndarray:
        """Return the tuples of all LMS suffixes in ascending order, including their LCPs."""
        positions = self._valley_positions()
        names, n_names = self._name_stretches(positions)
        lms_tuples = self.tuples(3, len(positions) + 1)
        stop = len(positions)
        last_index = np.array([stop - 1])
        for indices, name_lcps in self._order_names(names, n_names):
            prev_indices = np.concatenate((last_index, indices[:-1]))
            starts = positions[indices]
            tails = positions[indices + name_lcps]
            lcps = (
                tails
                - starts
                + common_prefix_lengths(
                    self.text, tails, positions[prev_indices + name_lcps]
                )
            )
            first = stop - len(indices)
            lms_tuples[:COMMON, first:stop] = self.text[starts[::-1]], starts[::-1]
            lms_tuples[COMMON, first + 1 : stop + 1] = lcps[::-1]
            stop, last_index = first, indices[-1:]
        return lms_tuples[:, :-1]

    def _order_names(
        self, names: np.ndarray, n_names: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if n_names < len(names):
            yield from sort_suffixes(names, n_names, self.workspace)
            return
        descending = self.workspace.array(n_names, self.index_type)
        for chunk in self.workspace.stretches(n_names):
            descending[n_names - 1 - names[chunk]] = np.arange(chunk.start, chunk.stop)
        for chunk in self.workspace.stretches(n_names):
            yield descending[chunk], np.zeros_like(descending[chunk])

    def _valley_positions(self) -> np.ndarray:
        """Find the LMS positions, where the symbol decreases and next changes by increasing. Includes the sentinel."""
        positions = self.workspace.array(len(self.text) // 2 + 1, self.index_type)
        count = 0
        changes = np.empty(0, np.int64)
        for chunk in self.workspace.stretches(len(self.text) - 1):
            symbols = self.text[chunk.start : chunk.stop + 1]
            changes = np.concatenate(
                (
                    changes[-1:],
                    np.flatnonzero(symbols[1:] != symbols[:-1]) + chunk.start + 1,
                )
            )
            is_decrease = self.text[changes] < self.text[changes - 1]
            lms_starts = changes[:-1].compress(is_decrease[:-1] & ~is_decrease[1:])
            positions[count : count + len(lms_starts)] = lms_starts
            count += len(lms_starts)
        positions[count] = len(self.text) - 1
        return positions[: count + 1]

    def _name_stretches(self, positions: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the dense rank of each LMS substring and the number of distinct ranks."""
        lms_lookup = self.workspace.array(len(self.text) // 2 + 1, self.index_type)
        for chunk in self.workspace.stretches(len(positions)):
            lms_lookup[positions[chunk] >> 1] = np.arange(chunk.start, chunk.stop)

        names = self.workspace.array(len(positions), self.index_type)
        n_names = 0
        starts, lengths = np.zeros((2, 1), self.index_type)
        for tuples, is_s_type in self.induce(self._by_first_symbol(positions)):
            lms_starts = tuples[POSITION].compress(
                is_s_type & (self.text.take(tuples[POSITION] - 1) > tuples[SYMBOL])
            )
            indices = lms_lookup.take(lms_starts >> 1)
            starts = np.concatenate((starts[-1:], lms_starts))
            lengths = np.concatenate(
                (
                    lengths[-1:],
                    positions.take(indices + 1, mode="clip") - lms_starts + 1,
                )
            )
            limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
            is_new = (
                common_prefix_lengths(self.text, starts[1:], starts[:-1], limits)
                < lengths[1:]
            )
            names[indices] = n_names + np.cumsum(is_new)
            n_names += int(is_new.sum())
        return np.subtract(n_names, names, out=names), n_names

    def _by_first_symbol(self, positions: np.ndarray) -> np.ndarray:
        ordered, count = self.tuples(2, len(positions)), 0
        with self.queue(2) as queue:
            for chunk in self.workspace.stretches(len(positions)):
                tuples = np.stack(
                    (self.text[positions[chunk]], positions[chunk]),
                    dtype=self.index_type,
                )
                tuples = tuples.take(_stable_argsort(tuples[SYMBOL]), axis=1)
                queue.push(self.bands_of(tuples[SYMBOL]), tuples)
            for band in range(len(self.band_edges)):
                while (tuples := queue.pop(band, self.workspace.block)).size:
                    ordered[:, count : count + tuples.shape[1]] = tuples.take(
                        _stable_argsort(tuples[SYMBOL]), axis=1
                    )
                    count += tuples.shape[1]
        return ordered

    def _cut_alphabet(self) -> np.ndarray:
        counts = self.workspace.array(self.n_symbols, np.int64)
        for chunk in self.workspace.stretches(len(self.text)):
            np.add.at(counts, self.text[chunk], 1)
        edges = [np.array([0, self.n_symbols])]
        running_total = 0
        for chunk in self.workspace.stretches(self.n_symbols):
            cumulative = running_total + np.cumsum(counts[chunk])
            fills_band = (
                cumulative // self.band_suffixes
                > (cumulative - counts[chunk]) // self.band_suffixes
            )
            edges.append(np.flatnonzero(fills_band) + chunk.start + 1)
            edges.append(
                np.flatnonzero(counts[chunk] >= self.band_suffixes) + chunk.start
            )
            running_total = cumulative[-1]
        return np.unique(np.concatenate(edges)).astype(self.index_type)


class _InductionPass:
    """An ordered scan of the suffixes, in which each one induces its predecessor if that comes later in the scan."""

    def __init__(self, level: _RecursionLevel, width: int, upwards: bool) -> None:
        self.level = level
        self.text = level.text
        self.width = width
        self.upwards = upwards
        self.step = 1 if upwards else -1
        self.minima = _RunningMinima(level) if width > COMMON else None

    def run(self, seeds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of tuples in scan order with a mask of induced tuples. ``seeds`` must be in ascending order."""
        edges = self.level.band_edges
        seed_edges = np.searchsorted(seeds[SYMBOL], edges)
        with self.level.queue(self.width) as queue:
            for band in range(len(edges) - 1)[:: self.step]:
                band_seeds = seeds[:, seed_edges[band] : seed_edges[band + 1]][
                    :, :: self.step
                ]
                iter_batches = (
                    self._one_symbol
                    if edges[band + 1] - edges[band] == 1
                    else self._many_symbols
                )
                for tuples, origins in iter_batches(queue, band, band_seeds):
                    self._push_predecessors(tuples, origins, queue)
                    yield tuples, origins != SEEDED

    def _one_symbol(
        self, queue: BucketQueue, band: int, seeds: np.ndarray
    ) -> Iterator[Batch]:
        """Yield a single-symbol band: first its queued suffixes, which are already in order, then its seeds."""
        while (tuples := queue.pop(band, self.level.workspace.block)).size:
            yield tuples, np.full(tuples.shape[1], QUEUED, np.int8)
        for chunk in self.level.workspace.stretches(seeds.shape[1]):
            yield seeds[:, chunk].copy(), np.full(
                chunk.stop - chunk.start, SEEDED, np.int8
            )

    def _many_symbols(
        self, queue: BucketQueue, band: int, seeds: np.ndarray
    ) -> Iterator[Batch]:
        """Yield a multi-symbol band as one batch. Predecessors in the same band are induced directly, not queued."""
        low, high = self.level.band_edges[band : band + 2]
        queued = queue.pop(band, self.level.workspace.block)
        frontier = np.concatenate((queued, seeds), axis=1)
        if not frontier.size:
            return
        parts, successors, offset = [], [], 0
        is_induced = np.arange(frontier.shape[1]) < queued.shape[1]
        while frontier.size:
            parts.append(frontier)
            prev_symbols = self.text.take(frontier[POSITION] - 1)
            in_band = (prev_symbols < high) if self.upwards else (prev_symbols >= low)
            sources = np.flatnonzero(
                in_band & self._induces(frontier[SYMBOL], prev_symbols, is_induced)
            )
            successors.append(offset + sources)
            offset += frontier.shape[1]
            frontier = self._predecessors(frontier, prev_symbols, sources)
            is_induced = True

        tuples = np.concatenate(parts, axis=1)
        successors = np.concatenate(successors)
        origins = np.repeat(
            np.int8([QUEUED, SEEDED, CHASED]),
            [queued.shape[1], seeds.shape[1], len(successors)],
        )
        distances = (
            (tuples[SYMBOL] - low) if self.upwards else (high - 1 - tuples[SYMBOL])
        )
        order = _order_by_successors(3 * distances + origins, successors)
        yield tuples.take(order, axis=1), origins.take(order)

    def _induces(
        self, symbols: np.ndarray, prev: np.ndarray, is_induced: np.ndarray | bool
    ) -> np.ndarray:
        return ((prev > symbols) if self.upwards else (prev < symbols)) | (
            (prev == symbols) & is_induced
        )

    def _predecessors(
        self, tuples: np.ndarray, prev_symbols: np.ndarray, sources: np.ndarray
    ) -> np.ndarray:
        """Build predecessor tuples. The first suffix wraps around to induce the sentinel, which no other would."""
        predecessors = np.zeros((self.width, len(sources)), tuples.dtype)
        predecessors[SYMBOL] = prev_symbols.take(sources)
        predecessors[POSITION] = tuples[POSITION].take(sources) - 1
        predecessors[POSITION][predecessors[SYMBOL] == 0] = len(self.text) - 1
        return predecessors

    def _push_predecessors(
        self, tuples: np.ndarray, origins: np.ndarray, queue: BucketQueue
    ) -> None:
        """Enqueue the induced predecessors that fall outside this batch, and fill in the batch's own LCPs."""
        prev_symbols = self.text.take(tuples[POSITION] - 1)
        sources = np.flatnonzero(
            self._induces(tuples[SYMBOL], prev_symbols, origins != SEEDED)
        )
        symbols = prev_symbols.take(sources)
        scan_order = _stable_argsort(
            symbols if self.upwards else self.level.n_symbols - 1 - symbols
        )
        sources = sources.take(scan_order[np.count_nonzero(origins == CHASED) :])
        predecessors = self._predecessors(tuples, prev_symbols, sources)
        if self.minima:
            self.minima.complete(tuples, origins)
            predecessors[COMMON] = self.minima.of_predecessors(
                tuples[COMMON], sources, predecessors[SYMBOL]
            )
            self.minima.leave_behind(tuples[COMMON])
        if len(sources):
            queue.push(
                self.level.bands_of(predecessors[SYMBOL, :: self.step])[:: self.step],
                predecessors,
            )


class _RunningMinima:
    """Computes LCPs during an induction pass.

    The LCP of two consecutively induced suffixes with the same first symbol is one plus the minimum LCP scanned
    between their successors. Only a monotonic stack of minima is retained from earlier batches.
    """

    def __init__(self, level: _RecursionLevel) -> None:
        self.text, self.n_swept = level.text, 0
        self.swept_at_last_use = level.workspace.array(
            level.n_symbols, level.index_type
        )
        self.stair_ranks, self.stair_values = np.empty((2, 0), level.index_type)
        self.last = np.full((3, 1), -1, level.index_type)

    def complete(self, tuples: np.ndarray, origins: np.ndarray) -> None:
        """Compute LCPs by direct comparison where the propagated value is missing or is not for the previous tuple."""
        current = np.vstack((tuples[:COMMON], origins))
        prev_symbols, prev_positions, prev_origins = np.concatenate(
            (self.last, current[:, :-1]), axis=1
        )
        stale = np.flatnonzero(
            (prev_symbols == tuples[SYMBOL])
            & ((prev_origins != origins) | (origins == CHASED))
        )
        tuples[COMMON, stale] = common_prefix_lengths(
            self.text, tuples[POSITION, stale], prev_positions[stale]
        )
        self.last = current[:, -1:]

    def of_predecessors(
        self, lcps: np.ndarray, sources: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the LCPs of the suffixes induced from ``sources``. Their first ``symbols`` must be grouped."""
        if not len(sources):
            return sources
        run_starts = np.flatnonzero(
            np.concatenate(([True], symbols[1:] != symbols[:-1]))
        )
        range_starts = np.concatenate(([0], sources[:-1] + 1))
        range_starts[run_starts] = 0
        min_lcps = _range_minima(lcps, range_starts, sources + 1)

        last_use = self.swept_at_last_use[symbols[run_starts]]
        prev_minima = np.append(self.stair_values, len(self.text))[
            np.searchsorted(self.stair_ranks, last_use)
        ]
        min_lcps[run_starts] = np.where(
            last_use > 0, np.minimum(min_lcps[run_starts], prev_minima), -1
        )
        self.swept_at_last_use[symbols[run_starts]] = (
            self.n_swept + sources[np.append(run_starts[1:], 0) - 1] + 1
        )
        return min_lcps + 1

    def leave_behind(self, lcps: np.ndarray) -> None:
        """Merge the LCPs of a scanned batch into the monotonic stack."""
        tail_minima = np.minimum.accumulate(lcps[::-1])[::-1]
        min_indices = np.flatnonzero(
            np.append(tail_minima[1:] != tail_minima[:-1], True)
        )
        keep_mask = self.stair_values < tail_minima[0]
        self.stair_ranks = np.concatenate(
            (self.stair_ranks[keep_mask], self.n_swept + min_indices)
        )
        self.stair_values = np.concatenate(
            (self.stair_values[keep_mask], lcps[min_indices])
        )
        self.n_swept += len(lcps)


def common_prefix_lengths(
    text: np.ndarray,
    left_pos: np.ndarray,
    right_pos: np.ndarray,
    limits: np.ndarray | None = None,
) -> np.ndarray:
    """Return the LCP of each pair of distinct suffixes. Comparison may stop early once a pair reaches its limit."""
    lcps = np.zeros(len(left_pos), left_pos.dtype)
    active, n_compared = np.flatnonzero(left_pos != right_pos), 0
    while True:
        if limits is not None:
            active = active.compress(limits.take(active) > n_compared)
        if not len(active):
            return lcps
        width = max(min(n_compared // 2, MAX_COMPARED_SYMBOLS // len(active)), 1)
        offsets = np.arange(n_compared, n_compared + width)[:, None]
        left, right = (
            text.take(starts.take(active) + offsets, mode="clip")
            for starts in (left_pos, right_pos)
        )
        equal = left == right
        all_equal = equal.all(axis=0)
        lcps[active] = n_compared + (
            all_equal
            if width == 1
            else np.where(all_equal, width, equal.argmin(axis=0))
        )
        active, n_compared = active.compress(all_equal), n_compared + width


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Stably argsort non-negative integers. Several times faster than ``argsort``, as NumPy sorts values with SIMD."""
    shift = len(keys).bit_length()
    dtype = np.int32 if int(keys.max(initial=0)).bit_length() + shift < 32 else np.int64
    return (
        np.sort(keys.astype(dtype) << shift | np.arange(len(keys), dtype=dtype))
        & (1 << shift) - 1
    )


def _order_by_successors(keys: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Argsort by key, breaking ties by index, or by successor rank for the trailing items that have successors."""
    order = _stable_argsort(keys)
    first = len(keys) - len(successors)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.arange(len(keys))
    slots = np.sort(ranks[first:])
    sort_keys = keys[first:]
    while True:
        ascending = np.sort(sort_keys)
        ranks[first:] = slots[np.searchsorted(ascending, sort_keys)]
        if (ascending[1:] != ascending[:-1]).all():
            order[ranks[first:]] = np.arange(first, len(keys))
            return order
        sort_keys = ranks[first:] * len(keys) + ranks[successors]
        successors = np.where(
            successors >= first,
            successors.take(successors - first, mode="clip"),
            successors,
        )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries using a sparse table of all ranges whose length is a power of two."""
    powers = np.frexp((stops - starts).astype(np.float32))[1] - 1
    table = np.empty((powers.max() + 1, len(values)), values.dtype)
    table[0] = values
    for power in range(powers.max()):
        np.minimum(
            table[power, : -(1 << power)],
            table[power, 1 << power :],
            out=table[power + 1, : -(1 << power)],
        )
    row_offsets = powers * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + stops - (1 << powers)),
    )
