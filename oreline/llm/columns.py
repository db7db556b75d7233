"""Column expressions for text spans. They need no Python UDFs or shuffles, and stay fast on very long texts.

Offsets are zero-based and measured in code points. End offsets are exclusive.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SCAN_BLOCK_SIZE = 128
TEXT_CHUNK_SIZE = 1024
CONTEXT_CHARS = 40


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), body)[0]


def select_by_index(index: Column, options: Sequence[Column]) -> Column:
    """Return the option at the zero-based ``index`` without evaluating the others."""
    case_expr = F.when(index == 0, options[0])
    for i, option in enumerate(options[1:], start=1):
        case_expr = case_expr.when(index == i, option)
    return case_expr


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, value: acc + value)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the exclusive prefix scan of an integer array, starting from 0, with the final aggregate appended.

    Spark copies an array on every append, so the scan runs in small blocks, each seeded from the preceding blocks.
    """

    def scan(block: Column, initial: Column) -> Column:
        return F.aggregate(
            block,
            F.array(initial),
            lambda acc, value: F.array_append(
                acc, combine(F.element_at(acc, -1), value)
            ),
        )

    def split_into_blocks(array: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(SCAN_BLOCK_SIZE))
        return F.transform(
            block_starts, lambda start: F.slice(array, start, SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda acc, x: combine(acc, x)),
        )
        seeds = F.slice(scan(block_totals, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                seeds,
                lambda block, seed: F.slice(scan(block, seed), 1, SCAN_BLOCK_SIZE),
            )
        )

    return let(let(values, split_into_blocks), scan_blocks)


def running_max_end(spans: Column) -> Column:
    """Return the maximum end offset seen before each span, then the overall maximum. Spans must be sorted by start."""
    return prefix_scan(spans["end"], F.greatest)


def find_all(
    text: Column, patterns: Sequence[str], prefilters: Sequence[Column] | None = None
) -> Column:
    """Find each pattern's leftmost non-overlapping matches, sorted by start offset and then by pattern index.

    A match is a struct of ``start``, ``pattern``, ``end``, ``value``, and the context ``before`` and ``after`` it,
    which stops at adjacent matches of the same pattern. ``prefilters`` supplies one cheap condition per pattern that
    must hold for the pattern to match. Patterns must not match the empty string.
    """

    def search(index: int) -> Column:
        matches = F.regexp_extract_all(text, F.lit(patterns[index]), 0)
        gaps = F.split(text, patterns[index])
        return let(
            F.when(prefilters[index], matches) if prefilters else matches,
            lambda values: F.when(
                F.size(values) > 0,
                F.struct(
                    F.lit(index).alias("pattern"),
                    values.alias("found"),
                    gaps.alias("gaps"),
                ),
            ),
        )

    def build_spans(result: Column) -> Column:
        matches, gaps = result["found"], result["gaps"]
        return let(
            prefix_scan(
                F.transform(
                    matches, lambda value, i: F.length(gaps[i]) + F.length(value)
                )
            ),
            lambda end_offsets: F.transform(
                matches,
                lambda value, i: F.struct(
                    (end_offsets[i + 1] - F.length(value)).alias("start"),
                    result["pattern"].alias("pattern"),
                    end_offsets[i + 1].alias("end"),
                    value.alias("value"),
                    F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                    F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
                ),
            ),
        )

    results = F.filter(
        F.array(*map(search, range(len(patterns)))), lambda result: result.isNotNull()
    )
    return F.sort_array(F.flatten(F.transform(results, build_spans)))


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Extract each span's text. ``substring`` scans from the start of its input, so it only gets the span's chunks."""

    def extract_span(chunks: Column, span: Column) -> Column:
        first_chunk, last_chunk = (
            (span[bound] / TEXT_CHUNK_SIZE).cast("int") for bound in ("start", "end")
        )
        chunk_text = F.array_join(
            F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
        )
        return F.substring(
            chunk_text, span["start"] % TEXT_CHUNK_SIZE + 1, span["end"] - span["start"]
        )

    return let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{TEXT_CHUNK_SIZE}}}"), 0),
        lambda chunks: F.transform(spans, lambda span: extract_span(chunks, span)),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted spans with ``[KIND]``. Overlapping spans share the first span's placeholder."""

    def apply_masks(matches: Column, max_ends: Column) -> Column:
        gap_ends = F.array_append(matches["start"], F.length(text))
        gaps = F.zip_with(
            max_ends,
            gap_ends,
            lambda start, end: F.struct(
                start.alias("start"), F.greatest(start, end).alias("end")
            ),
        )
        placeholders = F.transform(
            matches,
            lambda span, i: F.when(
                span["start"] >= max_ends[i],
                F.format_string("[%s]", F.upper(span["kind"])),
            ),
        )
        return F.array_join(
            F.zip_with(
                extract_span_texts(text, gaps),
                placeholders,
                lambda a, b: F.concat_ws("", a, b),
            ),
            "",
        )

    return let(
        spans,
        lambda matches: F.when(
            F.size(matches) > 0,
            let(running_max_end(matches), lambda ends: apply_masks(matches, ends)),
        ).otherwise(text),
    )
