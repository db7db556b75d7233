"""NumPy helpers for processing text within a task: size-bounded batching and 64-bit word hashing."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from oreline.llm.columns import text_or_empty

BLOCK_BYTES = 512 << 10
LONG_WORD_BYTES = 64
SPACE = ord(" ")
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def build_translation_table(separators: str) -> bytes:
    """Build a ``bytes.translate`` table that lowercases ASCII letters and maps separators to spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


WHITESPACE_TABLE = build_translation_table(string.whitespace)
WHITESPACE_PUNCTUATION_TABLE = build_translation_table(
    string.whitespace + string.punctuation
)


def append_newline(text: Column | str) -> Column:
    """Append a newline so that words and lines from adjacent rows stay separate when concatenated."""
    return F.concat(F.make_valid_utf8(text_or_empty(text)), F.lit("\n"))


def blocks(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into blocks whose ``column`` holds at most ``block_bytes`` plus one value."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy())
        block_starts = np.flatnonzero(np.diff(ends // block_bytes, prepend=-1))
        for start, stop in pairwise([*block_starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their n + 1 boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def hash_words(
    data: bytes, table: bytes = WHITESPACE_TABLE
) -> tuple[np.ndarray, np.ndarray]:
    """Normalize ``data`` with the translation ``table`` and return each word's hash and start offset."""
    normalized = data.translate(table) + b" " * 8
    edges = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != SPACE, prepend=False)
    )
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    uint64_view = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=1)

    hashes = mix64(
        lengths.astype(np.uint64) * ODD_MULTIPLIER
        ^ uint64_view[starts] & BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ uint64_view[starts[pending] + offset]
            & BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
        )
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(
            normalized[starts[i] : starts[i] + lengths[i]]
        )
    return hashes, starts


def hash_text_words(
    texts: pa.Array, table: bytes = WHITESPACE_TABLE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes of all texts and the n + 1 offsets that delimit each text's hashes.

    Texts must be newline-terminated (see ``append_newline``).
    """
    data, bounds = concat_text_bytes(texts)
    hashes, starts = hash_words(data, table)
    return hashes, np.searchsorted(starts, bounds)
