"""Line-level features for the quality classifier: character distribution, word shape and repetition."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from oreline.llm.words import ODD_MULTIPLIER, hash_words, concat_text_bytes, mix64

# Byte classes. Unlisted bytes, which mostly belong to non-ASCII letters, are treated as lowercase.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:",
    "!?",
    "#*$%&",
    "|/\\<>=~^_+@",
    "()[]{}'\"`-",
)
CLASS_OF_BYTE = bytes(
    next(
        (class_id for class_id, chars in enumerate(BYTE_CLASSES) if chr(byte) in chars),
        0,
    )
    for byte in range(256)
)
LAST_ALPHANUMERIC_CLASS = 2
PUNCTUATION_CLASS = 4
N_FEATURES = len(BYTE_CLASSES) + 9


@dataclass(frozen=True)
class LineFeatures:
    """The source row index, byte length and feature vector of each line that contains a word, in input order."""

    owners: np.ndarray
    n_bytes: np.ndarray
    features: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Extract line features from newline-terminated texts. Features are independent of language and of other texts."""
    data, bounds = concat_text_bytes(texts)
    classes = np.frombuffer(data.translate(CLASS_OF_BYTE), np.uint8)
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1
    sizes = np.diff(ends, prepend=0)
    n_classes = len(BYTE_CLASSES)
    line_ids = np.arange(len(ends))
    class_counts = np.bincount(
        np.repeat(line_ids * n_classes, sizes) + classes,
        minlength=len(ends) * n_classes,
    )

    words, starts = hash_words(data)
    n_words = np.diff(np.searchsorted(starts, ends), prepend=0)
    line_of_word = np.repeat(line_ids, n_words)
    row_ids = np.searchsorted(bounds, ends) - 1
    previous = _lag_within_group(words, row_ids[line_of_word])
    trigrams = mix64(
        (_lag_within_group(previous, row_ids[line_of_word]) * ODD_MULTIPLIER + previous)
        * ODD_MULTIPLIER
        + words
    )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(line_of_word[mask], minlength=len(ends)) / np.maximum(
            n_words, 1
        )

    features = np.column_stack(
        (
            class_counts.reshape(-1, n_classes) / sizes[:, None],
            np.log1p(n_words) / 5,
            np.log(sizes / np.maximum(n_words, 1)) / 3,
            word_fraction(classes[starts] > LAST_ALPHANUMERIC_CLASS),
            word_fraction(words == previous),
            word_fraction(_flag_duplicates_in_group(words, line_of_word)),
            word_fraction(_flag_duplicates_in_group(trigrams, row_ids[line_of_word])),
            classes[ends - sizes] == CLASS_OF_BYTE[ord("A")],
            classes[ends - 2] == PUNCTUATION_CLASS,
            n_words <= 3,
        )
    )
    has_words = n_words > 0
    return LineFeatures(row_ids[has_words], sizes[has_words] - 1, features[has_words])


def _lag_within_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the previous value within each group, or 0 for a group's first element."""
    return np.where(np.diff(groups, prepend=-1) == 0, np.roll(values, 1), 0)


def _flag_duplicates_in_group(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Flag hashes already seen in their group. Relies on dictionary codes being assigned in order of appearance."""
    codes = (
        pa.array(hashes + groups.astype(np.uint64) * ODD_MULTIPLIER)
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
