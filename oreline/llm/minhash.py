"""Shingle sets, their MinHash signatures, and the comparison of both, for use inside tasks."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from oreline.llm.words import ODD_MULTIPLIER, mix64, hash_text_words

SHINGLES_PER_STEP = 256

# A signature may fall this many standard deviations short of the threshold before a pair is given up.
SIGNATURE_SLACK = 5


@dataclass(frozen=True)
class MinHash:
    """Documents are linked if at least ``percent`` of the union of their sets of word shingles is common to both.

    With the default bands, a pair right at 80% fails to become a candidate about five times in a million, and one at
    85% about six times in a billion. A shingle is known by a 64-bit hash.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 6

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Each ``terminated`` text's distinct shingles, sorted. A text too short for one is one, if it has a word."""
        words, bounds = hash_text_words(texts)
        gap = self.shingle_words - 1
        spaced = np.insert(words, np.repeat(bounds[1:], gap), 0)
        shingles = np.zeros(len(spaced) - gap, np.uint64)
        for place in range(self.shingle_words):
            shingles *= ODD_MULTIPLIER
            shingles += spaced[place : place + len(shingles)]
        shingles = mix64(shingles)
        for row, n_words in enumerate(np.diff(bounds).tolist()):
            first = bounds[row] + row * gap
            own = np.sort(shingles[first : first + max(n_words - gap, min(n_words, 1))])
            yield np.concatenate((own[:1], own[1:][own[1:] != own[:-1]]))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The set's minimum under each function of the universal family (a x + b) mod 2**64 div 2**32."""
        factors, addends = self._coefficients
        keys = shingles >> np.uint64(32)
        least = np.full(len(factors), 2**64 - 1, np.uint64)
        for first in range(0, len(keys), SHINGLES_PER_STEP):
            hashed = keys[first : first + SHINGLES_PER_STEP, None] * factors
            hashed += addends
            np.minimum(least, hashed.min(axis=0), out=least)
        return (least >> np.uint64(32)).astype(np.uint32)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """For each row of signatures, a hash of each band and its number."""
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in range(self.band_rows):
            keys = mix64(keys * ODD_MULTIPLIER + signatures[:, row :: self.band_rows])
        return keys.view(np.int64)

    def could_link(self, agreeing: np.ndarray) -> np.ndarray:
        """Whether signatures that agree in these places, along the last axis, can belong to linked documents."""
        n_hashes = agreeing.shape[-1]
        share = self.percent / 100
        return agreeing.sum(axis=-1) >= n_hashes * share - SIGNATURE_SLACK * math.sqrt(
            n_hashes * share * (1 - share)
        )

    def first_common_band(self, agreeing: np.ndarray) -> np.ndarray:
        """For each row of agreements, the first band that agrees throughout."""
        return (
            agreeing.reshape(-1, self.bands, self.band_rows).all(axis=2).argmax(axis=1)
        )

    def links(self, shingles: np.ndarray, others: Sequence[np.ndarray]) -> np.ndarray:
        """Whether a set is linked with each of the others, by their whole intersections. No set may be empty."""
        sizes = np.array([len(other) for other in others])
        joined = np.concatenate(others)
        found = shingles.take(np.searchsorted(shingles, joined), mode="clip") == joined
        common = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
        return 100 * common >= self.percent * (len(shingles) + sizes - common)

    @cached_property
    def _coefficients(self) -> np.ndarray:
        counters = np.arange(1, 2 * self.bands * self.band_rows + 1, dtype=np.uint64)
        return mix64(counters * ODD_MULTIPLIER).reshape(2, -1)
