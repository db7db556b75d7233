"""Secret detection using known patterns and sliding-window entropy, with an allow-list for high-entropy strings.

Implemented entirely with column expressions, so a scan is a single pass with no shuffle and no Python UDFs.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreline.llm.columns import (
    select_by_index,
    find_all,
    let,
    mask_spans,
    text_or_empty,
    running_max_end,
)


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format: a match of ``pattern`` with at least ``min_chars`` characters in group ``group``."""

    kind: str
    pattern: str
    min_chars: int
    group: int = 0

    def accepts(self, value: Column) -> Column:
        """Return whether the captured group meets the minimum length."""
        return (
            F.length(F.regexp_extract(value, self.pattern, self.group))
            >= self.min_chars
        )


@dataclass(frozen=True)
class CharacterClass:
    """The ASCII character set for one kind of key, given as a regex character class such as ``[0-9a-f]``.

    A run of these characters is high-entropy if any ``window`` consecutive characters reach ``min_bits`` of entropy.
    """

    kind: str
    characters: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        """The regex for candidates: maximal runs of at least ``window`` characters."""
        return f"{self.characters}{{{self.window},}}+"

    @property
    def alphabet(self) -> str:
        """All characters in the class, as a string."""
        return "".join(re.findall(self.characters, string.printable))

    def peak_entropy(self, candidate: Column) -> Column:
        """Return the maximum Shannon entropy, in bits per character, over all windows of the candidate.

        Given the count c of each character, a window's entropy is log2(window) - sum(c log2 c) / window. Sliding the
        window changes only two counts, so the sum is updated incrementally from those two terms.
        """
        terms = [count * math.log2(count or 1) for count in range(self.window + 2)]
        term_deltas = F.lit([after - before for before, after in pairwise(terms)])

        def build_state(
            counts: Column, term_sum: Column, min_term_sum: Column
        ) -> Column:
            return F.struct(
                counts.alias("counts"),
                term_sum.alias("weight"),
                min_term_sum.alias("least"),
            )

        def slide_window(acc: Column, step: Column) -> Column:
            incoming = step["enters"]
            outgoing = step["leaves"]
            counts = acc["counts"]
            outgoing_delta = F.when(
                outgoing >= 0,
                term_deltas[counts[outgoing] - (outgoing != incoming).cast("int")],
            ).otherwise(0.0)
            return build_state(
                F.transform(
                    counts,
                    lambda n, code: n
                    + (code == incoming).cast("int")
                    - (code == outgoing).cast("int"),
                ),
                acc["weight"] + term_deltas[counts[incoming]] - outgoing_delta,
                F.least(acc["least"], F.when(outgoing >= 0, acc["weight"])),
            )

        def build_steps(codes: Column) -> Column:
            return F.transform(
                codes,
                lambda code, i: F.struct(
                    code.alias("enters"),
                    F.coalesce(F.get(codes, i - self.window), F.lit(-1)).alias(
                        "leaves"
                    ),
                ),
            )

        char_codes = F.transform(
            F.split(candidate, ""),
            lambda char: F.position(char, F.lit(self.alphabet)) - 1,
        )
        return F.aggregate(
            let(char_codes, build_steps),
            build_state(
                F.array_repeat(F.lit(0), len(self.alphabet)),
                F.lit(0.0),
                F.lit(math.inf),
            ),
            slide_window,
            lambda acc: math.log2(self.window)
            - F.least(acc["least"], acc["weight"]) / self.window,
        )


@dataclass(frozen=True)
class AllowList:
    """Regexes for false positives: ``values`` are matched against the candidate, ``prefixes`` the preceding text."""

    values: tuple[str, ...] = ()
    prefixes: tuple[str, ...] = ()

    def allows(self, match: Column) -> Column:
        """Return whether a candidate matches the allow-list."""
        is_allowed = F.lit(False)
        for field, patterns in (("value", self.values), ("before", self.prefixes)):
            for pattern in patterns:
                is_allowed |= match[field].rlike(pattern)
        return is_allowed


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)""",
        8,
        2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]++", 16),
    SecretPattern("hex", "[0-9a-f]{32,}+", 32),
)

# Smallest alphabet first. Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("random_hex", "[0-9a-fA-F]", 24, 3.1),
    CharacterClass("random_base36", "[A-Z0-9]", 20, 3.55),
    CharacterClass("random_base64", "[a-zA-Z0-9+/_-]", 24, 4.0),
)

ALLOW_LIST = AllowList(
    values=(
        r"^(?:[A-Z]?+[a-z]{2,}+|[A-Z]{2,}+|v?+[0-9]++(?![A-Za-z])|[+/_-])++$",  # words, identifiers and paths
        r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUIDs
        r"(?i)example|sample|placeholder|dummy|xxxxxx",
        r"(?i)abcdefgh|01234567|12345678",
        r"^sha(?:1|256|384|512)-",  # integrity hashes
    ),
    prefixes=(
        r";base64,\z",
        r"(?i)\b(?:commit|checksum|etag|md5|sha-?[0-9]+)\W{1,3}\z",
    ),
)


def secret_spans(
    text: Column,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: AllowList = ALLOW_LIST,
) -> Column:
    """Return detected secrets as structs of ``kind``, ``start``, ``end`` and ``entropy``, ordered by start, then kind.

    Known formats are always reported, with the span of the full match and null entropy. A high-entropy run is reported
    unless it is allow-listed or contained in an earlier candidate that is reported or allow-listed.
    """
    detectors = (*SECRET_PATTERNS, *char_classes)
    kinds = F.lit([detector.kind for detector in detectors])
    min_bits = F.lit(
        [math.inf] * len(SECRET_PATTERNS)
        + [char_class.min_bits for char_class in char_classes]
    )

    def score_match(match: Column) -> Column:
        pattern_index = match["pattern"]
        value = match["value"]
        entropy = select_by_index(
            pattern_index - len(SECRET_PATTERNS),
            [char_class.peak_entropy(value) for char_class in char_classes],
        )
        is_known = F.coalesce(
            select_by_index(
                pattern_index, [pattern.accepts(value) for pattern in SECRET_PATTERNS]
            ),
            F.lit(False),
        )
        return let(
            (pattern_index >= len(SECRET_PATTERNS)) & allow_list.allows(match),
            lambda is_allowed: F.struct(
                *(match[field].alias(field) for field in ("pattern", "start", "end")),
                is_known.alias("known"),
                is_allowed.alias("allowed"),
                F.when(~is_allowed, F.round(entropy, 6)).alias("entropy"),
            ),
        )

    def is_secret_or_allowed(span: Column) -> Column:
        return (
            span["known"]
            | span["allowed"]
            | (span["entropy"] >= min_bits[span["pattern"]])
        )

    def filter_reportable(spans: Column) -> Column:
        return let(
            running_max_end(spans),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: span["known"]
                | ~span["allowed"] & (span["end"] > max_ends[i]),
            ),
        )

    def build_finding(span: Column) -> Column:
        fields = (span[field].alias(field) for field in ("start", "end", "entropy"))
        return F.struct(kinds[span["pattern"]].alias("kind"), *fields)

    scored_spans = F.transform(
        find_all(text_or_empty(text), [detector.pattern for detector in detectors]),
        score_match,
    )
    return F.transform(
        let(F.filter(scored_spans, is_secret_or_allowed), filter_reportable),
        build_finding,
    )


def find_secrets(
    docs_df: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: AllowList = ALLOW_LIST,
) -> DataFrame:
    """Return each ``doc_id`` with the ``spans`` of secrets found in its full ``text`` (see ``secret_spans``).

    Produces one row per input row, including duplicates and rows with a null id. Null or empty text has no spans.
    Other columns are ignored, and empty input produces empty output.
    """
    return docs_df.select(
        "doc_id", secret_spans(F.col("text"), char_classes, allow_list).alias("spans")
    )


def redact_secrets(
    docs_df: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: AllowList = ALLOW_LIST,
) -> DataFrame:
    """Replace secrets in ``text`` with placeholders such as ``[ACCESS]``, preserving all rows, columns and nulls."""
    text = F.col("text")
    return docs_df.withColumn(
        "text", mask_spans(text, secret_spans(text, char_classes, allow_list))
    )
