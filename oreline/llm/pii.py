"""PII detection: regexes find candidate spans, checksums validate them, and context words adjust their scores.

All logic uses column expressions, so a scan is a single pass over the text with no shuffle or Python UDFs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreline.llm.columns import (
    select_by_index,
    find_all,
    let,
    mask_spans,
    text_or_empty,
    total,
)

MIN_SCORE = 0.5
CONTEXT_BOOST = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2

# Words suggesting that the number after them is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "part",
    "tracking",
)


def passes_luhn(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and passes the Luhn checksum for payment cards."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    checksum = total(F.transform(F.reverse(_extract_digits(value)), luhn_term))
    return _digit_count(value).between(12, 19) & (checksum % 10 == 0)


def passes_mod_97(value: Column) -> Column:
    """Check that the value has a valid IBAN length and passes the mod-97 checksum."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.length(rotated).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


def passes_routing_checksum(value: Column) -> Column:
    """Check the ABA routing number checksum: digits weighted 3, 7, 1 in turn must sum to a multiple of ten."""
    return (
        total(
            F.transform(
                _extract_digits(value), lambda digit, i: digit * F.lit([3, 7, 1])[i % 3]
            )
        )
        % 10
        == 0
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")


def _digit_count(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


@dataclass(frozen=True)
class Recognizer:
    """A regex-based recognizer for one kind of PII.

    A match of ``pattern`` validated by ``confirm`` gets the base ``score``, boosted if a context word from ``cues`` is
    nearby. As a prefilter, the text must contain the substring ``needs``, or a digit if ``needs`` is unset.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    cues: tuple[str, ...]
    needs: str | None = None

    def rate(self, match: Column) -> Column:
        """Return the confidence score of a match, or null if it fails validation."""
        has_context = (
            F.concat_ws(" ", match["before"], match["after"])
            .rlike(_build_keyword_pattern(self.cues))
            .cast("int")
        )
        has_negative = (
            match["before"]
            .rlike(_build_keyword_pattern(NEGATIVE_CONTEXT_WORDS))
            .cast("int")
        )
        score = F.least(
            self.score
            + CONTEXT_BOOST * has_context
            - NEGATIVE_CONTEXT_PENALTY * has_negative,
            F.lit(1.0),
        )
        return F.when(self.confirm(match["value"]), F.round(score, 2))


def _build_keyword_pattern(keywords: Sequence[str]) -> str:
    return rf"(?iU)\b(?:{'|'.join(keywords)})\b"


CARD_CONTEXT_WORDS = ("card", "visa", "mastercard", "amex", "carte", "karte", "tarjeta")
PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "telephone",
    "call",
    "mobile",
    "fax",
    "téléphone",
    "telefon",
    "teléfono",
)

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long runs.
# The first four base scores are high enough that negative context cannot push them below MIN_SCORE.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        0.85,
        ("mail", "email", "contact", "courriel", "correo"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _has_valid_octets,
        0.7,
        ("ip", "host", "server", "address"),
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])++", passes_luhn, 0.8, CARD_CONTEXT_WORDS),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _digit_count(value).between(9, 15),
        0.7,
        PHONE_CONTEXT_WORDS,
        "+",
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9])?)\b",
        passes_mod_97,
        0.85,
        ("iban", "account", "bank", "compte", "konto", "cuenta"),
    ),
    Recognizer(
        "listed_card",
        r"(?<=[0-9][ -])[0-9]{15,16}(?![0-9])|(?<![0-9])[0-9]{15,16}(?=[ -][0-9])",
        passes_luhn,
        0.6,
        CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
        0.5,
        ("ssn", "social security"),
    ),
    Recognizer(
        "routing",
        r"(?<![0-9])[0-9]{9}(?![0-9])",
        passes_routing_checksum,
        0.3,
        ("routing", "aba", "bank"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        lambda value: value.rlike(r"^\(?[2-9]"),
        0.35,
        PHONE_CONTEXT_WORDS,
    ),
)


def pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return validated spans scoring at least ``min_score``, as structs of ``kind``, ``start``, ``end`` and ``score``.

    Spans are sorted by start, then by the order of ``recognizers``. Spans of different kinds may overlap.
    """
    text = text_or_empty(text)
    kinds = F.lit([recognizer.kind for recognizer in recognizers])

    def find_matches(has_digit: Column) -> Column:
        prefilters = [
            text.contains(recognizer.needs) if recognizer.needs else has_digit
            for recognizer in recognizers
        ]
        return find_all(
            text, [recognizer.pattern for recognizer in recognizers], prefilters
        )

    def to_span(match: Column) -> Column:
        return F.struct(
            kinds[match["pattern"]].alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            select_by_index(
                match["pattern"], [recognizer.rate(match) for recognizer in recognizers]
            ).alias("score"),
        )

    return F.filter(
        F.transform(let(text.rlike("[0-9]"), find_matches), to_span),
        lambda s: s["score"] >= min_score,
    )


def find_pii(
    docs_df: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` found in each document's full ``text`` (see ``pii_spans``).

    Returns one row per input row, including duplicates and rows with a null id. Null or empty text has no spans.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    return docs_df.select(
        "doc_id", pii_spans(F.col("text"), recognizers, min_score).alias("spans")
    )


def redact_pii(
    docs_df: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``, preserving all rows, columns and nulls."""
    text = F.col("text")
    return docs_df.withColumn(
        "text", mask_spans(text, pii_spans(text, recognizers, min_score))
    )
