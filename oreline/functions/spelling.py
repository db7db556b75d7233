"""Normalize unambiguous text values that are in a non-standard format.

Each function returns the corrected text, or null if the value needs no correction or is ambiguous.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SLASH_DATE_PATTERN = r"(\d\d?)/(\d\d?)/([1-9]\d{3})"


def _replace_full_match(text: Column, pattern: str, replacement: str) -> Column:
    anchored_pattern = rf"\A\s*+{pattern}\s*+\z"
    return F.when(
        text.rlike(anchored_pattern),
        F.regexp_replace(text, anchored_pattern, replacement),
    )


def normalize_count(text: Column) -> Column:
    """Normalize counts like ``3.0`` and ``3 pcs`` to ``3``."""
    return _replace_full_match(text, r"([+-]?\d++)(?:\.0*+| *+pcs)", "$1")


def normalize_price(text: Column) -> Column:
    """Normalize ``$9.50`` and ``9,50`` to ``9.50``. Null for ``9,500``, whose comma may be a thousands separator."""
    return F.coalesce(
        _replace_full_match(text, r"\$(\d++\.?\d*+)", "$1"),
        _replace_full_match(text, r"(\d++),(\d\d?)", "$1.$2"),
    )


def normalize_percent(text: Column) -> Column:
    """Normalize percentages like ``10%`` to ``10``."""
    return _replace_full_match(text, r"(\d++\.?\d*+) *+%", "$1")


def normalize_date(text: Column) -> Column:
    """Normalize ``25/01/2024`` and ``01/25/2024`` to ``2024-01-25``. Null for ambiguous dates like ``05/01/2024``."""
    candidates = [
        _replace_full_match(text, SLASH_DATE_PATTERN, template).try_cast("date")
        for template in ("$3-$2-$1", "$3-$1-$2")
    ]
    return F.when(
        F.least(*candidates) == F.greatest(*candidates),
        F.least(*candidates).cast("string"),
    )


def repair_label(
    text: Column, labels: Sequence[str], aliases: Mapping[str, str] | None = None
) -> Column:
    """Map an alias, or a variant differing only in case and whitespace, to its canonical value in ``labels``.

    Fuzzy matching is deliberately avoided: ``Boots`` is not necessarily a typo for ``Books``.
    """
    return F.when(~text.isin(*labels), resolve_label(text, labels, aliases))


def resolve_label(
    text: Column, labels: Sequence[str], aliases: Mapping[str, str] | None = None
) -> Column:
    """Return the canonical label as ``repair_label`` does, but also for text that is already canonical."""
    label_by_variant = {label: label for label in labels} | dict(aliases or {})
    label_map = F.create_map(
        *(
            F.lit(item)
            for variant, label in label_by_variant.items()
            for item in (variant.lower(), label)
        )
    )
    return label_map[F.lower(F.trim(F.regexp_replace(text, r"[\s\xA0]++", " ")))]
