"""Parse dates and numbers from raw text. Malformed input and overflow return null, even in ANSI mode.

Values are validated with a regex before casting. This rejects input that Spark's cast would accidentally accept
(control characters, non-ASCII digits) and avoids the cost of an exception for every malformed value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats, ignoring leading and trailing ASCII whitespace.
DATE_PATTERN = r"(?!0000)\d{4}(?:-\d\d?+(?:-\d\d?+(?:[T ](?s:.*+))?+)?+)?+"
INTEGER_PATTERN = r"[+-]?+\d++"
DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"

# Fast paths for the most common formats. These patterns have no groups, so they match in half the time.
ISO_DATE_PATTERN = r"\A[1-9]\d\d\d-\d\d-\d\d\z"
SIMPLE_DECIMAL_PATTERN = r"\A\d++\.?+\d*+\z"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A\s*+{pattern}\s*+\z")


def parse_date(text: Column) -> Column:
    """Parse ``year[-month[-day]]`` with a four-digit year, ignoring any time component after the day."""
    return F.when(
        text.rlike(ISO_DATE_PATTERN) | _matches_pattern(text, DATE_PATTERN),
        text.try_cast("date"),
    )


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return F.when(_matches_pattern(text, INTEGER_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a decimal with an optional exponent, rounding to ``scale`` places."""
    decimal_type = f"decimal({precision},{scale})"
    parsed = text.try_cast(decimal_type)
    # Rounding a value like 1e-99999999 digit by digit would stall the task for minutes.
    underflows = F.abs(text.try_cast("double")) < 10.0 ** -(scale + 1)
    fallback = F.when(underflows, F.lit(0).cast(decimal_type)).otherwise(parsed)
    return F.when(text.rlike(SIMPLE_DECIMAL_PATTERN), parsed).when(
        _matches_pattern(text, DECIMAL_PATTERN), fallback
    )


def parse_code(text: Column) -> Column:
    """Normalize a code by trimming spaces and converting it to uppercase."""
    return F.upper(F.trim(text))
