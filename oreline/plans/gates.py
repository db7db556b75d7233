"""Data quality gates for publishing silver: fail on unparseable values, or quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreline.errors import JobError
from oreline.operators.checks import CheckResults
from oreline.operators.profiling import violated_rule_names, profile_parse_errors
from oreline.plans.validation import quarantine_check
from oreline.sales.layers import COLUMN_PARSERS, to_silver
from oreline.sales.rules import key_rules, value_rules
from oreline.scratch import materialize
from oreline.sources.tables import Table


class UnparseableValuesError(JobError):
    """Raised when parse errors block publishing silver. ``profile`` holds the counts for every typed column."""

    def __init__(self, column_errors: list[str], profile_df: DataFrame) -> None:
        super().__init__(
            "Silver was left as it is, because of unreadable values in "
            + "; ".join(column_errors)
        )
        self.profile = profile_df


def publish_strict(
    bronze_df: DataFrame, silver: Table, run_id: str | None = None
) -> DataFrame:
    """Overwrite silver only if every date and number parses, and return the parse error profile.

    A failing cast would report only the first bad value. Instead, a single pass over the four typed columns
    counts the parse errors per column before anything is written.
    """
    profile_df = materialize(
        profile_parse_errors(bronze_df, COLUMN_PARSERS).withColumnRenamed(
            "all_readable", "published"
        )
    )
    column_errors = [
        f"{row.column_name} ({row.unreadable_values}, such as {row.first_unreadable!r})"
        for row in profile_df.collect()
        if row.unreadable_values
    ]
    if column_errors:
        raise UnparseableValuesError(column_errors, profile_df)
    silver.replace(to_silver(bronze_df), run_id)
    return profile_df


def split_valid_invalid(bronze_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split bronze into valid silver rows and invalid raw rows with their rejection ``reasons``."""
    checked_df = to_silver(bronze_df.withColumn("raw", F.struct("*")))
    checked_df = checked_df.withColumn(
        "reasons", violated_rule_names(key_rules() | value_rules())
    )
    is_valid = F.col("reasons") == ""
    return _filter_without_pushdown(checked_df, is_valid).drop(
        "raw", "reasons"
    ), _filter_without_pushdown(checked_df, ~is_valid).select("raw.*", "reasons")


def _filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows while blocking predicate pushdown, which would reparse each raw value for every rule."""
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def publish_with_quarantine(
    bronze_df: DataFrame, silver: Table, quarantine: Table, run_id: str | None = None
) -> None:
    """Overwrite silver with valid rows and the quarantine with invalid rows, then check that none were lost."""
    valid_df, invalid_df = split_valid_invalid(bronze_df)
    quarantine.replace(invalid_df, run_id)
    silver.replace(valid_df, run_id)
    CheckResults.of(
        quarantine_check(bronze_df, silver.read(), quarantine.read())
    ).enforce()
