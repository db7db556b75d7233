"""Data-quality profiling. Each profile scans its input once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreline.operators.joins import prepare_lookup
from oreline.scratch import materialize


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union ``dfs``, prepending a ``label_col`` column with the name of each row's source."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()),
    )


def row_counts(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Return the ``row_count`` of each table."""
    return union_with_label(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()},
        label_col,
    )


def null_rules(columns: Sequence[str]) -> dict[str, Column]:
    """Build a ``null_<column>`` rule for each column, violated when the column is null."""
    return {f"null_{name}": F.isnull(name) for name in columns}


def violates_any_rule(rules: Mapping[str, Column]) -> Column:
    """Return whether a row violates at least one rule. A rule that evaluates to null is not a violation."""
    return F.coalesce(reduce(or_, rules.values()), F.lit(False))


def violated_rule_names(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the rules a row violates, in rule order."""
    return F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )


def count_row_violations(rules: Mapping[str, Column]) -> Column:
    """Count the rules that a row violates."""
    return reduce(add, (rule.eqNullSafe(True).cast("int") for rule in rules.values()))


def count_total_violations(rules: Mapping[str, Column]) -> Column:
    """Sum rule violations across all rows. The result is null for empty input, since nothing was checked."""
    return F.sum(count_row_violations(rules))


def profile_rule_violations(
    df: DataFrame, rules: Mapping[str, Column], *extra_aggs: Column
) -> DataFrame:
    """Return a single row with the violation count for each rule, followed by any ``extra_aggs``."""
    return df.agg(
        *(
            count_total_violations({name: rule}).alias(name)
            for name, rule in rules.items()
        ),
        *extra_aggs,
    )


def count_invalid_values(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count occurrences of each value that violates its column's rule; ``rules`` is keyed by column name."""
    violations = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(is_violated, F.col(name).cast("string")).alias("bad_value"),
        )
        for name, is_violated in rules.items()
    )
    invalid_values = df.select(F.inline(F.array(*violations))).filter(
        F.col("bad_value").isNotNull()
    )
    return invalid_values.groupBy("column_name", "bad_value").agg(
        F.count("*").alias("row_count")
    )


def profile_parse_errors(
    df: DataFrame, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Count null, parseable and unparseable values per string column. A parser signals failure by returning null.

    ``first_unreadable`` is the smallest unparseable value; ``all_readable`` is true if no column has parse errors.
    """
    rejects = {
        f"_rejected_{name}": F.when(parse(F.col(name)).isNull(), F.col(name))
        for name, parse in parsers.items()
    }
    profiles = (
        F.struct(
            F.lit(name).alias("column_name"),
            (F.count("*") - F.count(name)).alias("null_values"),
            (F.count(name) - F.count(rejected_col)).alias("readable_values"),
            F.count(rejected_col).alias("unreadable_values"),
            F.min(rejected_col).alias("first_unreadable"),
        )
        for name, rejected_col in zip(parsers, rejects, strict=True)
    )
    profiled = df.withColumns(rejects).agg(F.array(*profiles).alias("profiles"))
    all_parseable = F.forall(
        "profiles", lambda profile: profile["unreadable_values"] == 0
    )
    return profiled.select(F.inline("profiles"), all_parseable.alias("all_readable"))


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each string column: null, blank, padded and exact distinct counts, maximum length and mode."""
    value, frequency = F.col("value"), F.col("count")
    value_counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a placeholder row per column, with no count, so every column is reported even when the table is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, frequency)), F.lit(0))

    is_blank = F.trim(value) == ""
    mode = F.min(
        F.when(value.isNotNull(), F.struct((-frequency).alias("rarity"), value))
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_where(value.isNull()).alias("null_values"),
            count_where(is_blank).alias("blank_values"),
            count_where(~is_blank & (F.trim(value) != value)).alias("padded_values"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            mode["value"].alias("top_value"),
            (-mode["rarity"]).alias("top_value_rows"),
        )
    )


def compute_distribution_drift(
    df: DataFrame, month: Column, columns: Sequence[str]
) -> DataFrame:
    """Compute month-over-month distribution drift per string column, skipping months whose prior month has no rows.

    ``shifted_share`` is the total variation distance: the share of rows that would have to change value to restore
    the previous distribution. ``top_gainer`` is the value whose share increased most, and ``top_gain`` is that
    increase. Null is treated as a regular value.
    """
    keys = ["month", "column_name"]
    unpivoted = df.select(month.alias("month"), *columns).unpivot(
        "month", list(columns), "column_name", "value"
    )
    counts = materialize(unpivoted.groupBy(*keys, "value").count())
    totals = prepare_lookup(counts.groupBy(keys).agg(F.sum("count").alias("size")))
    shares = counts.join(totals, keys).withColumn(
        "gain", F.col("count") / F.col("size")
    )
    next_month = {"month": F.add_months("month", 1), "gain": -F.col("gain")}
    unioned = shares.unionByName(
        shares.withColumns(next_month).drop("count"), allowMissingColumns=True
    )
    deltas = unioned.groupBy(*keys, "value").agg(
        F.sum("gain").alias("gain"),
        F.sum("count").alias("count"),
        F.bool_or(F.isnull("count")).alias("seen_before"),
    )
    top_gainer = F.max(F.struct("gain", "value"))
    drift = deltas.groupBy(keys).agg(
        F.sum("count").alias("row_count"),
        (F.sum(F.abs("gain")) / 2).alias("shifted_share"),
        top_gainer["value"].alias("top_gainer"),
        top_gainer["gain"].alias("top_gain"),
        F.bool_or("seen_before").alias("comparable"),
    )
    return drift.filter(F.col("comparable") & (F.col("row_count") > 0)).drop(
        "comparable"
    )
