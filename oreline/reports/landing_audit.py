"""Audit reports on landed CSV files in a folder or an archive table. Files may be of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oreline.functions.csv_text import field_count
from oreline.functions.money import amount_or_zero
from oreline.operators.joins import prepare_lookup
from oreline.operators.profiling import violates_any_rule
from oreline.sales.layers import to_silver
from oreline.sales.rules import COMPLETED, has_status, key_rules
from oreline.sales.tables import RAW_COLUMNS
from oreline.scratch import materialize
from oreline.sources.csv_folder import LandedFiles, parse_header, map_fields_to_columns
from oreline.sources.lineage import RESCUED, SOURCE_FILE


def rescued_rows(files: LandedFiles) -> DataFrame:
    """Return the raw records whose field count does not match their file's header."""
    field_counts = files.records(RAW_COLUMNS).select(
        "file_path",
        F.col("line").alias("raw_line"),
        F.size("header.names").alias("header_fields"),
        field_count(F.col("line")).alias("record_fields"),
    )
    return field_counts.filter(F.col("header_fields") != F.col("record_fields"))


def header_drift(files: LandedFiles) -> DataFrame:
    """Find files with an unexpected header and report missing, unknown or reordered columns."""
    actual = F.col("names")
    expected = F.lit(RAW_COLUMNS)
    header = F.coalesce(parse_header(F.col("first_line")), F.array())
    extra_columns = F.filter(
        actual,
        lambda name, index: ~F.array_contains(expected, name)
        | (F.array_position(actual, name) <= index),
    )
    return (
        files.summaries()
        .select("file_path", header.alias("names"))
        .filter(actual != expected)
        .select(
            "file_path",
            F.size(actual).alias("header_fields"),
            F.array_join(F.array_except(expected, actual), ",").alias(
                "missing_columns"
            ),
            F.array_join(extra_columns, ",").alias("unknown_columns"),
            (
                F.array_intersect(actual, expected)
                != F.array_intersect(expected, actual)
            ).alias("reordered"),
        )
    )


def find_duplicate_files(files: LandedFiles) -> DataFrame:
    """Find files that duplicate an earlier file in the same folder. Only digests are shuffled, not file contents."""
    content_keys = ["folder", "digest"]
    folder = F.regexp_extract("file_path", r"(?s)\A(.*)/", 1)
    digests = materialize(
        files.exact_summaries().drop("first_line").withColumn("folder", folder)
    )
    earliest_path = F.min(F.struct("landed_at", "file_path"))["file_path"]
    groups = digests.groupBy(content_keys).agg(
        earliest_path.alias("original_path"), F.count("*").alias("files")
    )
    return (
        digests.join(prepare_lookup(groups.filter(F.col("files") > 1)), content_keys)
        .filter(F.col("file_path") != F.col("original_path"))
        .select(
            "file_path", "original_path", F.col("n_records").alias("repeated_records")
        )
    )


def file_lineage(files: LandedFiles) -> DataFrame:
    """Summarize silver rows, quality issues and completed revenue per source file, including files with no records."""
    bronze = map_fields_to_columns(files.records(RAW_COLUMNS), RAW_COLUMNS)
    silver = to_silver(bronze.withColumn("rescued", F.col(RESCUED).isNotNull()))
    file_stats = silver.groupBy(F.col(SOURCE_FILE).alias("file_path")).agg(
        F.count("*").alias("row_count"),
        F.count_if("rescued").alias("rescued_rows"),
        F.count_if(violates_any_rule(key_rules())).alias("null_key_rows"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum(F.when(has_status(COMPLETED), F.col("net_amount"))).alias(
            "completed_net"
        ),
    )
    all_files = (
        files.summaries()
        .select("file_path")
        .join(file_stats.hint("merge"), "file_path", "left")
    )
    count_columns = ["row_count", "rescued_rows", "null_key_rows"]
    return all_files.fillna(0, count_columns).withColumn(
        "completed_net", amount_or_zero("completed_net")
    )
