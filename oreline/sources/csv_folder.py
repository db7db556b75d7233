"""Read a landing folder of CSV files, parsing each file with its own header.

Spark's CSV reader applies one column order to all files. Here files are read as text and their fields are
matched by name with built-in functions, so producers may reorder, add or omit columns.

A record is a row of ``file_path``, ``line`` and ``header``, a struct that is computed once per file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oreline.errors import JobError
from oreline.functions.csv_text import (
    first_line,
    has_content,
    split_fields,
    split_lines,
)
from oreline.operators.joins import join_null_safe, prepare_lookup
from oreline.operators.repeat import repeat_rows
from oreline.scratch import materialize
from oreline.sources import files
from oreline.sources.file_digests import COMPRESSED_FILE_PATTERN, file_digests
from oreline.sources.lineage import INGESTED_AT, RESCUED, SOURCE_FILE, UNKNOWN_FIELDS

WHOLE_FILE_BYTES = 16 << 20
TARGET_TASK_BYTES = 128 << 20
SIZE_CLASS_BOUNDS = (0, 4 << 10, 16 << 10, 64 << 10, 256 << 10)


@dataclass(frozen=True)
class ArchivedFiles:
    """CSV files stored as rows of ``file_path``, ``landed_at`` and ``csv_text``."""

    texts: DataFrame
    whole_file_bytes: int = WHOLE_FILE_BYTES

    def records(self, columns: Sequence[str]) -> DataFrame:
        """Return all records, rebalancing those from files larger than ``whole_file_bytes`` across tasks."""
        return parse_file_texts_distributed(self.texts, columns, self.whole_file_bytes)

    def summaries(self) -> DataFrame:
        """Return each file's ``file_path``, ``landed_at``, ``first_line``, ``n_records`` and content ``digest``."""
        return self.texts.select(
            "file_path",
            "landed_at",
            first_line("csv_text").alias("first_line"),
            F.greatest(F.size(split_lines("csv_text")) - 1, F.lit(0))
            .cast("bigint")
            .alias("n_records"),
            F.unhex(F.sha2("csv_text", 256)).alias("digest"),
        )

    def exact_summaries(self) -> DataFrame:
        """Return ``summaries``, whose digests already cover the full file content."""
        return self.summaries()


@dataclass(frozen=True)
class FolderFiles:
    """The CSV files in a folder, with small files read as whole ``texts`` and ``large_files`` read as ``lines``."""

    texts: DataFrame
    lines: DataFrame | None
    large_files: DataFrame

    @classmethod
    def under(
        cls, spark: SparkSession, folder: str, whole_file_bytes: int = WHOLE_FILE_BYTES
    ) -> FolderFiles:
        """Load all files under ``folder``, which must exist so that a mistyped path is not treated as an empty load.

        Files up to ``whole_file_bytes`` are read whole, many per task, in a single pass with no shuffle.
        Larger and compressed files are read line by line, across multiple tasks if their format is splittable.
        """
        if not files.exists(spark, folder):
            raise JobError(f"There is no landing folder at {folder}")
        num_tasks = max(
            files.total_bytes(spark, folder) // TARGET_TASK_BYTES,
            spark.sparkContext.defaultParallelism,
        )
        is_small = (F.col("_metadata.file_size") <= whole_file_bytes) & ~F.col(
            "_metadata.file_name"
        ).rlike(COMPRESSED_FILE_PATTERN)
        files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
        small_df = files_df.filter(is_small)
        large_df = files_df.filter(~is_small).select(
            "_metadata.file_path", _landed_at()
        )
        lines_df = select_lines_with_metadata(
            spark.read.text(folder, recursiveFileLookup=True).filter(~is_small)
        )
        return cls(
            _read_whole_files(small_df, num_tasks),
            None if lines_df.isEmpty() else lines_df,
            large_df,
        )

    def records(self, columns: Sequence[str]) -> DataFrame:
        """Return the records from all files."""
        records_df = parse_file_texts(self.texts, columns)
        return (
            records_df
            if self.lines is None
            else records_df.unionByName(parse_lines(self.lines, columns))
        )

    def summaries(self) -> DataFrame:
        """Summarize files like ``ArchivedFiles``, using summed line hashes as the digest of files read line by line."""
        small_df = ArchivedFiles(self.texts).summaries()
        return (
            small_df
            if self.lines is None
            else small_df.unionByName(_summarize_lines_by_file(self.lines))
        )

    def exact_summaries(self) -> DataFrame:
        """Return summaries whose digests match if and only if the contents do, regardless of size or compression.

        Summed line hashes only identify candidate duplicates. Large candidates are reread to compute their SHA-256.
        """
        small_df = ArchivedFiles(self.texts).summaries()
        if self.large_files.isEmpty():
            return small_df
        empty_summary = {
            "first_line": F.lit(None).cast("string"),
            "n_records": F.lit(0),
            "digest": F.lit(b""),
        }
        large_df = self.large_files.withColumns(empty_summary)
        if self.lines is not None:
            line_summaries_df = materialize(_summarize_lines_by_file(self.lines))
            large_df = line_summaries_df.unionByName(
                large_df.join(line_summaries_df, "file_path", "anti")
            )
        small_df = materialize(small_df)
        large_df = materialize(large_df)
        join_keys = ["first_line", "n_records"]
        matches_large_df = large_df.join(
            large_df.groupBy("digest").count().filter(F.col("count") > 1),
            "digest",
            "semi",
        )
        matches_small_df = join_null_safe(
            large_df, small_df.select(join_keys).distinct(), join_keys, "semi"
        )
        candidates_df = materialize(
            matches_large_df.unionByName(matches_small_df)
            .select("file_path")
            .distinct()
        )
        hashed_df = large_df.join(file_digests(candidates_df), "file_path", "left")
        return small_df.unionByName(
            hashed_df.withColumn("digest", F.coalesce("sha256", "digest")).drop(
                "sha256"
            )
        )


LandedFiles = ArchivedFiles | FolderFiles


def read_folder(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read all files under ``folder`` into ``columns``, as described in ``map_fields_to_columns``."""
    return map_fields_to_columns(
        FolderFiles.under(spark, folder, whole_file_bytes).records(columns), columns
    )


def _read_whole_files(files_df: DataFrame, num_tasks: int) -> DataFrame:
    """Read whole files as text, coalescing the small files of each size class into at most ``num_tasks`` partitions.

    Spark orders files by size and ``coalesce`` merges adjacent partitions, so coalescing all sizes at once would give
    one task all the largest files. Files above the last size class are left to Spark, which bin-packs them by size.
    """
    file_size = F.col("_metadata.file_size")
    text = F.col("content").cast("string").alias("csv_text")

    def select_texts(size_filter: Column) -> DataFrame:
        return files_df.filter(size_filter).select(
            "_metadata.file_path", _landed_at(), text
        )

    coalesced_dfs = [
        select_texts((file_size >= low) & (file_size < high)).coalesce(num_tasks)
        for low, high in pairwise(SIZE_CLASS_BOUNDS)
    ]
    return reduce(
        DataFrame.unionByName,
        reversed(coalesced_dfs),
        select_texts(file_size >= SIZE_CLASS_BOUNDS[-1]),
    )


def parse_file_texts(texts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse whole files, given as ``file_path`` and ``csv_text``, into records."""
    lines_df = texts_df.select("file_path", split_lines("csv_text").alias("lines"))
    with_header_df = _with_header(lines_df, F.get("lines", 0), columns)
    return with_header_df.select(
        "file_path",
        "header",
        F.explode(F.slice("lines", 2, F.size("lines"))).alias("line"),
    )


def parse_file_texts_distributed(
    texts_df: DataFrame,
    columns: Sequence[str],
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Apply ``parse_file_texts``, rebalancing records from files larger than ``whole_file_bytes`` across tasks."""
    is_small = F.octet_length("csv_text") <= whole_file_bytes
    rebalanced_df = parse_file_texts(texts_df.filter(~is_small), columns).hint(
        "rebalance"
    )
    return parse_file_texts(texts_df.filter(is_small), columns).unionByName(
        rebalanced_df
    )


def select_lines_with_metadata(scan_df: DataFrame) -> DataFrame:
    """Select the non-blank lines of a batch or streaming text scan, with their file metadata and split offset."""
    lines_df = scan_df.select(
        "_metadata.file_path",
        _landed_at(),
        "_metadata.file_block_start",
        F.col("value").alias("line"),
    )
    return lines_df.filter(has_content(F.col("line")))


def _landed_at() -> Column:
    return F.col("_metadata.file_modification_time").alias("landed_at")


def _with_line_position(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn(
        "place", F.struct("file_block_start", F.monotonically_increasing_id())
    )


def _summarize_lines_by_file(lines_df: DataFrame) -> DataFrame:
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), "line").cast("decimal(19,0)")) for seed in (1, 2)
    )
    grouped_by_file = _with_line_position(lines_df).groupBy("file_path", "landed_at")
    return grouped_by_file.agg(
        F.min_by("line", "place").alias("first_line"),
        (F.count("*") - 1).alias("n_records"),
        F.concat_ws(" ", *hash_sums).cast("binary").alias("digest"),
    )


def parse_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the output of ``select_lines_with_metadata`` into records, for files of any size.

    A later line that equals the header is a record. Such lines are distinguished from the header by count, not
    by position, because two scans may split a file differently.
    """
    first_lines_df = (
        _with_line_position(lines_df)
        .groupBy("file_path")
        .agg(F.min_by("line", "place").alias("first_line"))
    )
    with_header_df = lines_df.join(
        prepare_lookup(_with_header(first_lines_df, F.col("first_line"), columns)),
        "file_path",
    )
    matches_header = F.col("line") == F.col("first_line")
    record_columns = ["file_path", "header", "line"]
    repeated_headers_df = repeat_rows(
        with_header_df.filter(matches_header).groupBy(record_columns).count(),
        F.col("count") - 1,
    )
    return (
        with_header_df.filter(~matches_header)
        .select(record_columns)
        .unionByName(repeated_headers_df.select(record_columns))
    )


def parse_header(line: Column) -> Column:
    """Parse a header line into column names, unquoted and lowercased but not trimmed."""
    return F.transform(split_fields(line), lambda name: F.lower(name))


def _with_header(
    df: DataFrame, header_line: Column, columns: Sequence[str]
) -> DataFrame:
    """Add a ``header`` struct of ``names``, ``places`` (indices of ``columns``, -1 if missing) and ``other_places``."""
    names = F.col("_names")
    indices = F.transform(
        F.lit(list(columns)), lambda name: F.array_position(names, name).cast("int") - 1
    )
    unknown_indices = F.array_except(
        F.transform(names, lambda _, index: index), indices
    )
    header = F.struct(
        names.alias("names"),
        indices.alias("places"),
        unknown_indices.alias("other_places"),
    )
    return (
        df.withColumn("_names", parse_header(header_line))
        .withColumn("header", header)
        .drop("_names")
    )


def map_fields_to_columns(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build one raw row per record, filling each of ``columns`` from the first field with a matching header name.

    Empty and missing fields are null. No data is lost: a record with more or fewer fields than its header keeps
    its line in ``_rescued_data``, and unmapped fields are kept in ``_unknown_fields``.
    """
    names, indices, unknown_indices = (
        F.col("header")[part] for part in ("names", "places", "other_places")
    )
    fields, empty_string = F.col("fields"), F.lit("")

    def get_named_field(index: Column) -> Column:
        return F.struct(
            F.get(names, index).alias("name"), F.get(fields, index).alias("value")
        )

    return records_df.withColumn("fields", split_fields(F.col("line"))).select(
        *(
            F.nullif(F.get(fields, indices[index]), empty_string).alias(name)
            for index, name in enumerate(columns)
        ),
        F.when(F.size(fields) != F.size(names), F.col("line")).alias(RESCUED),
        F.col("file_path").alias(SOURCE_FILE),
        F.current_timestamp().alias(INGESTED_AT),
        F.when(
            F.size(unknown_indices) > 0, F.transform(unknown_indices, get_named_field)
        ).alias(UNKNOWN_FIELDS),
    )
