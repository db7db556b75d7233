"""Tests for reading CSV extracts, mixed-schema folders and restored files. The malformed files are synthetic."""

from __future__ import annotations

import csv
import gzip
import re
from pathlib import Path
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oreline.errors import JobError
from oreline.sales.tables import RAW_COLUMNS
from oreline.session import temporary_conf, create_local_df
from oreline.sources.archive import archived_path, restore_files
from oreline.sources.csv_extract import read_extract, write_extract
from oreline.sources.csv_folder import (
    FolderFiles,
    read_folder,
    parse_file_texts_distributed,
)
from oreline.sources.lineage import INGESTED_AT, RESCUED, SOURCE_FILE, UNKNOWN_FIELDS
from tests import awkward
from tests.compare import assert_same_rows, records, tuples
from tests.samples import LARGE_DATA_SETTINGS, write_file

EDGE_CASE_TEXT = st.none() | st.text(
    " \t\",\\#'\r\n\x00\ufeff\u2028aé\U0001f600", max_size=5
)


@given(
    rows=st.lists(
        st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT, EDGE_CASE_TEXT),
        min_size=60,
        max_size=60,
    )
)
def test_extract_round_trip(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("extract") / "sales.csv")
    write_extract(create_local_df(spark, rows, "a string, b string, c string"), path)
    expected = [
        (*(re.sub("[\r\n]", " ", value) if value else None for value in row), None)
        for row in rows
    ]
    assert_same_rows(
        read_extract(spark, path, ["a"]).select("a", "b", "c", RESCUED), expected
    )


def test_data_rows_are_not_skipped_as_headers_comments_or_blank_lines(spark, tmp_path):
    rows = [
        ("a", "b"),
        ("#", "x"),
        ("\x00", "x"),
        ("\ufeff", "\x00"),
        (" ", " "),
        (None, None),
        ("x" * 99_999, "\\"),
    ]
    write_extract(
        create_local_df(spark, rows, "a string, b string"), str(tmp_path / "sales.csv")
    )
    assert_same_rows(
        read_extract(spark, str(tmp_path / "sales.csv"), ["a"]).select("a", "b"), rows
    )


def test_malformed_extract_records_keep_raw_line_in_rescued_column(spark, tmp_path):
    path = write_file(tmp_path / "sales.csv", '\ufeffa,b\n1,"9,9"\n2,x,EXTRA\n3\n4,\n')
    assert_same_rows(
        read_extract(spark, path, ["a", "b"]).select("a", "b", RESCUED),
        [
            ("1", "9,9", None),
            ("2", "x", "2,x,EXTRA"),
            ("3", None, "3"),
            ("4", None, None),
        ],
    )


def test_extract_rows_record_source_file_and_share_ingestion_timestamp(spark, tmp_path):
    for name in ("one", "two"):
        write_file(tmp_path / f"{name}.csv", f"a,b\n{name},x\n")
    rows = records(read_extract(spark, str(tmp_path), ["a"]))
    assert sorted(
        row[SOURCE_FILE].rpartition("/")[2] == f"{row['a']}.csv" for row in rows
    ) == [True, True]
    assert len({row[INGESTED_AT] for row in rows}) == 1


def test_read_extract_fails_on_missing_file_or_required_column(spark, tmp_path):
    with pytest.raises(JobError, match="No extract"):
        read_extract(spark, str(tmp_path / "sales.csv"), ["a"])
    with pytest.raises(JobError, match="lacks c"):
        read_extract(
            spark, write_file(tmp_path / "sales.csv", "A,b\n1,2\n"), ["a", "c"]
        )


def test_read_extract_fails_on_mismatched_headers(spark, tmp_path):
    write_file(tmp_path / "one.csv", "a,b\n1,2\n")
    write_file(tmp_path / "two.csv", "b,a\n2,1\n")
    with pytest.raises(Exception, match="does not conform to the schema"):
        read_extract(spark, str(tmp_path), ["a", "b"]).collect()


def read_with_python(text):
    lines = [
        line
        for line in re.split("[\r\n]", text.removeprefix("\ufeff"))
        if line.strip(" \t")
    ]
    for line in lines[1:]:
        header, fields = csv.reader([lines[0].lower(), line])
        fields_by_name = dict(reversed(list(zip(header, fields, strict=False))))
        yield (
            *(fields_by_name.get(name) or None for name in RAW_COLUMNS),
            None if len(header) == len(fields) else line,
        )


@pytest.mark.parametrize(
    "whole_file_bytes", [1 << 20, 1000, 0], ids=["whole", "mixed", "split"]
)
def test_read_folder_parses_each_file_with_its_own_header(
    spark, tmp_path, whole_file_bytes
):
    texts = list(awkward.generate_landing_files(Random(3)).values())
    for i, text in enumerate(texts):
        write_file(tmp_path / f"sender-{i % 2}" / f"{i}.csv", text)
    with temporary_conf(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        result_df = read_folder(
            spark, str(tmp_path), RAW_COLUMNS, whole_file_bytes
        ).select(*RAW_COLUMNS, RESCUED)
        assert_same_rows(
            result_df, [row for text in texts for row in read_with_python(text)]
        )


def test_large_file_records_are_distributed_across_partitions(spark):
    texts_df = create_local_df(
        spark,
        [("small", "a\n1\n2"), ("large", "a" + "\n1" * 900)],
        "file_path string, csv_text string",
    )
    with temporary_conf(spark, LARGE_DATA_SETTINGS):
        parsed_df = parse_file_texts_distributed(texts_df, ["a"], 100).withColumn(
            "task", F.spark_partition_id()
        )
        row_counts = tuples(parsed_df.groupBy("file_path", "task").count().drop("task"))
    assert_same_rows(row_counts, [("small", 2)] + [("large", 300)] * 3)


def test_large_files_are_balanced_across_partitions(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    file_sizes = [100_000] * 4 * parallelism + [10] * 28 * parallelism
    for i, size in enumerate(file_sizes):
        write_file(tmp_path / f"{i}.csv", "a" * size)
    with temporary_conf(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        texts_df = FolderFiles.under(spark, str(tmp_path)).texts.withColumn(
            "task", F.spark_partition_id()
        )
        partition_sizes = dict(
            tuples(texts_df.groupBy("task").agg(F.sum(F.length("csv_text"))))
        ).values()
    assert sum(partition_sizes) == sum(file_sizes)
    assert max(partition_sizes) <= sum(file_sizes) / parallelism


def test_unknown_fields_are_preserved(spark, tmp_path):
    write_file(tmp_path / "wide.csv", "Note,a,A\nhello,1,2\n")
    write_file(tmp_path / "plain.csv", "a\n3\n")
    assert dict(
        tuples(read_folder(spark, str(tmp_path), ["a"]).select("a", UNKNOWN_FIELDS))
    ) == {
        "1": [{"name": "note", "value": "hello"}, {"name": "a", "value": "2"}],
        "3": None,
    }


def test_compressed_files_are_read(spark, tmp_path):
    (tmp_path / "sales.csv.gz").write_bytes(gzip.compress(b"b,a\n1,2\n"))
    assert tuples(read_folder(spark, str(tmp_path), ["a", "b"]).select("a", "b")) == [
        ("2", "1")
    ]


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    assert read_folder(spark, str(tmp_path), ["a"]).isEmpty()
    with pytest.raises(JobError, match="no landing folder"):
        read_folder(spark, str(tmp_path / "mistyped"), ["a"])


def test_restore_prevents_path_traversal_and_preserves_original_paths(spark, tmp_path):
    paths = [
        "/a",
        "/a/b",
        "../../up",
        "",
        "_x/.y",
        "a b+c%20~*?[{:=\\",
        "/piece0=x41",
        "é" * 300,
        "x.gz",
    ]
    archive = [(path, f"text of {path}") for path in paths]
    restore_files(
        create_local_df(spark, archive, "file_path string, csv_text string"),
        str(tmp_path / "a" / "b"),
    )
    written_files = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert len(written_files) == len(paths)
    assert all(path.is_relative_to(Path(tmp_path, "a", "b")) for path in written_files)
    restored_df = FolderFiles.under(spark, str(tmp_path)).texts
    assert_same_rows(
        restored_df.select(archived_path("file_path"), "csv_text"), archive
    )


def test_restore_fails_when_written_files_are_not_visible(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("oreline.sources.archive._write_to_mount", lambda *_: None)
    with pytest.raises(JobError, match="Only 0 of 1 restored files"):
        restore_files(
            create_local_df(spark, [("/a", "x")], "file_path string, csv_text string"),
            str(tmp_path / "unshared"),
        )
