"""Tests for publishing tables and applying key-based updates."""

from __future__ import annotations

import dataclasses
from collections import Counter
from datetime import date
from random import Random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from oreline.errors import JobError
from oreline.session import temporary_conf, create_local_df
from oreline.sources import files
from oreline.sources.keyed import MAX_REVISIONS_SETTING, KeyedTable, restore_views
from oreline.sources.layout import Field, TableSpec, by_month
from oreline.sources.merged import MergedTable
from oreline.sources.tables import TableNotPublishedError, describe_table
from tests.compare import assert_same_rows, tuples

NOTES = TableSpec(
    "notes",
    "It's a \\ test",
    (Field("day", "date", "When `it's` due"), Field("text", "string")),
)
MONTHLY_NOTES = NOTES.partitioned(by_month("day", "month"))
JANUARY, FEBRUARY, MARCH = (date(2024, month, 9) for month in (1, 2, 3))

SCORES = TableSpec(
    "scores",
    "Scores by name",
    (Field("name", "string", "Who"), Field("score", "int")),
    keys=("name",),
)


def make_notes_df(spark, *rows):
    return create_local_df(spark, rows, "day date, text string")


def make_scores_df(spark, *rows):
    return create_local_df(spark, rows, "name string, score int").coalesce(1)


def test_replace_overwrites_rows_and_preserves_comments(spark, schema):
    table = schema.table(NOTES)
    table.replace(make_notes_df(spark, (JANUARY, "old")), run_id="first")
    table.replace(
        make_notes_df(spark, (MARCH, "new")).select("text", "day"), run_id="second"
    )
    assert tuples(spark.sql(f"SELECT * FROM {table.name}")) == [(MARCH, "new")]
    assert describe_table(spark, table.name) == (NOTES.comment, NOTES.fields)
    assert table.built_by() == "second"


def test_reading_unpublished_table_raises(schema):
    with pytest.raises(TableNotPublishedError):
        schema.table(NOTES).read()


def test_failed_write_leaves_table_unchanged(spark, schema):
    table = schema.table(NOTES)
    table.replace(make_notes_df(spark, (JANUARY, "old")), run_id="first")
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().withColumn("text", F.raise_error("disk full")), run_id="second"
        )
    assert tuples(table.read()) == [(JANUARY, "old")]
    assert table.built_by() == "first"


def test_rebuilding_table_from_itself_preserves_reader_snapshot(spark, schema):
    table = schema.table(NOTES)
    table.replace(make_notes_df(spark, (JANUARY, "old")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("text", F.upper("text")))
    assert (tuples(snapshot_df), tuples(table.read())) == (
        [(JANUARY, "old")],
        [(JANUARY, "OLD")],
    )


def test_schema_change_updates_catalog(spark, schema):
    schema.table(NOTES).replace(make_notes_df(spark))
    evolved_table = schema.table(NOTES.with_fields(Field("seen by", "int", "Readers")))
    evolved_table.replace(
        make_notes_df(spark, (JANUARY, "x")).withColumn("seen by", F.lit(3))
    )
    assert describe_table(spark, evolved_table.name) == (
        NOTES.comment,
        evolved_table.spec.fields,
    )
    assert tuples(evolved_table.read()) == [(JANUARY, "x", 3)]


def test_managed_table_with_same_name_is_not_overwritten(spark, schema):
    table = schema.table(MONTHLY_NOTES)
    make_notes_df(spark, (JANUARY, "theirs")).withColumn(
        "month", F.lit("2024-01")
    ).write.saveAsTable(table.name, partitionBy="month")
    with pytest.raises(JobError, match="left alone"):
        table.replace(make_notes_df(spark))
    with pytest.raises(JobError, match="left alone"):
        table.replace_partitions(make_notes_df(spark), ["2024-01"])
    assert tuples(table.read()) == [(JANUARY, "theirs")]


def test_replace_publishes_data_and_metadata_atomically(spark, schema, monkeypatch):
    def get_table_state():
        comment, fields = describe_table(spark, table.name)
        return comment, len(fields), sorted(tuples(table.read().select("day", "text")))

    def spy_sql(statement, **kwargs):
        if not statement.startswith(("DESCRIBE", "SHOW")):
            observed_states.append(get_table_state())
        return original_sql(statement, **kwargs)

    old_rows = [(JANUARY, "old"), (FEBRUARY, "old")]
    new_rows = [(FEBRUARY, "new"), (MARCH, "new")]
    table = schema.table(MONTHLY_NOTES)
    observed_states = []
    original_sql = spark.sql
    table.replace(make_notes_df(spark, *old_rows))
    monkeypatch.setattr(spark, "sql", spy_sql)
    evolved_table = table.declared_as(
        comment="Wider", fields=(*NOTES.fields, Field("extra", "int"))
    )
    evolved_table.replace(make_notes_df(spark, *new_rows).withColumn("extra", F.lit(1)))
    assert observed_states == [(NOTES.comment, 3, old_rows)] * 3
    assert get_table_state() == ("Wider", 4, new_rows)


def test_failed_audit_prevents_publishing(spark, schema):
    def fail_audit(staged_df):
        raise JobError(f"Only {staged_df.count()} rows")

    table = schema.table(MONTHLY_NOTES)
    table.replace(make_notes_df(spark, (JANUARY, "old")))
    with pytest.raises(JobError, match="Only 2 rows"):
        table.replace(
            make_notes_df(spark, (JANUARY, "new"), (MARCH, "new")), audit=fail_audit
        )
    assert tuples(table.read()) == [(JANUARY, "old")]


def test_replaces_only_specified_partitions(spark, schema):
    table = schema.table(MONTHLY_NOTES)
    table.replace(
        make_notes_df(
            spark, (JANUARY, "kept"), (FEBRUARY, "emptied"), (None, "replaced")
        )
    )
    january_files = table.read(["2024-01"]).select(F.input_file_name()).collect()
    table.replace_partitions(
        make_notes_df(spark, (MARCH, "added"), (None, "new")),
        ["2024-02", "2024-03", "undated"],
    )
    assert_same_rows(table.read(), [(JANUARY, "kept"), (MARCH, "added"), (None, "new")])
    assert (
        table.read(["2024-01"]).select(F.input_file_name()).collect() == january_files
    )
    with pytest.raises(ValueError, match="outside the replaced partitions"):
        table.replace_partitions(make_notes_df(spark, (JANUARY, "stray")), ["2024-03"])


def test_table_is_recovered_after_catalog_entry_is_dropped(spark, schema):
    table = schema.table(MONTHLY_NOTES)
    table.replace(make_notes_df(spark, (JANUARY, "a"), (FEBRUARY, "b")))
    table.replace_partitions(make_notes_df(spark, (MARCH, "c")), ["2024-02", "2024-03"])
    table.append(make_notes_df(spark, (MARCH, "d"), (None, "e")))
    spark.sql(f"DROP VIEW {table.name}")
    assert_same_rows(
        schema.table(MONTHLY_NOTES).read(),
        [(JANUARY, "a"), (MARCH, "c"), (MARCH, "d"), (None, "e")],
    )


def test_superseded_folders_lists_only_unreferenced_folders(spark, schema):
    table = schema.table(MONTHLY_NOTES)
    table.replace(make_notes_df(spark, (JANUARY, "superseded")))
    table.replace(make_notes_df(spark, (JANUARY, "live")))
    for text in ("superseded", "live"):
        table.replace_partitions(make_notes_df(spark, (MARCH, text)), ["2024-03"])
    contents = [
        tuples(spark.read.parquet(folder).select("text"))
        for folder in table.superseded_folders()
    ]
    assert contents == [[("superseded",)]] * 2


def test_folder_published_just_before_crash_is_not_superseded(
    spark, schema, monkeypatch
):
    table = schema.table(MONTHLY_NOTES).create_if_missing()
    with monkeypatch.context() as patch:
        patch.setattr(files, "write_text", lambda *_: None)
        table.replace_partitions(
            make_notes_df(spark, (JANUARY, "without receipt")), ["2024-01"]
        )
    table.replace_partitions(make_notes_df(spark, (MARCH, "later")), ["2024-03"])
    assert table.read().count() == 2 and table.superseded_folders() == []


def test_keyed_table_preserves_changes_across_compactions(spark, schema):
    rng, names = Random(5), ["a", "b", "c", "", None]
    table, expected = KeyedTable(schema, SCORES), [(name, 0) for name in names * 2]
    table.replace(make_scores_df(spark, *expected))
    with temporary_conf(spark, {MAX_REVISIONS_SETTING: "3"}):
        for step in range(1, 9):
            changed_keys = rng.sample(names, 2)
            rows = [(name, rng.choice([step, step, -1])) for name in changed_keys]
            expected = [row for row in expected if row[0] not in changed_keys]
            if step % 3:
                table.upsert(make_scores_df(spark, *rows), delete_if=F.col("score") < 0)
                expected += [row for row in rows if row[1] > 0]
            else:
                table.replace_keys(
                    make_scores_df(spark, *rows).select("name"),
                    make_scores_df(spark, *rows[:1] * 3),
                )
                expected += rows[:1] * 3
            assert_same_rows(table.read(), expected)
            assert len(table.revisions()) <= 3 and table.newest() == step


def test_upsert_writes_only_changed_rows(spark, schema):
    table = KeyedTable(schema, SCORES)
    table.replace(make_scores_df(spark, *[(f"player {i}", 0) for i in range(100)]))
    files_before = set(table.stored.read().inputFiles())
    table.upsert(make_scores_df(spark, ("player 1", 5)))
    files_after = set(table.stored.read().inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*(files_after - files_before)).count() == 1
    )


def test_changes_after_returns_rows_removed_and_added_since_revision(
    spark, schema, any_size
):
    def merge_rows(*rows):
        table.merge(
            make_scores_df(spark, *rows), ["score"], F.col("score") == 9, ["score"]
        )

    table = MergedTable(schema, SCORES)
    with temporary_conf(spark, {MAX_REVISIONS_SETTING: "10"}):
        table.replace(
            make_scores_df(
                spark, *[("a", 0)] * 12, ("b", 0), ("c", 0), (None, 0)
            ).repartition(3)
        )
        merge_rows(("b", 1))
        merge_rows(("a", 2), ("b", 2))
        merge_rows(("a", 1), ("b", 9), ("d", 3))
    removed_df, added_df = table.changes_after(1)
    assert_same_rows(removed_df, [("a", 0)] * 12 + [("b", 1), ("b", 2)])
    assert_same_rows(added_df, [("a", 2), ("b", 2), ("d", 3)])
    assert [table.remembers(revision) for revision in range(5)] == [
        True,
        True,
        True,
        True,
        False,
    ]
    table.compact()
    assert [table.remembers(revision) for revision in range(5)] == [
        False,
        False,
        True,
        True,
        False,
    ]
    assert_same_rows(table.read(), [("a", 2), ("c", 0), ("d", 3), (None, 0)])


def test_merge_uses_max_version_per_key_across_partitions(spark, schema, any_size):
    def merge_and_get_changes(*rows):
        table.merge(make_scores_df(spark, *rows), ["score"], F.lit(False), ["score"])
        return table.changes_after(table.newest() - 1)

    duplicate_key_rows = [("a", score) for score in (None, *range(12))]
    other_rows = [("b", None), ("c", 0), (None, 0)]
    table = MergedTable(schema, SCORES)
    table.replace(
        make_scores_df(spark, *duplicate_key_rows, *other_rows).repartition(3)
    )
    for stale_rows in ([("a", 11), ("c", None)], []):
        assert [tuples(df) for df in merge_and_get_changes(*stale_rows)] == [[], []]
        assert_same_rows(table.read(), duplicate_key_rows + other_rows)
    removed_df, added_df = merge_and_get_changes(("a", 12), ("b", None), (None, -1))
    assert_same_rows(removed_df, [*duplicate_key_rows, ("b", None)])
    assert_same_rows(added_df, [("a", 12), ("b", None), (None, -1)])
    assert_same_rows(table.read(), [("a", 12), *other_rows, (None, -1)])


def test_writes_one_file_per_bucket_without_sorting(spark, schema, monkeypatch):
    probe_table = f"{schema.namespace}.twin"
    plans = []
    original_write = DataFrameWriter.saveAsTable
    spark.sql(
        f"CREATE TABLE {probe_table} (id bigint) USING parquet CLUSTERED BY (id) INTO 3 BUCKETS"
    )

    def explain_and_write(writer, *args, **kwargs):
        plans.append(
            spark.sql(f"EXPLAIN INSERT INTO {probe_table} SELECT id FROM range(9)")
            .first()
            .plan
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", explain_and_write)
    with temporary_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        table = MergedTable(schema, SCORES)
        table.replace(spark.range(99).selectExpr("string(id) AS name", "id AS score"))
    (plan,) = plans
    assert "WriteFiles" in plan and "Sort" not in plan
    assert len(table.stored.read().inputFiles()) == 3


def test_compaction_interrupted_before_dropping_revisions_preserves_rows(
    spark, schema, monkeypatch
):
    table = KeyedTable(schema, SCORES)
    table.replace(make_scores_df(spark, ("a", 0), ("b", 0), (None, 0)))
    table.replace_keys(
        make_scores_df(spark, ("a", 0), ("b", 0)).select("name"),
        make_scores_df(spark, ("a", 1), ("a", 1)),
    )
    table.upsert(make_scores_df(spark, ("c", 2)))
    expected = Counter(tuples(table.read()))
    original_sql = spark.sql

    def fail_on_drop(statement, **kwargs):
        if " DROP " in statement:
            raise InterruptedError
        return original_sql(statement, **kwargs)

    monkeypatch.setattr(spark, "sql", fail_on_drop)
    with pytest.raises(InterruptedError):
        table.compact()
    assert Counter(tuples(table.read())) == expected


def test_restores_keyed_table_view_with_comments(spark, schema):
    table = KeyedTable(schema, SCORES)
    table.upsert(make_scores_df(spark, ("a", 1)))
    spark.sql(f"DROP VIEW {table.name}")
    spark.sql(f"DROP VIEW {table.stored.name}")
    restore_views(schema, [SCORES, dataclasses.replace(SCORES, name="never_written")])
    assert tuples(spark.table(table.name)) == [("a", 1)]
    assert describe_table(spark, table.name) == (SCORES.comment, SCORES.fields)
    table_names = {entry.name for entry in spark.catalog.listTables(schema.name)}
    assert table_names == {"scores", "scores_revisions", "scores_revisions__a"}


def test_splits_into_batches_without_sorting_within_partitions(
    spark, sandbox, tmp_path, monkeypatch
):
    spark.range(9, numPartitions=1).write.parquet(str(tmp_path / "rows"))
    probe_table = f"{sandbox.schema.namespace}.dealt"
    plans = []
    original_write = DataFrameWriter.parquet
    spark.sql(
        f"CREATE TABLE {probe_table} (id bigint, batch bigint) USING parquet PARTITIONED BY (batch)"
    )

    def explain_and_write(writer, path):
        plans.append(
            spark.sql(
                f"EXPLAIN INSERT INTO {probe_table} SELECT id, id % 3 FROM range(9)"
            )
            .first()
            .plan
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    folders = sandbox.deal_batches(spark.read.parquet(str(tmp_path / "rows")), 3)
    (plan,) = plans
    assert "WriteFiles" in plan and "Sort" not in plan
    for batch_index, folder in zip(range(3), folders, strict=True):
        assert_same_rows(
            spark.read.parquet(folder),
            [(batch_index,), (batch_index + 3,), (batch_index + 6,)],
        )
