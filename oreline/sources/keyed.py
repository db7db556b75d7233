"""Merge-on-read tables that are updated by key, so write cost scales with batch size rather than table size.

Corrections can affect orders of any age, so a merge would rewrite nearly every file under any partitioning.
Instead, each batch of changes is stored in its own partition, called a revision, and a view filters out rows
superseded by later revisions. The lowest revision is the base; the others are periodically compacted into it.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oreline.sources.layout import Field, Partitioning, TableSpec, quote_literal
from oreline.sources.warehouse import Schema

MAX_REVISIONS_SETTING = "spark.oreline.maxRevisions"
MAX_REVISIONS = 32

INSERT = "insert"
DELETE = "delete"
UPSERT = "upsert"
CHANGE_TYPE = Field(
    "change_type",
    "string",
    "insert adds the row, delete removes its key's older rows, upsert: both",
)
BY_REVISION = Partitioning(
    Field("revision", "bigint", "Partition: the batch of changes that brought the row")
)

# A revision has at most one delete or upsert per key, so even the rows of a hot key have few join matches.
CURRENT_ROWS_SQL = """
SELECT {columns} FROM {revisions} AS kept
LEFT ANTI JOIN {revisions} AS later
    ON {same_key} AND later.revision > kept.revision AND later.revision > 0 AND later.change_type <> 'insert'
WHERE kept.change_type <> 'delete'
"""


class KeyedTable:
    """The view declared by ``spec``, backed by the table ``<name>_revisions``. Key comparison is null-safe.

    Each change is atomic and idempotent.
    """

    def __init__(self, schema: Schema, spec: TableSpec) -> None:
        self.spark = schema.spark
        self.spec = spec
        self.keys = list(spec.keys)
        self.stored = schema.table(self.stored_spec(spec)).create_if_missing()
        self.name, self.folder = schema.table(spec).name, self.stored.folder
        view_sql = self._current_rows(self.stored.name)
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.name} COMMENT {quote_literal(spec.comment)} AS {view_sql}"
        )

    @staticmethod
    def stored_spec(spec: TableSpec) -> TableSpec:
        """Return the spec of the view's backing table."""
        revisions_spec = dataclasses.replace(
            spec, name=f"{spec.name}_revisions", partitioning=BY_REVISION
        )
        return revisions_spec.with_fields(CHANGE_TYPE)

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self.spark.table(self.name)

    def revisions(self) -> list[int]:
        """Return the stored revision numbers, from the base to the latest."""
        return sorted(map(int, self.stored.partitions()))

    def newest(self) -> int:
        """Return the latest revision number."""
        return max(self.revisions(), default=0)

    def replace(self, rows: DataFrame, revision: int = 0) -> None:
        """Overwrite the table with ``rows`` as the new base."""
        self.stored.replace(_with_change_type(rows, F.lit(INSERT)), into=revision)

    def upsert(
        self,
        rows: DataFrame,
        delete_if: Column | None = None,
        revision: int | None = None,
    ) -> None:
        """Upsert ``rows`` (one per key), replacing all rows of each key, or deleting them where ``delete_if`` is true."""
        change_type = (
            F.lit(UPSERT)
            if delete_if is None
            else F.when(delete_if, DELETE).otherwise(UPSERT)
        )
        self._add_revision(_with_change_type(rows, change_type), revision)

    def replace_keys(
        self, keys_df: DataFrame, rows: DataFrame, revision: int | None = None
    ) -> None:
        """Delete all rows matching the distinct keys in ``keys_df``, and insert ``rows`` (any number per key)."""
        deletes_df = _with_change_type(keys_df, F.lit(DELETE))
        self._add_revision(
            _with_change_type(rows, F.lit(INSERT)).unionByName(
                deletes_df, allowMissingColumns=True
            ),
            revision,
        )

    def compact(self) -> None:
        """Compact all revisions into the base except the latest, which is retained to preserve the numbering.

        The base is swapped first and the revisions are then dropped oldest first, so the current rows stay the
        same throughout.
        """
        revisions_to_compact = self.revisions()[:-1]
        if len(revisions_to_compact) > 1:
            revisions_df = self.stored.scan().filter(
                F.col("revision") <= revisions_to_compact[-1]
            )
            self.stored.replace_partitions(
                self._new_base(revisions_df),
                revisions_to_compact,
                into=revisions_to_compact[0],
            )

    def _new_base(self, revisions_df: DataFrame) -> DataFrame:
        return _with_change_type(
            self.spark.sql(self._current_rows("{rows}"), rows=revisions_df),
            F.lit(INSERT),
        )

    def _add_revision(self, changes_df: DataFrame, revision: int | None = None) -> None:
        existing_revisions = self.revisions()
        self.stored.put_partition(
            changes_df,
            max(existing_revisions, default=0) + 1 if revision is None else revision,
        )
        if len(existing_revisions) >= get_max_revisions(self.spark):
            self.compact()

    def _current_rows(self, revisions_table: str) -> str:
        key_condition = " AND ".join(f"later.{key} <=> kept.{key}" for key in self.keys)
        columns = ", ".join(self.spec.columns)
        return CURRENT_ROWS_SQL.format(
            columns=columns, revisions=revisions_table, same_key=key_condition
        )


def get_max_revisions(spark: SparkSession) -> int:
    """Return the number of revisions that may accumulate before compaction."""
    return int(spark.conf.get(MAX_REVISIONS_SETTING, str(MAX_REVISIONS)))


def restore_views(
    schema: Schema, specs: Iterable[TableSpec], table_cls: type = KeyedTable
) -> None:
    """Recreate the views of published ``table_cls`` tables if they are missing from the catalog."""
    for spec in specs:
        if schema.table(table_cls.stored_spec(spec)).exists():
            table_cls(schema, spec)


def _with_change_type(rows: DataFrame, change_type: Column) -> DataFrame:
    return rows.withColumn(CHANGE_TYPE.name, change_type)
