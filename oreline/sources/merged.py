"""A large keyed table that merges versioned rows, keeping the latest version regardless of arrival order.

The base and revisions share the same bucketing, so neither a merge nor a read shuffles or sorts the whole table. A
merge looks up the rows it replaces once and stores them in its revision as pre-images for derived tables to consume.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oreline.sources.buckets import SALT, KeyBuckets, with_bucketing
from oreline.sources.keyed import CHANGE_TYPE, DELETE, INSERT, UPSERT, KeyedTable
from oreline.sources.layout import TableSpec
from oreline.sources.warehouse import Schema

RETIRED = "retired"
SIGN = "_sign"

NOT_SUPERSEDED_SQL = """
SELECT /*+ SHUFFLE_HASH(later) */ kept.* FROM {revisions} AS kept
LEFT ANTI JOIN {revisions} AS later
    ON later.{key} = kept.{key} AND later.salt = kept.salt AND later.revision > kept.revision
    AND later.revision > 0 AND later.change_type IN ('delete', 'upsert')
"""


@dataclass(frozen=True)
class Changes:
    """A table's change feed, where ``SIGN`` is -1 for removed rows and 1 for added rows."""

    signed: DataFrame

    def __iter__(self) -> Iterator[DataFrame]:
        """Yield the removed rows, then the added rows. Each DataFrame requires its own scan."""
        return (self.signed.filter(F.col(SIGN) == sign).drop(SIGN) for sign in (-1, 1))


class MergedTable(KeyedTable):
    """A keyed table with a single key column, updated through ``merge``. Rows with a null key never change."""

    def __init__(self, schema: Schema, spec: TableSpec) -> None:
        (self.key,) = spec.keys
        super().__init__(schema, spec)
        self.buckets = KeyBuckets(schema, self.stored.spec)

    @staticmethod
    def stored_spec(spec: TableSpec) -> TableSpec:
        return with_bucketing(KeyedTable.stored_spec(spec), *spec.keys)

    def replace(self, rows: DataFrame, revision: int = 0) -> None:
        super().replace(self.buckets.salted(rows), revision)

    def merge(
        self,
        updates_df: DataFrame,
        version_columns: Sequence[str],
        delete_if: Column,
        preimage_columns: Collection[str],
    ) -> None:
        """Apply ``updates_df`` (one row per key) as upserts or deletes, unless an equal or later version is stored.

        Deletes are stored as versioned tombstones, so older rows cannot undo them. The ``preimage_columns`` of replaced
        rows are retained for ``changes_after``. ``updates_df`` is read twice, so pass stored or materialized rows.
        """
        change_type = F.col(CHANGE_TYPE.name)
        salt = F.col(SALT.name)
        is_incoming = F.isnull("revision")
        is_stored_version = ~is_incoming & F.col(version_columns[-1]).isNotNull()
        last_salt = self.buckets.last_salt()
        history_df = self.history_of(
            updates_df, {*version_columns, *preimage_columns}, last_salt
        )
        # Filter out the superseded rows of hot keys so that later batches do not shuffle and sort them again.
        history_df = self._without_replaced(
            history_df, among=last_salt > 0, unless=is_stored_version
        )
        incoming_df = updates_df.withColumns(
            {
                SALT.name: F.lit(0),
                CHANGE_TYPE.name: F.when(delete_if, DELETE).otherwise(UPSERT),
            }
        )
        combined_df = incoming_df.unionByName(history_df, allowMissingColumns=True)

        # Each salt of a hot key is resolved independently, so replicate the versions it lacks to it as tombstones.
        needs_replication = is_incoming | (is_stored_version & (change_type == INSERT))
        combined_df = self.buckets.under_every_salt(
            combined_df.withColumn("_own_salt", salt), last_salt, only=needs_replication
        )
        combined_df = combined_df.withColumn(
            CHANGE_TYPE.name,
            F.when(salt == F.col("_own_salt"), change_type).otherwise(DELETE),
        )

        incoming_version, stored_version = (
            self._greatest(F.when(condition, F.struct(*version_columns)))
            for condition in (is_incoming, is_stored_version)
        )
        is_newer = stored_version.isNull() | (incoming_version > stored_version)
        is_current = self._not_superseded() & (change_type != DELETE)
        changes_df = (
            self.stored.in_buckets(combined_df)
            .withColumn("_moves", is_newer & (is_incoming | is_current))
            .filter("_moves")
        )
        self._add_revision(
            changes_df.withColumn(
                CHANGE_TYPE.name, F.when(is_incoming, change_type).otherwise(RETIRED)
            )
        )

    def history_of(
        self,
        keys_df: DataFrame,
        columns: Collection[str],
        last_salt: Column | None = None,
    ) -> DataFrame:
        """Read ``columns`` of all stored rows and tombstones for the distinct keys in ``keys_df``, in one table scan."""
        required_columns = {self.key, SALT.name, CHANGE_TYPE.name, "revision", *columns}
        scan_df = (
            self.stored.scan()
            .filter(F.col(CHANGE_TYPE.name) != RETIRED)
            .select(sorted(required_columns))
        )
        return self.buckets.rows_of(scan_df, keys_df, last_salt)

    def remembers(self, revision: int) -> bool:
        """Return whether all changes after ``revision`` are still stored separately from the base."""
        existing_revisions = self.revisions()
        return (
            revision in existing_revisions[-1:]
            or revision + 1 in existing_revisions[1:]
        )

    def changes_after(self, revision: int) -> Changes:
        """Return the rows removed and added after ``revision``. A row may appear as both."""
        later_df = self.stored.scan().filter(F.col("revision") > revision)
        change_type = F.col(CHANGE_TYPE.name)
        sign = F.when(change_type == RETIRED, -1).otherwise(1).alias(SIGN)
        return Changes(
            later_df.filter(change_type.isin(RETIRED, UPSERT)).select(
                *self.spec.columns, sign
            )
        )

    def _current_rows(self, revisions_table: str) -> str:
        subquery = NOT_SUPERSEDED_SQL.format(revisions=revisions_table, key=self.key)
        return f"SELECT {', '.join(self.spec.columns)} FROM ({subquery}) WHERE change_type IN ('insert', 'upsert')"

    def _new_base(self, revisions_df: DataFrame) -> DataFrame:
        latest_df = self.spark.sql(
            NOT_SUPERSEDED_SQL.format(revisions="{rows}", key=self.key),
            rows=revisions_df,
        )
        base_df = latest_df.filter(F.col(CHANGE_TYPE.name) != RETIRED)
        return base_df.withColumn(
            CHANGE_TYPE.name, F.expr("if(change_type = 'delete', 'delete', 'insert')")
        )

    def _without_replaced(
        self, rows: DataFrame, among: Column, unless: Column
    ) -> DataFrame:
        """Drop superseded ``rows`` for the few keys matching ``among``, except where ``unless`` is true. No shuffle."""
        superseding_df = (
            self.stored.scan()
            .filter(among & _supersedes_earlier_rows())
            .select(self.key, SALT.name, "revision")
        )
        key_condition = (F.col(self.key) == F.col("_key")) & (
            F.col(SALT.name) == F.col("_salt")
        )
        should_drop = key_condition & (F.col("revision") < F.col("_revision")) & ~unless
        return rows.join(
            superseding_df.toDF("_key", "_salt", "_revision").hint("shuffle_hash"),
            should_drop,
            "left_anti",
        )

    def _not_superseded(self) -> Column:
        """Express ``NOT_SUPERSEDED_SQL`` with a window. It sorts, so use it on a batch's keys, not the whole table."""
        latest_revision = self._greatest(
            F.when(_supersedes_earlier_rows(), F.col("revision"))
        )
        return latest_revision.isNull() | (latest_revision <= F.col("revision"))

    def _greatest(self, value: Column) -> Column:
        return F.max(value).over(Window.partitionBy(self.key, SALT.name))


def _supersedes_earlier_rows() -> Column:
    """Return whether a stored row supersedes rows with the same key in earlier revisions."""
    return (F.col("revision") > 0) & F.col(CHANGE_TYPE.name).isin(DELETE, UPSERT)
