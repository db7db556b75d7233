"""Parquet tables that are replaced atomically through a view swap in the catalog.

Each table is a view over one of two external tables, called slots. New data is written to a new folder and registered
in the inactive slot before the view is switched, so rows, partitions, columns and comments change together. A failed
job leaves the old data readable, active readers keep their files, and a table can be rebuilt from its own data.
Files are never deleted here; ``superseded_folders`` lists the folders that are eligible for cleanup.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import astuple
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oreline.errors import JobError
from oreline.session import temporary_conf, get_shuffle_partitions
from oreline.sources import files
from oreline.sources.layout import (
    Field,
    Partitioning,
    TableSpec,
    quote_identifier,
    quote_literal,
)

PartitionValue = int | str

SLOTS = ("__a", "__b")

# Written to a folder after it goes live. Records the schema, the run ID and the replaced partitions (null for a full
# replacement). Sessions without a persistent catalog use it to re-register their tables.
PUBLISH_MARKER_FILE = "_published.json"


class TableNotPublishedError(JobError):
    """Raised when a job requires a table that has not been published yet."""


class Table:
    """A table defined by ``spec``, registered in ``namespace`` (or the current schema) and stored under ``folder``.

    Only one writer at a time is supported. If the partition value is not derived from the data, each write must pass
    it as ``into``. A bucketed table's bucket count is the number of shuffle partitions at its last full replacement.
    """

    def __init__(
        self, spark: SparkSession, namespace: str | None, folder: str, spec: TableSpec
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.namespace = namespace
        self.name = self._named("")
        self.folder = folder
        self._partition = spec.partitioning.field.name if spec.partitioning else None

    def declared_as(self, **changes: object) -> Table:
        """Return this table with an updated spec, which takes effect on the next full replacement."""
        return Table(
            self.spark,
            self.namespace,
            self.folder,
            dataclasses.replace(self.spec, **changes),
        )

    def exists(self) -> bool:
        """Return whether the table has been published, re-registering it if it is missing from the catalog."""
        if self.spark.catalog.tableExists(self.name):
            return True
        markers = self._live_receipts()
        # Check again, since a concurrent writer may have been replacing the view.
        if markers and not self.spark.catalog.tableExists(self.name):
            for folder, marker in markers:
                self._as_published(marker)._switch_to(
                    folder, marker["partitions"], marker.get("n_buckets")
                )
        return bool(markers)

    def create_if_missing(self) -> Table:
        """Publish an empty table if it does not exist yet."""
        if not self.exists():
            folder = self._next_folder()
            files.make_folder(self.spark, folder)
            self._publish(folder, n_buckets=get_shuffle_partitions(self.spark))
        return self

    def scan(self) -> DataFrame:
        """Read the full table, including the partition column."""
        self._require_published()
        return self.spark.table(self.name)

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the table without its partition column, optionally filtered to ``partitions``."""
        df = self.scan()
        if partitions is not None:
            df = df.filter(F.col(self._partition).isin(list(partitions)))
        return df.drop(self._partition) if self._partition else df

    def replace(
        self,
        rows: DataFrame,
        run_id: str | None = None,
        into: PartitionValue | None = None,
        audit: Callable[[DataFrame], object] | None = None,
    ) -> None:
        """Overwrite the table with ``rows`` and record the run ID.

        ``audit`` is called on the written data before it is published. If it raises, nothing is published.
        """
        n_buckets = get_shuffle_partitions(self.spark)
        self._publish(
            self._write(rows, into, n_buckets),
            n_buckets=n_buckets,
            run_id=run_id,
            audit=audit,
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[PartitionValue],
        into: PartitionValue | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``. Partitions left empty are dropped in the given order.

        The overwrite is atomic per partition: after a failure, each holds either its old or its new rows.
        """
        if partitions:
            self._publish(
                self._write(rows, into, self._live_buckets()),
                [str(value) for value in partitions],
            )

    def put_partition(self, rows: DataFrame, partition: PartitionValue) -> None:
        """Atomically add or overwrite a single partition."""
        self.replace_partitions(rows, [partition], into=partition)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        slot = self._live_slot()
        self._arranged(rows, None, self._live_buckets()).write.insertInto(slot)
        self.spark.catalog.refreshTable(slot)

    def in_buckets(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` to one task per bucket, so per-key operations and the write share one shuffle."""
        return rows.repartition(self._live_buckets(), *self.spec.bucket_columns)

    def partitions(self) -> list[str]:
        """Return the partition values registered in the catalog."""
        return self._partitions_in(self._live_slot())

    def partitions_of(self, rows: DataFrame) -> list[PartitionValue]:
        """Collect the distinct partition values of ``rows``. These are months, weeks or days, so the list is small."""
        return [
            value
            for (value,) in rows.select(self.spec.partitioning.value())
            .distinct()
            .collect()
        ]

    def built_by(self) -> str | None:
        """Return the ID of the run that last published the table, if one was recorded."""
        markers = self._live_receipts()
        return markers[-1][1]["run_id"] if markers else None

    def superseded_folders(self) -> list[str]:
        """Return the folders that the table no longer references because all their data has been replaced.

        A folder without a publish marker may have gone live just before a failure, so it is only included after a
        later full replacement.
        """
        markers = self._live_receipts()
        if not markers:
            return []
        (base_folder, _), *updates = markers
        folder_by_partition = {
            value: folder
            for folder, marker in updates
            for value in marker["partitions"]
        }
        overwritten = {folder for folder, _ in updates} - set(
            folder_by_partition.values()
        )
        return [
            folder
            for folder in self._folders()
            if folder < base_folder or folder in overwritten
        ]

    def _named(self, suffix: str) -> str:
        return ".".join(
            filter(None, (self.namespace, quote_identifier(self.spec.name + suffix)))
        )

    def _require_published(self) -> None:
        if not self.exists():
            raise TableNotPublishedError(
                f"Table {self.name} has not been published yet"
            )

    def _details(self, name: str) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0]
        )

    def _live_slot(self) -> str:
        self._require_published()
        view_text = self._details(self.name).get("view_text", "")
        for slot in SLOTS:
            if view_text.endswith(quote_identifier(self.spec.name + slot)):
                return self._named(slot)
        raise JobError(f"{self.name} belongs to someone else and is left alone")

    def _live_buckets(self) -> int | None:
        return (
            self._details(self._live_slot())["num_buckets"]
            if self.spec.bucket_columns
            else None
        )

    def _partitions_in(self, slot: str) -> list[str]:
        return [
            name.partition("=")[2]
            for (name,) in self.spark.sql(f"SHOW PARTITIONS {slot}").collect()
        ]

    def _folders(self) -> list[str]:
        return [
            f"{self.folder}/{name}"
            for name in files.list_names(self.spark, self.folder)
        ]

    def _next_folder(self) -> str:
        return (
            f"{self.folder}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )

    def _live_receipts(self) -> list[tuple[str, dict]]:
        """Return (folder, publish marker) pairs from the last full replacement onward, oldest first.

        Empty markers come from incomplete writes and are skipped.
        """
        markers = []
        for folder in reversed(self._folders()):
            path = f"{folder}/{PUBLISH_MARKER_FILE}"
            if files.exists(self.spark, path) and (
                text := files.read_text(self.spark, path)
            ):
                markers.insert(0, (folder, json.loads(text)))
                if markers[0][1]["partitions"] is None:
                    break
        return markers

    def _arranged(
        self, rows: DataFrame, into: PartitionValue | None, n_buckets: int | None
    ) -> DataFrame:
        """Cast ``rows`` to the table schema and repartition them to produce fewer, evenly sized files.

        The rebalance hint splits large partitions across tasks.
        """
        columns = [
            (quote_identifier(field.name), field.type) for field in self.spec.fields
        ]
        rows = rows.selectExpr(
            *(f"CAST({name} AS {data_type}) AS {name}" for name, data_type in columns)
        )
        if self._partition and into is None:
            rows = rows.withColumn(
                self._partition, self.spec.partitioning.value()
            ).hint("rebalance", self._partition)
        return (
            rows.repartition(n_buckets, *self.spec.bucket_columns)
            if self.spec.bucket_columns
            else rows
        )

    def _write(
        self, rows: DataFrame, into: PartitionValue | None, n_buckets: int | None
    ) -> str:
        folder = self._next_folder()
        path, partition_by = (
            (folder, self._partition)
            if into is None
            else (f"{folder}/{self._partition}={into}", None)
        )
        writer = self._arranged(rows, into, n_buckets).write.format("parquet")
        if self.spec.max_file_rows:
            writer = writer.option("maxRecordsPerFile", self.spec.max_file_rows)
        if self.spec.bucket_columns:
            # Spark only supports bucketed writes to catalog tables.
            temp_table = self._named(f"__{uuid.uuid4().hex[:8]}")
            writer = writer.bucketBy(n_buckets, *self.spec.bucket_columns)
            # Each task holds one bucket, but Spark still sorts by bucket unless concurrent file writers are enabled.
            with temporary_conf(
                rows.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "2"}
            ):
                writer.saveAsTable(temp_table, partitionBy=partition_by, path=path)
            self._forget(temp_table)
        else:
            writer.save(path, partitionBy=partition_by)
        return folder

    def _publish(
        self,
        folder: str,
        partitions: list[str] | None = None,
        n_buckets: int | None = None,
        run_id: str | None = None,
        audit: Callable[[DataFrame], object] | None = None,
    ) -> None:
        self._switch_to(folder, partitions, n_buckets, audit)
        marker = {
            "comment": self.spec.comment,
            "fields": [astuple(field) for field in self.spec.fields],
            "partition_field": (
                astuple(self.spec.partitioning.field) if self._partition else None
            ),
            "bucket_columns": self.spec.bucket_columns,
            "n_buckets": n_buckets if self.spec.bucket_columns else None,
            "run_id": run_id,
            "partitions": partitions,
        }
        files.write_text(
            self.spark, f"{folder}/{PUBLISH_MARKER_FILE}", json.dumps(marker)
        )

    def _as_published(self, marker: dict) -> Table:
        return self.declared_as(
            comment=marker["comment"],
            fields=tuple(Field(*field) for field in marker["fields"]),
            partitioning=(
                Partitioning(Field(*marker["partition_field"]))
                if marker["partition_field"]
                else None
            ),
            bucket_columns=tuple(marker.get("bucket_columns", ())),
        )

    def _switch_to(
        self,
        folder: str,
        partitions: list[str] | None,
        n_buckets: int | None,
        audit: Callable[[DataFrame], object] | None = None,
    ) -> None:
        active_slot = (
            self._live_slot()
            if partitions is not None or self.spark.catalog.tableExists(self.name)
            else None
        )
        if partitions is not None:
            self._switch_partitions(active_slot, folder, partitions)
            return
        inactive_slot = next(
            slot for slot in map(self._named, SLOTS) if slot != active_slot
        )
        self._declare(inactive_slot, folder, n_buckets)
        if audit:
            audit(self.spark.table(inactive_slot))
        if (
            active_slot
            and self.spark.catalog.getTable(self.name).description == self.spec.comment
        ):
            self.spark.sql(f"ALTER VIEW {self.name} AS SELECT * FROM {inactive_slot}")
        else:
            comment = quote_literal(self.spec.comment)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.name} COMMENT {comment} AS SELECT * FROM {inactive_slot}"
            )

    def _declare(self, slot: str, folder: str, n_buckets: int | None) -> None:
        fields, layout = self.spec.fields, ""
        if self._partition:
            fields = (*fields, self.spec.partitioning.field)
            layout = f"PARTITIONED BY ({self._partition})"
        if self.spec.bucket_columns:
            layout += f" CLUSTERED BY ({', '.join(self.spec.bucket_columns)}) INTO {n_buckets} BUCKETS"
        self._forget(slot)
        self.spark.sql(
            f"CREATE TABLE {slot} ({', '.join(map(_column_ddl, fields))}) USING parquet {layout} "
            f"COMMENT {quote_literal(f'Storage of {self.spec.name}; read that instead.')} LOCATION {quote_literal(folder)}"
        )
        if self._partition:
            self._switch_partitions(slot, folder, None)

    def _switch_partitions(
        self, slot: str, folder: str, partitions: list[str] | None
    ) -> None:
        prefix = f"{self._partition}="
        names = files.list_names(self.spark, folder)
        written = {
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        }
        existing, replaced = (
            (set(), written)
            if partitions is None
            else (set(self._partitions_in(slot)), partitions)
        )
        if unexpected := written.difference(replaced):
            raise ValueError(
                f"Rows for {self.name} lie outside the replaced partitions: {sorted(unexpected)}"
            )

        def partition_ddl(value: str) -> str:
            return f"PARTITION ({self._partition} = {quote_literal(value)})"

        def location_ddl(value: str) -> str:
            return "LOCATION " + quote_literal(f"{folder}/{prefix}{value}")

        for value in sorted(written & existing):
            self.spark.sql(
                f"ALTER TABLE {slot} {partition_ddl(value)} SET {location_ddl(value)}"
            )
        if new := written - existing:
            self.spark.sql(
                f"ALTER TABLE {slot} ADD "
                + " ".join(f"{partition_ddl(v)} {location_ddl(v)}" for v in new)
            )
        if to_drop := [
            value for value in replaced if value in existing and value not in written
        ]:
            self._require_external(slot)
            self.spark.sql(
                f"ALTER TABLE {slot} DROP " + ", ".join(map(partition_ddl, to_drop))
            )

    def _forget(self, name: str) -> None:
        """Drop an external table from the catalog without deleting its files."""
        if self.spark.catalog.tableExists(name):
            self._require_external(name)
            self.spark.sql(f"DROP TABLE {name}")

    def _require_external(self, name: str) -> None:
        if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise JobError(
                f"{name} is not an external table; replacing its contents would delete files"
            )


def describe_table(
    spark: SparkSession, name: str
) -> tuple[str | None, tuple[Field, ...]]:
    """Return a table's comment and columns from the catalog."""
    fields = tuple(
        Field(field.name, field.dataType.simpleString(), field.metadata.get("comment"))
        for field in spark.table(name).schema
    )
    return spark.catalog.getTable(name).description, fields


def _column_ddl(field: Field) -> str:
    comment = f" COMMENT {quote_literal(field.comment)}" if field.comment else ""
    return f"{quote_identifier(field.name)} {field.type}{comment}"
