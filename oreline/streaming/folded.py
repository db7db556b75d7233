"""Stateless streaming aggregation: each micro-batch writes partial aggregates, and a view merges them on read."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oreline.sources.keyed import get_max_revisions
from oreline.sources.layout import Field, Partitioning, TableSpec, quote_literal
from oreline.sources.warehouse import Schema

# Gives appends exactly-once semantics: a replayed micro-batch overwrites its own partition.
BY_BATCH = Partitioning(
    Field("batch_no", "bigint", "Partition: the micro-batch that appended the row")
)


@dataclass(frozen=True)
class AggregateTableSpec(TableSpec):
    """A table spec with the key columns first. ``folds`` holds a SQL aggregate for each remaining column.

    Re-aggregating partial results must give the same result as aggregating the original rows.
    """

    folds: tuple[str, ...] = ()


class AggregateTable:
    """A view defined by ``spec`` that merges the partial aggregates in ``<name>_shares`` into one row per key."""

    def __init__(self, schema: Schema, spec: AggregateTableSpec) -> None:
        self.spark, self.spec = schema.spark, spec
        self.stored = schema.table(self.stored_spec(spec)).create_if_missing()
        self.name, self.folder = schema.table(spec).name, self.stored.folder
        columns = ", ".join(
            f"{field.name} COMMENT {quote_literal(field.comment)}"
            for field in spec.fields
        )
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.name} ({columns}) COMMENT {quote_literal(spec.comment)} AS "
            f"SELECT {', '.join([*spec.keys, *self._folds()])} FROM {self.stored.name} GROUP BY ALL"
        )

    @staticmethod
    def stored_spec(spec: AggregateTableSpec) -> TableSpec:
        """Return the spec of the view's backing table."""
        return TableSpec(
            f"{spec.name}_shares",
            f"Each micro-batch's share of {spec.name}.",
            spec.fields,
            BY_BATCH,
        )

    def read(self) -> DataFrame:
        """Read the merged aggregates."""
        return self.spark.table(self.name)

    def add(self, df: DataFrame, batch_no: int) -> None:
        """Write a micro-batch's partial aggregates.

        Earlier batches can no longer be replayed, so they are periodically compacted into one partition.
        """
        previous_batches = [
            number for number in map(int, self.stored.partitions()) if number < batch_no
        ]
        if len(previous_batches) >= get_max_revisions(self.spark):
            self.stored.replace(
                self._folded(self.stored.read(previous_batches)),
                into=max(previous_batches),
            )
        self.stored.put_partition(self._folded(df), batch_no)

    def _folds(self) -> list[str]:
        agg_columns = self.spec.columns[len(self.spec.keys) :]
        return [
            f"{agg_expr} AS {name}"
            for agg_expr, name in zip(self.spec.folds, agg_columns, strict=True)
        ]

    def _folded(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.spec.keys).agg(*map(F.expr, self._folds()))
