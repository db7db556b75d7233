"""Table specifications: columns, comments and partitioning."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from oreline.functions.calendar import period_number, week_number


@dataclass(frozen=True)
class Field:
    """A column definition: name, DDL type and optional comment."""

    name: str
    type: str
    comment: str | None = None


@dataclass(frozen=True)
class Partitioning:
    """An additional, non-null column that the table is partitioned by.

    ``value`` derives it from the other columns. If omitted, each write must specify a single target partition.
    """

    field: Field
    value: Callable[[], Column] | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's name, comment, columns and physical layout, plus the ``keys`` used to update a keyed table."""

    name: str
    comment: str
    fields: tuple[Field, ...]
    partitioning: Partitioning | None = None
    keys: tuple[str, ...] = ()
    bucket_columns: tuple[str, ...] = ()
    max_file_rows: int | None = None

    @property
    def columns(self) -> list[str]:
        """The column names in order, without the partition column."""
        return [field.name for field in self.fields]

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields, for reuse in downstream tables."""
        return tuple(self.fields[self.columns.index(name)] for name in names)

    def with_fields(self, *fields: Field) -> TableSpec:
        """Return a copy of this spec with ``fields`` appended."""
        return dataclasses.replace(self, fields=self.fields + fields)

    def partitioned(self, partitioning: Partitioning) -> TableSpec:
        """Return a copy of this spec with the given partitioning."""
        return dataclasses.replace(self, partitioning=partitioning)


def by_month(date_column: str, partition_column: str) -> Partitioning:
    """Partition by the calendar month of a date column, with a separate partition for null dates."""
    return Partitioning(
        Field(
            partition_column,
            "string",
            f"Partition: year and month of {date_column}, or 'undated'",
        ),
        lambda: F.coalesce(F.date_format(date_column, "yyyy-MM"), F.lit("undated")),
    )


def months_between(start_date: date, end_date: date) -> list[str]:
    """Return the ``by_month`` partitions that overlap an inclusive date range."""
    month_indices = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    return [f"{index // 12:04d}-{index % 12 + 1:02d}" for index in month_indices]


def by_week(timestamp_column: str, partition_column: str) -> Partitioning:
    """Partition by the week of a non-null timestamp column."""
    return Partitioning(
        Field(
            partition_column,
            "int",
            f"Partition: whole weeks from 1970-01-01 UTC to {timestamp_column}",
        ),
        lambda: week_number(timestamp_column),
    )


def by_day(timestamp_column: str, partition_column: str) -> Partitioning:
    """Partition by the UTC day of a non-null timestamp column."""
    return Partitioning(
        Field(
            partition_column,
            "int",
            f"Partition: whole days from 1970-01-01 UTC to {timestamp_column}",
        ),
        lambda: period_number(timestamp_column, 24),
    )


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
