"""Comparing results as multisets of rows, with each other and with what DuckDB makes of the same data."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """The rows of a result, in its order. Instants come with a time zone."""
    return list(
        zip(*(column.to_pylist() for column in _to_arrow(result).columns), strict=True)
    )


def records(result: DataFrame | pa.Table) -> list[dict]:
    """The rows of a result, by column name."""
    return _to_arrow(result).to_pylist()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB, with each data set of the folder as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Both hold the same rows equally often. Only floating-point values may differ, by rounding."""
    found, wanted = (
        _sort_rows(tuples(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for left, right in zip(found, wanted, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(found) == len(wanted), f"found {len(found)} rows, expected {len(wanted)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, data_dir: str
) -> None:
    """A result has the columns, kinds of values and rows that DuckDB gives for the statement."""
    actual = _to_arrow(result)
    expected = run_sql(statement, data_dir)
    assert actual.column_names == expected.column_names
    assert list(map(_get_type_category, actual.schema.types)) == list(
        map(_get_type_category, expected.schema.types)
    )
    assert_same_rows(tuples(actual), tuples(expected))


def _get_type_category(data_type: pa.DataType) -> str:
    """The engines give sums different widths, but must agree on what is exact."""
    if pa.types.is_integer(data_type) or pa.types.is_decimal(data_type):
        return "exact number"
    return str(data_type).partition("[")[0]


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sort_rows(rows: Iterable[Sequence]) -> list[Sequence]:
    rows = list(rows)
    inexact = {
        place
        for row in rows
        for place, value in enumerate(row)
        if isinstance(value, float)
    }
    places = sorted(range(len(rows[0])), key=inexact.__contains__) if rows else []
    return sorted(
        rows, key=lambda row: [(row[place] is None, row[place]) for place in places]
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
