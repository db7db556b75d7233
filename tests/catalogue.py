"""Registry of all library queries, with a helper for running them concurrently."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from oreline.queries import (
    changes,
    insights,
    landing,
    layers,
    quality,
    revenue,
    runs,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (runs, layers, landing, quality, revenue, changes, streams, insights)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    and function.__annotations__["return"] == "DataFrame"
    and not name.startswith("_")
}


def get_reference_sql(query_name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has no exact SQL equivalent."""
    return getattr(
        inspect.getmodule(QUERIES[query_name]), f"{query_name.upper()}_SQL", None
    )


def run_in_isolated_session(
    spark: SparkSession, query: Query, data_dir: str, settings: Mapping[str, str]
) -> pa.Table:
    """Run a query in an isolated session so that other threads can run queries concurrently."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return query(session, data_dir).toArrow()
