"""Helpers for building small test inputs. All orders, customers and files are synthetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oreline.operators.joins import BROADCAST_LIMIT_SETTING
from oreline.operators.sequences import HOT_KEY_SETTING
from oreline.sales.layers import to_silver
from oreline.sales.tables import DELIVERY_SCHEMA, EXTRACT_SCHEMA, RAW_COLUMNS
from oreline.sources.keyed import MAX_REVISIONS_SETTING

# Disable broadcasts, treat any key with a few rows as a hot key, and compact keyed tables as often as possible.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "-1",
    HOT_KEY_SETTING: "5",
    MAX_REVISIONS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

HEADER = ",".join(RAW_COLUMNS)
START = datetime(2025, 1, 1, tzinfo=UTC)


def make_sale(**overrides: str | None) -> dict[str, str | None]:
    """Build a valid raw sales row (20.00 gross, 18.00 net) with optional field overrides."""
    defaults = [
        "ORD-1",
        "2024-03-05",
        "CUST-1",
        "Lamp",
        "Books",
        "2",
        "10.00",
        "10",
        "Cash",
        "North",
        "Completed",
    ]
    return dict(zip(RAW_COLUMNS, defaults, strict=True)) | overrides


def make_csv_line(**overrides: str) -> str:
    """Format a ``make_sale`` row as a CSV line."""
    return ",".join(make_sale(**overrides).values())


def timestamp_at(hours: float, microseconds: int = 0) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(hours=hours, microseconds=microseconds)


def make_delivery(
    record_id: int, ingested_at: datetime, **overrides: str | None
) -> dict[str, object]:
    """Build a delivery record: a ``make_sale`` row with a record ID and lineage columns."""
    return {
        "record_id": record_id,
        **make_sale(**overrides),
        "_source_file_path": "/in/load.csv",
        "_ingested_at": ingested_at,
    }


def make_deletion(
    deletion_id: int, ingested_at: datetime, order_id: str | None = "ORD-1"
) -> dict[str, object]:
    """Build a delete event for an order removed from the source system."""
    lineage = {"_source_file_path": "/in/gone.csv", "_ingested_at": ingested_at}
    return {"deletion_id": deletion_id, "order_id": order_id, **lineage}


def make_arrow_table(rows: Sequence[Mapping], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, rows: Sequence[Mapping], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_raw_df(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    return make_df(spark, rows, EXTRACT_SCHEMA)


def make_silver_df(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    """Build a cleaned silver DataFrame with lineage columns from raw rows."""
    return to_silver(
        make_delivery_df(spark, [make_delivery(0, START, **row) for row in rows]).drop(
            "record_id"
        )
    )


def make_delivery_df(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    return make_df(spark, rows, DELIVERY_SCHEMA)


def write_parquet(path: Path, rows: Sequence[Mapping], schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_file(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)
