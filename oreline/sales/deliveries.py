"""Helpers for delivered records. Each is a full snapshot of one order and may be delivered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreline.operators.sequences import KeyedSequences
from oreline.sources.lineage import INGESTED_AT

# An order's records are sorted by ingestion time, with the record id as the tiebreaker.
RECORD_ORDER = [INGESTED_AT, "record_id"]


def record_sort_key() -> Column:
    """Return a key that sorts an order's records from oldest to newest."""
    return F.struct(*RECORD_ORDER)


def filter_with_order_id(df: DataFrame) -> DataFrame:
    """Return the records with a non-null order id."""
    return df.filter(F.col("order_id").isNotNull())


def once_each(df: DataFrame, *columns: str) -> DataFrame:
    """Select ingestion time, record id and ``columns``, dropping redeliveries, which are exact duplicates."""
    return df.select(*RECORD_ORDER, *columns).distinct()


def order_sequences(df: DataFrame, *columns: str) -> KeyedSequences:
    """Return each order's deduplicated records with ``columns``, oldest first."""
    return KeyedSequences.of(
        once_each(df, "order_id", *columns), ["order_id"], RECORD_ORDER
    )


def with_previous_record(df: DataFrame, *columns: str) -> KeyedSequences:
    """Return ``order_sequences`` with the preceding record's ingestion time and ``columns`` as struct ``previous``."""
    return order_sequences(filter_with_order_id(df), *columns).with_previous(
        "previous", F.struct(INGESTED_AT, *columns)
    )
