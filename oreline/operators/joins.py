"""Join helpers: size-based broadcast hints and null-safe joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from oreline.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.oreline.broadcastBytes"
BROADCAST_BYTES = 64 << 20
BYTES_PER_FIELD = 24


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and add a join hint based on its size (see ``with_join_hint``)."""
    return with_join_hint(materialize(df))


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or materialized ``df`` if its size is at most ``spark.oreline.broadcastBytes``.

    Larger DataFrames get a sort-merge hint. As they need no further computation, they feed the join directly from a
    shuffle, which is the plan shape adaptive query execution (AQE) requires to split skewed keys on the other side.
    """
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(BROADCAST_BYTES))
    )
    (size_bytes,) = df.agg(F.sum(_estimate_row_bytes(df))).collect()[0]
    return df.hint("broadcast" if (size_bytes or 0) <= threshold else "merge")


def _estimate_row_bytes(df: DataFrame) -> Column:
    size_bytes = F.lit(BYTES_PER_FIELD * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType) or not isinstance(
            field.dataType, AtomicType
        ):
            size_bytes += F.coalesce(
                F.octet_length(df[field.name].cast("string")), F.lit(0)
            )
    return size_bytes


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping one copy of each join key."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), condition, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` with a null-safe semi join on all columns of ``keys_df``, which comes from ``with_join_hint``.

    Spark cannot reuse the partitioning of a null-safe join for a later aggregation on the same key. This is
    intentional: AQE splits a skewed key only if no downstream operator requires its rows to be in one partition.
    """
    return join_null_safe(df, keys_df, keys_df.columns, "left_semi")
