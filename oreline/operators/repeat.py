"""Row replication that scales to very large repeat counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreline.session import get_shuffle_partitions

REPEAT_CHUNK_SIZE = 10_000


def repeat_rows(
    df: DataFrame,
    times: Column,
    output_col: str = "copy_no",
    run_length: int = REPEAT_CHUNK_SIZE,
) -> DataFrame:
    """Repeat each row ``times`` times, numbered from 1 in ``output_col``. Large counts are chunked across tasks."""
    counts_df = df.withColumn("_times", times.cast("long")).filter(F.col("_times") > 0)
    chunks_df = counts_df.withColumn(
        "_start", F.explode(F.sequence(F.lit(1), "_times", F.lit(run_length)))
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks_df.columns
    )
    chunk_end = F.least(F.col("_start") + run_length - 1, F.col("_times"))
    return repartitioned_df.withColumn(
        output_col, F.explode(F.sequence("_start", chunk_end))
    ).drop("_times", "_start")
