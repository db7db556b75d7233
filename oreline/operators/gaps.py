"""Gap detection in integer sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreline.operators.sequences import KeyedSequences


def find_missing_ranges(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the gaps between observed values for each key, as ``first_missing`` to ``last_missing`` ranges.

    Values are packed into 64-bit bitmaps before the shuffle, so only the bitmaps need sorting.
    """
    base = F.col("base")
    bits = F.col("bits")
    bit = F.col("bit")
    offset = F.pmod(sequence_col, F.lit(64)).cast("int")
    bitmaps = df.groupBy(*keys, (F.col(sequence_col) - offset).alias("base")).agg(
        F.bit_or(_shift_left(1, offset)).alias("bits"),
        F.max(sequence_col).alias("highest"),
    )
    lagged = (
        KeyedSequences.of(bitmaps, keys, ["base"])
        .with_previous("before_word", F.col("highest"))
        .rows
    )

    is_run_start = (
        F.getbit(bits.bitwiseAND(F.bitwise_not(F.shiftleft(bits, 1))), bit) == 1
    )
    lower_bits = bits.bitwiseAND(F.bitwise_not(_shift_left(-1, bit)))
    gap_start = F.when(lower_bits == 0, F.col("before_word") + 1).otherwise(
        base + F.length(F.bin(lower_bits))
    )
    return (
        lagged.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter(is_run_start & (gap_start < base + bit))
        .select(
            *keys,
            gap_start.alias("first_missing"),
            (base + bit - 1).alias("last_missing"),
        )
    )


def _shift_left(value: int, num_bits: Column) -> Column:
    return F.call_function("shiftleft", F.lit(value).cast("bigint"), num_bits)
