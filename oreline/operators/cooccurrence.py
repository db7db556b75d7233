"""Exact co-occurrence counts of frequent item pairs, for market basket analysis."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreline.operators.joins import with_join_hint
from oreline.operators.ranking import add_global_rank
from oreline.scratch import materialize
from oreline.session import get_shuffle_partitions

MAX_SMALL_BASKET_SIZE = 64
BLOCK_ITEMS = 512
BLOCK_BASKETS = 4096


def find_frequent_pairs(
    df: DataFrame,
    basket_keys: Sequence[str],
    item: str,
    min_baskets: int,
    min_support: Fraction,
    max_small_basket_size: int = MAX_SMALL_BASKET_SIZE,
    block_size: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` that meet both ``min_baskets`` and ``min_support``, with their lift.

    Infrequent items are pruned first. This caps each basket at the mean basket size divided by ``min_support``,
    regardless of its original size. Pairs are then enumerated only for baskets of at most ``max_small_basket_size``
    items, which is linear in the input. Pairs in larger baskets are counted by matrix multiplication instead.
    """
    basket_items = materialize(df.select(*basket_keys, item).distinct())
    total_baskets = basket_items.select(*basket_keys).distinct().count()
    min_count = max(min_baskets, math.ceil(total_baskets * min_support))
    frequent = basket_items.groupBy(item).count().filter(F.col("count") >= min_count)
    codes = with_join_hint(
        add_global_rank(frequent, [F.col(item)]).select(
            item, "count", (F.col("rank_no") - 1).alias("code")
        )
    )
    encoded = (
        basket_items.join(codes, item)
        .groupBy(*basket_keys)
        .agg(F.sort_array(F.collect_list("code")).alias("codes"))
    )
    itemsets = materialize(
        encoded.filter(F.size("codes") > 1)
        .groupBy("codes")
        .agg(F.count("*").alias("baskets"))
    )

    counts = _count_pairs_by_explode(
        itemsets.filter(F.size("codes") <= max_small_basket_size)
    )
    large_baskets = itemsets.filter(F.size("codes") > max_small_basket_size)
    if num_large := large_baskets.count():
        counts = counts.unionByName(
            _count_pairs_by_matmul(
                large_baskets, math.ceil(num_large / BLOCK_BASKETS), block_size
            )
        )
    pairs = (
        counts.groupBy("a", "b")
        .agg(F.sum("baskets").alias("pair_baskets"))
        .filter(F.col("pair_baskets") >= min_count)
    )

    for side in ("a", "b"):
        pairs = pairs.join(codes.toDF(f"item_{side}", f"baskets_{side}", side), side)
    lift = (
        F.col("pair_baskets")
        * float(total_baskets)
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    return pairs.select(
        "item_a", "item_b", "pair_baskets", "baskets_a", "baskets_b", lift.alias("lift")
    )


def _count_pairs_by_explode(baskets: DataFrame) -> DataFrame:
    exploded = baskets.select("*", F.posexplode("codes").alias("place", "a"))
    return exploded.select(
        "a",
        F.explode(F.slice("codes", F.col("place") + 2, F.size("codes"))).alias("b"),
        "baskets",
    )


def _count_pairs_by_matmul(
    baskets: DataFrame, num_buckets: int, block_size: int
) -> DataFrame:
    """Count pairs as ``X.T @ X`` for the basket-item matrix ``X``, computing one fixed-size tile per group."""

    def get_block_start(code: Column) -> Column:
        return code - code % block_size

    def filter_codes(block: str) -> Column:
        return F.filter("codes", lambda code: get_block_start(code) == F.col(block))

    def multiply(tile: pa.Table) -> pa.Table:
        def build_matrix(side: str) -> np.ndarray:
            code_lists = tile[side].combine_chunks()
            matrix = np.zeros((len(code_lists), block_size))
            matrix[
                code_lists.value_parent_indices().to_numpy(),
                code_lists.flatten().to_numpy() % block_size,
            ] = 1
            return matrix

        counts = (build_matrix("left").T * tile["baskets"].to_numpy()) @ build_matrix(
            "right"
        )
        rows, columns = np.nonzero(counts)
        a = rows + tile["left_block"][0].as_py()
        b = columns + tile["right_block"][0].as_py()
        return pa.table(
            {"a": a, "b": b, "baskets": counts[rows, columns].astype(np.int64)}
        ).filter(pa.array(a < b))

    num_partitions = get_shuffle_partitions(baskets.sparkSession)
    blocks = F.array_distinct(F.transform("codes", get_block_start))
    tile_key = ["lane", "left_block", "right_block"]
    tiles = (
        baskets.select(
            "*",
            F.pmod(F.xxhash64("codes"), F.lit(num_buckets)).alias("lane"),
            blocks.alias("blocks"),
        )
        .withColumn("left_block", F.explode("blocks"))
        .repartition(num_partitions, "codes", "left_block")
        .withColumn(
            "right_block",
            F.explode(F.filter("blocks", lambda block: block >= F.col("left_block"))),
        )
        .select(
            *tile_key,
            filter_codes("left_block").alias("left"),
            filter_codes("right_block").alias("right"),
            "baskets",
        )
    )
    return (
        tiles.repartition(num_partitions, *tile_key)
        .groupBy(tile_key)
        .applyInArrow(multiply, "a long, b long, baskets long")
    )
