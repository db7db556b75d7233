"""Iterative proportional fitting over the full grid of several dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched, pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oreline.scratch import materialize

STEPS_PER_CHECKPOINT = 10


def build_full_grid(cells: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return the Cartesian product of the non-null dimension values in ``cells``, with null measures in added rows.

    Dimensions are assumed to have low cardinality, like months and regions, so each one's values fit in a single row.
    """
    cells = materialize(cells)
    grid = cells.agg(*(F.collect_set(name).alias(name) for name in dimensions))
    for name in dimensions:
        grid = grid.withColumn(name, F.explode(name))
        if name == dimensions[0]:
            grid = grid.repartition(name)
    return grid.join(cells, list(dimensions), "left")


def proportional_fit(
    grid: DataFrame,
    observed_col: str,
    margins: Sequence[Sequence[str]],
    iterations: int,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, starting at 1 and rescaling to each margin's ``observed_col`` totals ``iterations`` times.

    The first iteration zeroes every cell in an empty margin, usually most of the grid. These cells stay zero, so
    later iterations skip them.
    """
    first_pass = materialize(
        _rescale_to_margins(
            grid.withColumn(output_col, F.lit(1.0)), observed_col, margins, output_col
        )
    )
    fitted = first_pass.filter(F.col(output_col) > 0)
    for batch_index, batch in enumerate(
        batched(list(margins) * (iterations - 1), STEPS_PER_CHECKPOINT)
    ):
        fitted = _rescale_to_margins(
            materialize(fitted) if batch_index else fitted,
            observed_col,
            batch,
            output_col,
        )
    return fitted.unionByName(first_pass.filter(F.col(output_col) == 0))


def _rescale_to_margins(
    cells: DataFrame,
    observed_col: str,
    margins: Sequence[Sequence[str]],
    output_col: str,
) -> DataFrame:
    """Rescale to each margin in turn. Consecutive margins with a common dimension share one shuffle on it."""
    partition_keys: list[str] = []
    for margin, next_margin in pairwise([*margins, ()]):
        if not partition_keys or not set(partition_keys) <= set(margin):
            partition_keys = [key for key in margin if key in next_margin] or list(
                margin
            )
            cells = cells.repartition(*partition_keys)
        window = Window.partitionBy(*margin)
        factor = F.try_divide(
            F.sum(observed_col).over(window), F.sum(output_col).over(window)
        )
        cells = cells.withColumn(
            output_col, F.col(output_col) * F.coalesce(factor, F.lit(0.0))
        )
    return cells
