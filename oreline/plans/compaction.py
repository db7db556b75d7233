"""Compaction of the small files left by appends into fewer files, sorted for data skipping."""

from __future__ import annotations

import math
from collections.abc import Sequence

from oreline.sources.tables import Table

MAX_FILE_ROWS = 1_000_000


def compact_batches(
    table: Table, order_by: Sequence[str], max_file_rows: int = MAX_FILE_ROWS
) -> None:
    """Compact a batch-partitioned table into its latest partition, sorted across files by ``order_by``.

    ``order_by`` should end with a unique column so that a skewed value can span files. Rows are split into one range
    partition per required file, and oversized partitions roll over into extra files, so at most twice the required
    number is written. The replacement is atomic, so an interruption cannot lose or duplicate rows.
    """
    if batch_ids := [int(partition) for partition in table.partitions()]:
        df = table.read()
        num_partitions = max(math.ceil(df.count() / max_file_rows), 1)
        sorted_df = df.repartitionByRange(
            num_partitions, *order_by
        ).sortWithinPartitions(*order_by)
        table.declared_as(max_file_rows=max_file_rows).replace(
            sorted_df, into=max(batch_ids)
        )
