"""Deduplicate redelivered records, however late they arrive, at a cost that does not grow with the stream's history.

Duplicates share the same ingestion time, so previously seen record IDs are partitioned by ingestion date and each
micro-batch is checked only against the dates it contains.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oreline.sales.tables import RECORD_ID, SILVER
from oreline.scratch import materialize
from oreline.sources.layout import Field, TableSpec, by_day
from oreline.sources.lineage import INGESTED_AT
from oreline.sources.warehouse import Schema

SEEN_FIELDS = (
    RECORD_ID,
    *SILVER.pick(INGESTED_AT),
    Field("batch_no", "bigint", "The first micro-batch that had it"),
)


class SeenRecords:
    """Track the record IDs already seen for a target table."""

    def __init__(self, schema: Schema, target_spec: TableSpec) -> None:
        comment = f"The records that {target_spec.name} has taken in. A replayed micro-batch lists its own twice."
        spec = TableSpec(
            f"{target_spec.name}_seen",
            comment,
            SEEN_FIELDS,
            by_day(INGESTED_AT, "load_day"),
        )
        self.log = schema.table(spec).create_if_missing()

    def unseen(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        """Deduplicate a micro-batch and drop records seen in earlier ones. A replay returns the same records."""
        seen_df = self.log.read(self.log.partitions_of(batch_df)).filter(
            F.col("batch_no") < batch_no
        )
        return batch_df.dropDuplicates(["record_id"]).join(
            seen_df, "record_id", "left_anti"
        )

    def once_each(
        self, handler: Callable[[DataFrame, int], None]
    ) -> Callable[[DataFrame, int], None]:
        """Wrap a micro-batch ``handler`` so that it receives only new, deduplicated records."""

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            deduplicated_df = materialize(self.unseen(batch_df, batch_no))
            self.log.append(deduplicated_df.withColumn("batch_no", F.lit(batch_no)))
            handler(deduplicated_df, batch_no)

        return process_batch
