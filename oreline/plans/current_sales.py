"""Incremental maintenance of silver and gold from order inserts, updates and deletes between full extracts."""

from __future__ import annotations

import dataclasses
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oreline.functions.money import mean_amount
from oreline.operators.checks import CheckResults
from oreline.operators.duplicates import greatest_per_key
from oreline.plans.validation import revenue_check
from oreline.sales import tables
from oreline.sales.deliveries import RECORD_ORDER, filter_with_order_id
from oreline.sales.layers import filter_completed, to_gold, to_silver
from oreline.scratch import materialize
from oreline.sources.keyed import KeyedTable
from oreline.sources.layout import Field, TableSpec
from oreline.sources.merged import SIGN, MergedTable
from oreline.sources.tables import Table
from oreline.sources.warehouse import Schema

CURRENT_SILVER = TableSpec(
    "silver_sales_current",
    "The last extract with later deliveries merged in. Rows without a record id are still the extract's.",
    (*tables.CLEAN_FIELDS, tables.RECORD_ID, *tables.LINEAGE_FIELDS),
    keys=("order_id",),
)

QUARANTINED_DELIVERIES = TableSpec(
    "quarantined_sales_deliveries",
    "Delivered records that cannot be merged because they name no order.",
    (tables.RECORD_ID, *tables.RAW_FIELDS, *tables.LINEAGE_FIELDS),
)

# Gold sum measures and their silver source columns. Each gold row also tracks non-null counts, because
# a sum must revert to null when its last non-null input is retracted.
SUM_MEASURES = {
    "total_units_sold": "quantity",
    "total_gross_revenue": "gross_amount",
    "total_net_revenue": "net_amount",
}
COUNT_MEASURES = {f"rows_with_{source}": source for source in SUM_MEASURES.values()}
ADDITIVE_MEASURES = ["total_transactions", *SUM_MEASURES, *COUNT_MEASURES]
GOLD_INPUTS = ["order_status", *tables.GOLD_KEYS, *SUM_MEASURES.values()]

# Deletions use the maximum record ID so that they sort last within their load.
DELETION_RECORD_ID = 2**63 - 1

CURRENT_GOLD = dataclasses.replace(tables.GOLD, name="gold_sales_current").with_fields(
    *(
        Field(name, "bigint", f"Orders of the cell whose {source} is known")
        for name, source in COUNT_MEASURES.items()
    )
)


class CurrentSales:
    """Incrementally maintained silver and gold tables for one environment.

    Batches can be replayed or arrive out of order, and any interrupted step is safe to retry.
    """

    def __init__(self, schema: Schema) -> None:
        self.schema = schema

    @cached_property
    def silver(self) -> MergedTable:
        """The current rows of all orders."""
        return MergedTable(self.schema, CURRENT_SILVER)

    @cached_property
    def gold(self) -> KeyedTable:
        """The sales aggregates. The latest revision number matches the last silver revision applied."""
        return KeyedTable(self.schema, CURRENT_GOLD)

    @cached_property
    def quarantine(self) -> Table:
        """The deduplicated delivery records that have no order ID."""
        return self.schema.table(QUARANTINED_DELIVERIES).create_if_missing()

    def load_extract(self, silver_df: DataFrame) -> None:
        """Overwrite silver with a cleaned full extract, and rebuild gold if it has been built before."""
        self.silver.replace(silver_df.withColumn("record_id", F.lit(None)))
        if self.gold.revisions():
            self._rebuild_gold()

    def merge(
        self, deliveries_df: DataFrame, deletions_df: DataFrame | None = None
    ) -> None:
        """Upsert each order's latest raw record or apply its deletion, unless the stored rows are newer.

        A deletion takes precedence over records from the same load. A later record reinserts the order.
        """
        if deletions_df is not None:
            tombstones_df = (
                filter_with_order_id(deletions_df)
                .drop("deletion_id")
                .withColumn("record_id", F.lit(DELETION_RECORD_ID))
            )
            deliveries_df = deliveries_df.unionByName(
                tombstones_df, allowMissingColumns=True
            )
        batch_df = materialize(
            greatest_per_key(deliveries_df, "order_id", RECORD_ORDER, keep_keyless=True)
        )

        null_key_df = batch_df.filter(F.isnull("order_id")).join(
            self.quarantine.read(), "record_id", "left_anti"
        )
        self.quarantine.append(null_key_df.hint("rebalance"))
        latest_df = to_silver(filter_with_order_id(batch_df))
        self.silver.merge(
            latest_df,
            RECORD_ORDER,
            F.col("record_id") == DELETION_RECORD_ID,
            GOLD_INPUTS,
        )

    def refresh_gold(self) -> None:
        """Upsert or delete the gold rows affected by merges since the last refresh.

        Falls back to a full rebuild on the first run, or if those merges have already been compacted.
        """
        gold_revision = self.gold.newest()
        silver_revision = self.silver.newest()
        if not self.gold.revisions() or not self.silver.remembers(gold_revision):
            self._rebuild_gold()
        elif gold_revision < silver_revision:
            self.gold.upsert(
                self.affected_cells(),
                delete_if=F.col("total_transactions") == 0,
                revision=silver_revision,
            )

    def affected_cells(self) -> DataFrame:
        """Return updated values for gold rows with pending changes, reading only the new silver revisions."""
        return _apply_gold_deltas(
            self.gold.read(), self.silver.changes_after(self.gold.newest()).signed
        )

    def reconcile(self) -> CheckResults:
        """Raise ``CheckFailed`` if net revenue differs between gold and silver."""
        return CheckResults.of(
            revenue_check(self.silver.read(), self.gold.read())
        ).enforce()

    def _rebuild_gold(self) -> None:
        counts = (
            F.count(source).alias(name) for name, source in COUNT_MEASURES.items()
        )
        self.gold.replace(to_gold(self.silver.read(), *counts), self.silver.newest())


def _apply_gold_deltas(gold_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply the signed silver rows in ``changes_df`` to the aggregates and return only the affected gold rows."""
    existing_df = gold_df.select(
        *tables.GOLD_KEYS, *ADDITIVE_MEASURES, F.lit(False).alias("affected")
    )
    combined_df = existing_df.unionByName(_compute_gold_deltas(changes_df))
    sums = (F.sum(name).alias(name) for name in ADDITIVE_MEASURES)
    affected_df = (
        combined_df.groupBy(tables.GOLD_KEYS)
        .agg(*sums, F.bool_or("affected").alias("affected"))
        .filter("affected")
    )
    totals = {
        name: F.when(F.col(f"rows_with_{source}") > 0, F.col(name))
        for name, source in SUM_MEASURES.items()
    }
    mean = mean_amount(F.col("total_net_revenue"), F.col("rows_with_net_amount"))
    return affected_df.withColumns({**totals, "avg_transaction_value": mean})


def _compute_gold_deltas(changes_df: DataFrame) -> DataFrame:
    """Return the gold measure deltas for each completed order row. A sign of -1 retracts the row."""
    sign = F.col(SIGN).cast("bigint")
    return filter_completed(changes_df).select(
        *tables.GOLD_KEYS,
        sign.alias("total_transactions"),
        *((sign * F.col(source)).alias(name) for name, source in SUM_MEASURES.items()),
        *(
            F.when(F.col(source).isNotNull(), sign).otherwise(0).alias(name)
            for name, source in COUNT_MEASURES.items()
        ),
        F.lit(True).alias("affected"),
    )
