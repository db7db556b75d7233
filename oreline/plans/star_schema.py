"""Star schema built from silver: a sales fact table with customer and product dimensions.

The layers are fully overwritten every day, but surrogate keys are stable across refreshes, so downstream
references to them, such as saved filters and extracts, stay valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oreline.operators.joins import with_join_hint
from oreline.operators.ranking import add_global_rank
from oreline.sales.layers import filter_not_null
from oreline.sales.tables import CLEAN_FIELDS, SILVER
from oreline.sources.layout import Field, TableSpec
from oreline.sources.tables import Table
from oreline.sources.warehouse import Schema


def _build_dimension_spec(entity: str, natural_key: str) -> TableSpec:
    return TableSpec(
        f"dim_{entity}",
        f"Every {entity} that has ever been in silver.",
        (
            Field(
                f"{entity}_key",
                "bigint",
                f"Number of the {entity}, which never changes",
            ),
            *SILVER.pick(natural_key),
            Field(
                "order_rows",
                "bigint",
                "Its rows in silver now; 0 if they have all been deleted",
            ),
            Field("first_order_date", "date", "Earliest date of those rows"),
            Field("last_order_date", "date", "Latest date of those rows"),
        ),
    )


# Dimension specs by natural key column in silver. The first column of each dimension is its surrogate key.
DIMENSIONS = {
    "customer_id": _build_dimension_spec("customer", "customer_id"),
    "product_name": _build_dimension_spec("product", "product_name"),
}

FACT_SALES = TableSpec(
    "fact_sales",
    "The rows of silver, with keys in place of customer and product; a key is null where those are.",
    tuple(
        DIMENSIONS[field.name].fields[0] if field.name in DIMENSIONS else field
        for field in CLEAN_FIELDS
    ),
)


def refresh_dimensions(schema: Schema, silver: DataFrame) -> None:
    """Assign surrogate keys to new customers and products in ``silver`` and update order stats for all members."""
    for natural_key, spec in DIMENSIONS.items():
        table = schema.table(spec).create_if_missing()
        surrogate_key = spec.columns[0]
        order_stats = (
            filter_not_null(silver, natural_key)
            .groupBy(natural_key)
            .agg(
                F.count("*").alias("order_rows"),
                F.min("order_date").alias("first_order_date"),
                F.max("order_date").alias("last_order_date"),
            )
        )
        members = (
            table.read()
            .select(surrogate_key, natural_key)
            .join(order_stats, natural_key, "full")
        )
        # Existing keys are contiguous from 1, so ranking by key preserves them and gives new members the next values.
        ranked = add_global_rank(
            members, [F.asc_nulls_last(surrogate_key), F.col(natural_key)]
        )
        table.replace(
            ranked.withColumn(surrogate_key, F.col("rank_no")).fillna(0, ["order_rows"])
        )


def refresh_star(schema: Schema, silver: DataFrame) -> Table:
    """Refresh the dimensions and then the fact table, so that referential integrity holds throughout."""
    refresh_dimensions(schema, silver)
    for natural_key, spec in DIMENSIONS.items():
        key_lookup = schema.table(spec).read().select(spec.columns[0], natural_key)
        silver = silver.join(with_join_hint(key_lookup), natural_key, "left")
    fact_table = schema.table(FACT_SALES)
    fact_table.replace(silver)
    return fact_table
