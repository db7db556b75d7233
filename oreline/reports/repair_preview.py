"""Preview how enabling repairs would affect silver values and gold revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreline.functions.calendar import month_start
from oreline.functions.money import total
from oreline.sales.layers import filter_completed, to_silver, filter_not_null
from oreline.sales.repairs import VALUE_NORMALIZERS, build_repair_expressions
from oreline.sales.tables import RAW_COLUMNS


def value_repairs(bronze: DataFrame) -> DataFrame:
    """List each repairable raw value with its repaired value and the number of affected rows."""
    fixes = build_repair_expressions()
    candidates = F.array(
        *(
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).alias("raw"),
                F.col(f"fixed_{name}").alias("fixed"),
            )
            for name in fixes
        )
    )
    unpivoted = _with_fixes(bronze, fixes).select(
        F.inline(F.when(F.col("is_fixed"), candidates))
    )
    repair_counts = (
        filter_not_null(unpivoted, "fixed").groupBy(unpivoted.columns).count()
    )
    return repair_counts.toDF("column_name", "raw_value", "repaired_value", "row_count")


def repairable_revenue(bronze: DataFrame) -> DataFrame:
    """Compare monthly completed transactions and net revenue before and after repairs.

    Bronze is read once. Only rows with a revenue-related repair are cleaned twice, in original and repaired form.
    """
    fixes = {
        name: fix
        for name, fix in build_repair_expressions().items()
        if name in (*VALUE_NORMALIZERS, "order_status")
    }
    before = F.col("version") != "after"
    after = F.col("version") != "now"

    def resolve_column(name: str) -> Column:
        return (
            F.coalesce(F.when(after, F.col(f"fixed_{name}")), name).alias(name)
            if name in fixes
            else F.col(name)
        )

    versions = F.when(F.col("is_fixed"), F.lit(["now", "after"])).otherwise(
        F.lit(["both"])
    )
    versioned = _with_fixes(bronze, fixes).withColumn("version", F.explode(versions))
    return (
        filter_completed(
            to_silver(versioned.select("version", *map(resolve_column, RAW_COLUMNS)))
        )
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            F.count_if(before).alias("transactions"),
            F.count_if(after).alias("repaired_transactions"),
            total("net_amount", where=before).alias("net_revenue"),
            total("net_amount", where=after).alias("repaired_net_revenue"),
        )
        .withColumn("recovered", F.col("repaired_net_revenue") - F.col("net_revenue"))
    )


def _with_fixes(bronze: DataFrame, fixes: dict[str, Column]) -> DataFrame:
    """Add a ``fixed_<name>`` column for each fix and an ``is_fixed`` flag for rows with at least one fix."""
    columns = {f"fixed_{name}": fix for name, fix in fixes.items()}
    return bronze.withColumns(columns).withColumn(
        "is_fixed", F.coalesce(*columns).isNotNull()
    )
