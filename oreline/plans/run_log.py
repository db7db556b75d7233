"""Audit log of an environment's runs, with the observed value and outcome of each check."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oreline.operators.checks import CheckFailed, CheckResults
from oreline.plans.medallion import STAGES, MedallionJob
from oreline.session import create_local_df
from oreline.sources.layout import Field, TableSpec
from oreline.sources.warehouse import Schema

RUN_LOG = TableSpec(
    "run_log",
    "The result of every hard check in every validated run, failed runs included.",
    (
        Field("checked_at", "timestamp", "When the run was validated"),
        Field("run_id", "string", "Name of the run, if it had one"),
        Field("check_no", "int", "Number of the check"),
        Field("observed", "decimal(38,2)", "The value that the check measured"),
        Field("passed", "boolean", "Whether that value was as expected"),
        Field("message", "string", "The same in words"),
    ),
)


def run_and_log(
    job: MedallionJob,
    stages: Collection[str] = STAGES,
    run_id: str | None = None,
    inspect: Callable[[str], None] | None = None,
) -> CheckResults | None:
    """Call ``job.run`` and append any check results to the environment's run log, even if validation fails."""
    check_results = None
    try:
        check_results = job.run(stages, run_id, inspect)
    except CheckFailed as failure:
        check_results = failure.verdict
        raise
    finally:
        if check_results is not None:
            _append_run_log(job.schema, check_results, run_id)
    return check_results


def read_run_history(schema: Schema) -> DataFrame:
    """Read the run log, newest first, with each value's run-over-run change. A drop suggests a truncated extract."""
    previous_value = F.lag("observed").over(
        Window.partitionBy("check_no").orderBy("checked_at")
    )
    history_df = (
        schema.table(RUN_LOG)
        .read()
        .withColumn("change", F.col("observed") - previous_value)
    )
    return history_df.orderBy(F.desc("checked_at"), "check_no")


def _append_run_log(
    schema: Schema, check_results: CheckResults, run_id: str | None
) -> None:
    rows = [
        (run_id, result.check_no, result.observed, result.passed, result.message)
        for result in check_results.results
    ]
    schema_ddl = "run_id string, check_no int, observed decimal(38,2), passed boolean, message string"
    entries_df = create_local_df(schema.spark, rows, schema_ddl).withColumn(
        "checked_at", F.current_timestamp()
    )
    schema.table(RUN_LOG).create_if_missing().append(entries_df.hint("rebalance"))
