"""Concurrent runs of the daily job across environments, with a separate result for each."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from decimal import Decimal
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from oreline.operators.checks import CheckFailed, CheckResults
from oreline.plans.medallion import MedallionJob
from oreline.plans.run_log import run_and_log
from oreline.plans.validation import layer_checks, layer_totals
from oreline.session import create_local_df
from oreline.sources.tables import Table

log = logging.getLogger(__name__)

CONCURRENT_RUNS = 4


@dataclass(frozen=True)
class RunResult:
    """A run's output metrics and first failed check. If ``error`` is set, unbuilt layers count as empty."""

    bronze_rows: int
    silver_rows: int
    gold_rows: int
    net_revenue: Decimal
    failed_check: int | None = None
    error: str | None = None

    @property
    def succeeded(self) -> bool:
        """Whether the run completed and passed every check."""
        return self.error is None and self.failed_check is None


def run_environments(
    spark: SparkSession,
    job_factories: Mapping[str, Callable[[], MedallionJob]],
    concurrent_runs: int = CONCURRENT_RUNS,
) -> dict[str, RunResult]:
    """Create and run every job, isolating failures. Jobs that share a schema run serially."""
    init_lock = Lock()
    schema_locks = defaultdict(Lock)

    def run_job(name: str) -> RunResult:
        try:
            with init_lock:
                job = job_factories[name]()
                schema_lock = schema_locks[job.schema.folder]
            with schema_lock:
                return _run_environment(name, job)
        except Exception as exc:
            log.exception("Environment %s could not be run", name)
            return RunResult(0, 0, 0, Decimal(0), failed_check=1, error=str(exc))

    with ThreadPoolExecutor(concurrent_runs) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_job), name)
            for name in job_factories
        }
    return {name: future.result() for name, future in futures.items()}


def _run_environment(name: str, job: MedallionJob) -> RunResult:
    completed_stages, error = [], None
    try:
        check_results = run_and_log(job, inspect=completed_stages.append)
    except CheckFailed as failure:
        log.error("Environment %s failed. %s", name, failure)
        check_results = failure.verdict
    except Exception as exc:
        log.exception("Environment %s stopped", name)
        check_results, error = CheckResults.of(
            layer_checks(*_read_built_layers(job, completed_stages))
        ), str(exc)
    totals = layer_totals(*_read_built_layers(job, completed_stages)).collect()[0]
    return RunResult(*totals, check_results.failed_check, error)


def _read_built_layers(
    job: MedallionJob, completed_stages: Collection[str]
) -> list[DataFrame]:
    """Read the three layers, returning an empty DataFrame instead of stale data for any this run did not build."""
    return [
        table.read() if stage in completed_stages else _create_empty_df(table)
        for stage, table in job.layers.items()
    ]


def _create_empty_df(table: Table) -> DataFrame:
    return create_local_df(
        table.spark,
        [],
        ", ".join(f"{field.name} {field.type}" for field in table.spec.fields),
    )
