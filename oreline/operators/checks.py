"""Blocking data-quality checks: numbered conditions on metrics, where the first failure fails the run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from oreline.errors import JobError


@dataclass(frozen=True)
class Check:
    """An observed value derived from the metrics, the condition it must satisfy, and a description of each."""

    number: int
    subject: str
    observed: Column
    expectation: Column | str
    condition: Column


@dataclass(frozen=True)
class CheckResults:
    """The collected results of ``evaluate``, in check order."""

    results: tuple[Row, ...]

    @classmethod
    def of(cls, results: DataFrame) -> CheckResults:
        """Collect the results to the driver. There is one row per check, regardless of table size."""
        return cls(tuple(sorted(results.collect(), key=lambda result: result.check_no)))

    @property
    def failure(self) -> Row | None:
        """The first failed check, if any."""
        return next((result for result in self.results if result.stops_run), None)

    @property
    def failed_check(self) -> int | None:
        """The number of the first failed check, if any."""
        return self.failure and self.failure.check_no

    def summary(self) -> str:
        """Return the result messages, one line per check."""
        return "\n".join(result.message for result in self.results)

    def enforce(self) -> CheckResults:
        """Raise ``CheckFailed`` unless every check passed."""
        if self.failure is not None:
            raise CheckFailed(self)
        return self


class CheckFailed(JobError):
    """Raised when a blocking check fails. The message reports the first failed check and its observed value."""

    def __init__(self, results: CheckResults) -> None:
        super().__init__(results.failure.message)
        self.verdict = results


def combine_measures(*metrics: DataFrame) -> DataFrame:
    """Combine single-row aggregates with distinct column names into one row, so that one job computes them all."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), metrics
    )
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def evaluate(metrics: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` on a single row of metrics and return one row per check. A null condition is a failure."""
    results, all_prior_passed = [], F.lit(True)
    for check in checks:
        passed = check.condition.eqNullSafe(True)
        message = F.concat(
            F.when(passed, f"Check {check.number} passed").otherwise(
                f"Check {check.number} failed"
            ),
            F.lit(f": {check.subject} = "),
            F.coalesce(check.observed.cast("string"), F.lit("unknown")),
            F.lit(", expected "),
            F.lit(check.expectation),
        )
        results.append(
            F.struct(
                F.lit(check.number).alias("check_no"),
                check.observed.cast("decimal(38,2)").alias("observed"),
                passed.alias("passed"),
                (all_prior_passed & ~passed).alias("stops_run"),
                message.alias("message"),
            )
        )
        all_prior_passed &= passed
    return metrics.select(F.inline(F.array(*results)))
