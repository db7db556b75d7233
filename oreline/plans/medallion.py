"""The daily job: CSV to bronze, bronze to silver, silver to gold, then validation."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from enum import StrEnum
from itertools import takewhile

from pyspark.sql import DataFrame

from oreline.operators.checks import CheckResults
from oreline.plans.gates import publish_strict, publish_with_quarantine
from oreline.plans.validation import layer_checks
from oreline.sales import tables
from oreline.sales.layers import to_gold, to_silver
from oreline.sales.repairs import apply_repairs
from oreline.settings import SettingsError
from oreline.sources.csv_extract import read_extract
from oreline.sources.csv_folder import read_folder
from oreline.sources.layout import Field, TableSpec
from oreline.sources.tables import Table
from oreline.sources.warehouse import Schema

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold", "validate")
EXTRACT_NAME = "sales_transactions.csv"


class LandingMode(StrEnum):
    """Input layout of the landing volume: one full extract, or any number of files with their own headers."""

    EXTRACT = "extract"
    FOLDER = "folder"


class BadRowPolicy(StrEnum):
    """How silver handles invalid values: keep them (as null if unparseable), fail the load, or quarantine the rows."""

    KEEP = "keep"
    REFUSE = "refuse"
    QUARANTINE = "quarantine"


@dataclass(frozen=True)
class MedallionJob:
    """The four-stage pipeline for one environment. Stages share data only through tables, so each can run alone.

    With ``repair``, values like ``$9.50`` are normalized for silver; bronze keeps the raw values.
    With ``by_month``, silver and gold are partitioned by ``order_month``, so each month can be read or overwritten
    independently. If it is unset, each table keeps its existing partitioning.
    """

    schema: Schema
    volume_path: str | None = None
    landing: LandingMode = LandingMode.EXTRACT
    bad_rows: BadRowPolicy = BadRowPolicy.KEEP
    repair: bool = False
    by_month: bool | None = None

    @property
    def volume(self) -> str:
        """The landing directory, required only for ingestion."""
        if self.volume_path is None:
            raise SettingsError("Ingestion needs a volume path")
        return self.volume_path

    @property
    def bronze(self) -> Table:
        """The raw layer."""
        return self.schema.table(
            tables.BRONZE
            if self.landing == LandingMode.EXTRACT
            else tables.BRONZE_FROM_FOLDER
        )

    @property
    def silver(self) -> Table:
        """The cleaned layer."""
        return self._laid_out(tables.SILVER)

    @property
    def gold(self) -> Table:
        """The aggregated layer."""
        return self._laid_out(tables.GOLD)

    @property
    def layers(self) -> dict[str, Table]:
        """The three layers by name, in build order."""
        return {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}

    @property
    def quarantine(self) -> Table:
        """The rows rejected from silver under the quarantine policy."""
        return self.schema.table(tables.QUARANTINE)

    def run(
        self,
        stages: Collection[str] = STAGES,
        run_id: str | None = None,
        inspect: Callable[[str], None] | None = None,
    ) -> CheckResults | None:
        """Run ``stages`` in pipeline order and return the check results if validation is included.

        An error aborts the remaining stages, and a failed check raises ``CheckFailed`` without rolling back. Pass
        the ``run_id`` of an interrupted run to resume from the first layer it did not build.
        ``inspect`` is called with each stage name once its layer is available, before checks can fail the run.
        """
        if unknown := set(stages) - set(STAGES):
            raise ValueError(f"Unknown stages: {sorted(unknown)}")
        completed_stages = self.finished_stages(run_id) if run_id else []
        builders = {
            "bronze": self.ingest_bronze,
            "silver": self.transform_silver,
            "gold": self.build_gold,
        }
        for stage in (stage for stage in STAGES if stage in stages):
            if stage in builders and stage not in completed_stages:
                log.info("Building %s in %s", stage, self.schema.namespace)
                builders[stage](run_id)
            if inspect:
                inspect(stage)
        return self.validate() if "validate" in stages else None

    def finished_stages(self, run_id: str) -> list[str]:
        """Return the stages whose tables were built by ``run_id``, stopping at the first that was not."""
        return list(
            takewhile(
                lambda stage: self.layers[stage].built_by() == run_id, self.layers
            )
        )

    def landed(self) -> DataFrame:
        """Read the CSV records in the landing volume as strings, with lineage columns."""
        if self.landing == LandingMode.FOLDER:
            return read_folder(self.schema.spark, self.volume, tables.RAW_COLUMNS)
        return read_extract(
            self.schema.spark, f"{self.volume}/{EXTRACT_NAME}", tables.RAW_COLUMNS
        )

    def ingest_bronze(self, run_id: str | None = None) -> None:
        """Overwrite bronze with the landed records, extending the schema with any new columns in the extract."""
        raw_df, spec = self.landed(), self.bronze.spec
        extra_fields = [
            Field(name, "string")
            for name in raw_df.columns
            if name.lower() not in spec.columns
        ]
        self.schema.table(spec.with_fields(*extra_fields)).replace(raw_df, run_id)

    def transform_silver(self, run_id: str | None = None) -> None:
        """Rebuild silver from the bronze table."""
        bronze_df = (
            apply_repairs(self.bronze.read()) if self.repair else self.bronze.read()
        )
        if self.bad_rows == BadRowPolicy.REFUSE:
            publish_strict(bronze_df, self.silver, run_id)
        elif self.bad_rows == BadRowPolicy.QUARANTINE:
            publish_with_quarantine(bronze_df, self.silver, self.quarantine, run_id)
        else:
            self.silver.replace(to_silver(bronze_df), run_id)

    def build_gold(self, run_id: str | None = None) -> None:
        """Rebuild gold from the silver table."""
        self.gold.replace(to_gold(self.silver.read()), run_id)

    def checks(self) -> DataFrame:
        """Return the results of the five blocking checks on the current tables."""
        quarantine_df = (
            self.quarantine.read() if self.bad_rows == BadRowPolicy.QUARANTINE else None
        )
        return layer_checks(
            self.bronze.read(), self.silver.read(), self.gold.read(), quarantine_df
        )

    def validate(self) -> CheckResults:
        """Log and return the check results, or raise ``CheckFailed`` for the first failed check."""
        check_results = CheckResults.of(self.checks()).enforce()
        log.info("%s is valid:\n%s", self.schema.namespace, check_results.summary())
        return check_results

    def _laid_out(self, spec: TableSpec) -> Table:
        base_table = self.schema.table(spec)
        by_month = self.by_month
        if by_month is None:
            by_month = (
                base_table.exists()
                and tables.BY_ORDER_MONTH.field.name in base_table.scan().columns
            )
        return (
            self.schema.table(spec.partitioned(tables.BY_ORDER_MONTH))
            if by_month
            else base_table
        )
