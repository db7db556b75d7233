"""A temporary environment under the shared checkpoint directory for running jobs on a directory of datasets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oreline.plans.medallion import EXTRACT_NAME, MedallionJob
from oreline.scratch import new_scratch_path
from oreline.session import temporary_conf
from oreline.settings import resolve_environment
from oreline.sources import files
from oreline.sources.csv_extract import write_extract
from oreline.sources.warehouse import Schema, Warehouse
from oreline.streaming.runtime import StreamJob

BATCHES = 2


@dataclass(frozen=True)
class Sandbox:
    """A working directory and catalog schemas isolated from other runs."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(cls, spark: SparkSession) -> Sandbox:
        """Create an empty sandbox."""
        return cls(spark, new_scratch_path(spark, "sandbox"))

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse that stores the sandbox's tables."""
        return Warehouse(
            self.spark, f"{self.folder}/tables", prefix=f"sandbox_{self.folder[-12:]}_"
        )

    @property
    def schema(self) -> Schema:
        """The schema of the sandbox's default environment."""
        return self.job().schema

    @property
    def staging(self) -> str:
        """The staging directory, with one ``batch=<number>`` subdirectory per pending batch."""
        return f"{self.folder}/staged"

    def job(self, volume: str = "landing", **options: object) -> MedallionJob:
        """Create the daily job for the sandbox's default environment, reading from the ``volume`` subdirectory."""
        parameters = {
            "catalog": "main",
            "schema": "sales",
            "volume_path": f"{self.folder}/{volume}",
        }
        environment = resolve_environment(self.spark, parameters)
        return MedallionJob(
            self.warehouse.schema(environment), environment.volume_path, **options
        )

    def land_extract(self, df: DataFrame, volume: str = "landing") -> MedallionJob:
        """Write ``df`` to a volume as a CSV extract and return the job that reads it."""
        job = self.job(volume)
        write_extract(df, f"{job.volume_path}/{EXTRACT_NAME}")
        return job

    def deal_batches(self, df: DataFrame, num_batches: int) -> list[str]:
        """Split a Parquet scan round-robin into batch directories, so every later batch has late-arriving rows."""
        batched_df = df.withColumn(
            "batch", F.pmod("_metadata.row_index", F.lit(num_batches))
        )
        # Allow more concurrent writers than output partitions; otherwise each task first sorts its rows by partition.
        with temporary_conf(
            self.spark,
            {"spark.sql.maxConcurrentOutputFileWriters": str(num_batches + 1)},
        ):
            batched_df.write.partitionBy("batch").parquet(self.staging)
        return self.staged_batches()

    def staged_batches(self) -> list[str]:
        """Return the directories of the pending batches in batch order."""
        names = [
            name
            for name in files.list_names(self.spark, self.staging)
            if name.startswith("batch=")
        ]
        return [
            f"{self.staging}/{name}"
            for name in sorted(names, key=lambda name: (len(name), name))
        ]

    def inbox(self) -> str:
        """Return the streaming source directory, creating it if needed."""
        files.make_folder(self.spark, f"{self.folder}/inbox")
        return f"{self.folder}/inbox"

    def replay(self, job: StreamJob, state_partitions: int | None = None) -> DataFrame:
        """Move each staged batch into the source directory and run ``job`` on it, then return the output table.

        The stream stops after each batch and resumes from its checkpoint for the next, as it does when it
        is run on a schedule.
        """
        for index, batch_dir in enumerate(self.staged_batches()):
            files.move(self.spark, batch_dir, f"{self.inbox()}/delivery-{index}")
            job.run(state_partitions=state_partitions, inbox=self.inbox())
        return job.table.read()
