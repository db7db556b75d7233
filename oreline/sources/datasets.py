"""Input datasets, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oreline.sources import files

# Minimum on-disk size that justifies a separate task, and the maximum that one task should process.
MIN_TASK_BYTES = 256 << 10
MAX_TASK_BYTES = 1 << 30
MIN_STATE_PARTITIONS = 4

# Spark starts about one scan task per this many bytes, until every core has one.
SPLIT_BYTES = 4 << 20

# Repartitioning pays off only if it multiplies the task count by more than this factor.
# Keeping runs of adjacent rows together keeps files compressible.
MIN_PARALLELISM_GAIN = 4
ROWS_PER_RUN = 2048


@dataclass(frozen=True)
class Dataset:
    """A named dataset with an explicit schema, which avoids a schema inference job."""

    name: str
    schema: str

    def scan(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset, partitioned by its file splits."""
        return spark.read.schema(self.schema).parquet(self._path(data_dir))

    def spread(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset for a compute-heavy job, repartitioning it if it is too small to keep the cores busy.

        Larger datasets are not shuffled.
        """
        size_bytes = files.total_bytes(spark, self._path(data_dir))
        df = self.scan(spark, data_dir)
        num_tasks = _task_count(spark, size_bytes)
        if num_tasks <= MIN_PARALLELISM_GAIN * (size_bytes // SPLIT_BYTES + 1):
            return df
        return df.repartition(
            num_tasks, F.floor(F.col("_metadata.row_index") / ROWS_PER_RUN)
        )

    def state_partitions(self, spark: SparkSession, data_dir: str) -> int:
        """Return the number of state store partitions to use for a streaming query over the dataset."""
        return max(
            _task_count(spark, files.total_bytes(spark, self._path(data_dir))),
            MIN_STATE_PARTITIONS,
        )

    def _path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"


def _task_count(spark: SparkSession, size_bytes: int) -> int:
    return max(
        min(size_bytes // MIN_TASK_BYTES + 1, spark.sparkContext.defaultParallelism),
        size_bytes // MAX_TASK_BYTES,
    )
