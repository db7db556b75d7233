"""Shared sources, sinks and startup logic for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from oreline.session import temporary_conf, get_shuffle_partitions
from oreline.sources import files
from oreline.sources.keyed import KeyedTable
from oreline.sources.tables import Table
from oreline.streaming.folded import AggregateTable

# Approximate input size of each micro-batch when processing a backlog.
BYTES_PER_BATCH = 256 << 30

# With many small files, the file count determines how much memory is needed to plan a micro-batch.
FILES_PER_BATCH = 100_000

# Spark fetches the status of each file in a micro-batch again after listing it. On a mounted filesystem that is one
# cheap call, so avoid a distributed listing job that sends every path to the executors and collects every status.
FILE_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": str(FILES_PER_BATCH)
}

# Late data is never dropped, so state is never evicted. RocksDB keeps it on disk instead of the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a recursive file stream reader. Spark limits micro-batches by file count or bytes, not both."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    return spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d", **rate_limit
    )


def read_text_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream lines from the text files under ``input_dir``, which may contain a very large number of files."""
    return create_file_stream_reader(spark, files_per_batch).text(input_dir)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes each micro-batch of ``rows`` to ``table`` using ``apply``.

    Spark replays the last micro-batch on restart, so ``apply`` must be idempotent. Offsets and state are
    checkpointed next to the table, and a restart resumes from them. The SQL ``settings`` apply while the stream runs.
    """

    table: Table | KeyedTable | AggregateTable
    rows: DataFrame
    apply: Callable[[DataFrame, int], None]
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    @property
    def progress_folder(self) -> str:
        """The checkpoint location for the stream's offsets and state."""
        return f"{self.table.folder}.progress"

    def run(
        self,
        interval: str | None = None,
        state_partitions: int | None = None,
        inbox: str | None = None,
    ) -> None:
        """Poll for new files every ``interval`` until stopped, or process available files and return if it is unset.

        ``state_partitions`` only applies to the first run; after that Spark reads it from the checkpoint. If the
        source directory ``inbox`` is given and is on a mounted filesystem, the distributed listing job is skipped.
        """
        spark = self.table.spark
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        parallelism_settings = {
            "spark.sql.shuffle.partitions": str(
                state_partitions or get_shuffle_partitions(spark)
            ),
            # By default Spark runs one listing task per file in a micro-batch.
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                spark.sparkContext.defaultParallelism
            ),
        }
        is_mounted = inbox is not None and files.qualify_path(spark, inbox).startswith(
            "file:"
        )
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
            .trigger(**trigger)
        )
        with temporary_conf(
            spark,
            {
                **STATE_STORE_SETTINGS,
                **parallelism_settings,
                **(FILE_LISTING_SETTINGS if is_mounted else {}),
                **self.settings,
            },
        ):
            query = writer.option("checkpointLocation", self.progress_folder).start()
            try:
                query.awaitTermination()
            finally:
                query.stop()
