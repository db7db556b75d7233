"""Restore files archived as table rows (``file_path`` and ``csv_text``) to a directory.

An archived path can be any string, so each restored file is named by its hex-encoded path, split into chunks short
enough for any file system. This prevents path traversal out of the target directory and stops Spark from treating
the name as a hidden file, a compressed file or a glob pattern.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oreline.errors import JobError
from oreline.sources import files

PIECE_LENGTH = 200
FILES_PER_FOLDER = 50_000


def restore_files(
    archive_df: DataFrame, target_dir: str, *partition_columns: str
) -> None:
    """Write each row as a UTF-8 file under the new ``target_dir``, Hive-partitioned by ``partition_columns``.

    Writes run on the executors and are idempotent, so retried or speculative tasks are safe.
    """
    hex_path = F.hex("file_path")
    expected_count, max_length = archive_df.agg(
        F.count("*"), F.max(F.length(hex_path))
    ).collect()[0]
    path_columns = {
        "shard": F.pmod(
            F.xxhash64("file_path"), F.lit(expected_count // FILES_PER_FOLDER + 1)
        )
    }
    for index in range((max_length or 0) // PIECE_LENGTH + 1):
        path_columns[f"piece{index}"] = F.concat(
            F.lit("x"), hex_path.substr(index * PIECE_LENGTH + 1, PIECE_LENGTH)
        )
    output_df = archive_df.withColumns(path_columns).select(
        *partition_columns, *path_columns, "csv_text"
    )
    scheme, _, mounted_path = files.qualify_path(
        archive_df.sparkSession, target_dir
    ).partition(":")
    if scheme == "file":
        files.make_folder(archive_df.sparkSession, target_dir)
        _write_to_mount(output_df, mounted_path)
        if (
            actual_count := files.count_files(archive_df.sparkSession, target_dir)
        ) < expected_count:
            raise JobError(
                f"Only {actual_count} of {expected_count} restored files can be seen; is {target_dir} mounted on all executors?"
            )
    else:
        output_df.write.partitionBy(*partition_columns, *path_columns).text(target_dir)


def archived_path(restored_path: Column | str) -> Column:
    """Decode the original archived path from a restored file's path."""
    hex_chunks = F.regexp_extract_all(restored_path, F.lit(r"/piece\d++=x([0-9A-F]*+)"))
    return F.unhex(F.array_join(hex_chunks, "")).cast("string")


def _write_to_mount(df: DataFrame, root: str) -> None:
    """Write directly to a mounted file system, avoiding the per-file directory that Spark's writer would create."""

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for relative_path, text in zip(
                batch["name"].to_pylist(), batch["csv_text"], strict=True
            ):
                path = Path(root, relative_path)
                path.parent.mkdir(parents=True, exist_ok=True)
                temp_path = path.with_name(
                    f".attempt-{TaskContext.get().taskAttemptId()}"
                )
                temp_path.write_bytes(text.as_buffer())
                temp_path.replace(path)
            yield pa.record_batch({"files": [batch.num_rows]})

    path_segments = (F.concat_ws("=", F.lit(name), name) for name in df.columns[:-1])
    files_df = df.select(F.concat_ws("/", *path_segments).alias("name"), "csv_text")
    files_df.mapInArrow(write_batches, "files long").write.format("noop").mode(
        "append"
    ).save()
