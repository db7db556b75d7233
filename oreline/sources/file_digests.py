"""SHA-256 digests of files of any size, computed by streaming rather than loading whole files into memory."""

from __future__ import annotations

import bz2
import gzip
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from hashlib import file_digest
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oreline.session import create_local_df, get_shuffle_partitions

COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"
OPENERS = {".gz": gzip.open, ".bz2": bz2.open}
DIGEST_SCHEMA = "file_path string, sha256 binary"


def file_digests(paths_df: DataFrame) -> DataFrame:
    """Compute the ``sha256`` of the decompressed content at each ``file_path`` URI.

    Tasks sequentially read uncompressed, gzip and bzip2 files on a mounted file system. Other storage and codecs
    need Hadoop's readers, which Python workers cannot call, so the driver JVM streams those files.
    """
    spark = paths_df.sparkSession
    path = F.col("file_path")
    is_python_readable = path.startswith("file:") & (
        ~path.rlike(COMPRESSED_FILE_PATTERN) | path.rlike(r"\.(gz|bz2)\z")
    )
    mounted_digests_df = (
        paths_df.filter(is_python_readable)
        .repartition(get_shuffle_partitions(spark))
        .mapInArrow(_digest_mounted, DIGEST_SCHEMA)
    )
    hadoop_uris = [
        row["file_path"] for row in paths_df.filter(~is_python_readable).collect()
    ]
    with ThreadPoolExecutor() as pool:
        hadoop_digests = list(
            pool.map(lambda uri: (uri, _digest_by_hadoop(spark, uri)), hadoop_uris)
        )
    return mounted_digests_df.unionByName(
        create_local_df(spark, hadoop_digests, DIGEST_SCHEMA)
    )


def _digest_mounted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri in batch["file_path"].to_pylist():
            path = Path(unquote(urlsplit(uri).path))
            with OPENERS.get(path.suffix, open)(path, "rb") as stream:
                yield pa.record_batch(
                    {
                        "file_path": [uri],
                        "sha256": [file_digest(stream, "sha256").digest()],
                    }
                )


def _digest_by_hadoop(spark: SparkSession, uri: str) -> bytes:
    jvm = spark._jvm
    hadoop_path = getattr(jvm, "org.apache.hadoop.fs.Path")(
        getattr(jvm, "java.net.URI")(uri)
    )
    codec_streams = getattr(
        jvm, "org.apache.spark.sql.execution.datasources.CodecStreams"
    )
    with closing(
        codec_streams.createInputStream(spark._jsc.hadoopConfiguration(), hadoop_path)
    ) as stream:
        return bytes(
            getattr(jvm, "org.apache.commons.codec.digest.DigestUtils").sha256(stream)
        )
