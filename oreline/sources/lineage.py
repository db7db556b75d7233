"""Metadata columns added to every raw row during ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESCUED = "_rescued_data"
UNKNOWN_FIELDS = "_unknown_fields"
SOURCE_FILE = "_source_file_path"
INGESTED_AT = "_ingested_at"


def with_lineage(scan_df: DataFrame) -> DataFrame:
    """Add each row's source file path to a file scan, along with one ingestion timestamp for the whole load."""
    return scan_df.withColumns(
        {SOURCE_FILE: F.col("_metadata.file_path"), INGESTED_AT: F.current_timestamp()}
    )
