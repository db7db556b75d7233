"""Read and write full CSV extracts: a file or a directory of part files with the same header, one record per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from oreline.errors import JobError
from oreline.sources import files
from oreline.sources.lineage import RESCUED, with_lineage

# RFC 4180 quoting: the double quote is the only escape character. Whitespace is preserved.
DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_extract(
    spark: SparkSession, path: str, required_columns: Sequence[str]
) -> DataFrame:
    """Read every header column as a string, adding rescued data and lineage columns.

    Files are split across tasks. A record with too many or too few fields is kept, with its raw line in
    ``_rescued_data``. The read fails if a header is missing a required column or differs between files.
    """
    if not files.exists(spark, path):
        raise JobError(f"No extract has landed at {path}")
    columns = spark.read.options(**DIALECT).csv(path).columns or required_columns
    lowercase_columns = {name.lower() for name in columns}
    missing_columns = [
        name for name in required_columns if name.lower() not in lowercase_columns
    ]
    if missing_columns:
        raise JobError(f"The header of {path} lacks {', '.join(missing_columns)}")
    schema = StructType(
        [StructField(name, StringType()) for name in [*columns, RESCUED]]
    )
    reader = spark.read.options(
        **DIALECT, enforceSchema=False, columnNameOfCorruptRecord=RESCUED
    )
    return with_lineage(reader.schema(schema).csv(path))


def write_extract(df: DataFrame, path: str) -> None:
    """Write string columns as a new CSV extract, replacing line breaks with spaces to keep the files splittable."""
    single_line_columns = [
        F.replace(
            F.replace(name, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")
        ).alias(name)
        for name in df.columns
    ]
    df.select(single_line_columns).write.options(**DIALECT).csv(path)
