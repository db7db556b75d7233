"""Ingestion and audit queries for CSV files in the landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oreline.plans.medallion import LandingMode
from oreline.queries.inputs import LANDING_FILES, SILVER_OF_SQL
from oreline.queries.sandbox import Sandbox
from oreline.reports import landing_audit
from oreline.sales.tables import RAW_COLUMNS
from oreline.sources.archive import archived_path, restore_files
from oreline.sources.csv_folder import ArchivedFiles
from oreline.sources.lineage import RESCUED, SOURCE_FILE

FIELDS_OF_SQL = """
[if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field)
 FOR field IN regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
"""
FILE_LINES_SQL = rf"""
SELECT *, [lower(name) FOR name IN {FIELDS_OF_SQL.format(line="lines[1]")}] AS header
FROM (
    SELECT *, [line FOR line IN regexp_split_to_array(regexp_replace(csv_text, '^' || chr(65279), ''), '[\r\n]')
               IF regexp_matches(line, '[^ \t]')] AS lines
    FROM landing_files
)
"""
FILE_RECORDS_SQL = f"""
SELECT *, {FIELDS_OF_SQL.format(line="line")} AS fields
FROM (SELECT file_path, header, unnest(lines[2:]) AS line FROM ({FILE_LINES_SQL}))
"""


def to_archived_records(bronze: DataFrame) -> DataFrame:
    """Map bronze rows from restored files back to their archived paths and flag malformed records."""
    is_rescued = F.col(RESCUED).isNotNull().alias("rescued")
    return bronze.select(
        archived_path(SOURCE_FILE).alias("file_path"), *RAW_COLUMNS, is_rescued
    )


def bronze_ingest_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived files to a folder and ingest them into bronze, parsing each with its own header."""
    job = Sandbox.open(spark).job(landing=LandingMode.FOLDER)
    restore_files(LANDING_FILES.scan(spark, data_dir), job.volume_path)
    job.run(["bronze"])
    return to_archived_records(job.bronze.read())


BRONZE_INGEST_FOLDER_SQL = f"""
SELECT file_path,
       {", ".join(f"nullif(fields[list_position(header, '{name}')], '') AS {name}" for name in RAW_COLUMNS)},
       len(fields) <> len(header) AS rescued
FROM ({FILE_RECORDS_SQL})
"""
FOLDER_SILVER_SQL = SILVER_OF_SQL.format(
    bronze=f"({BRONZE_INGEST_FOLDER_SQL})", carried=", file_path, rescued"
)


def bronze_rescued_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose field count differs from their file's header, with their raw text."""
    return landing_audit.rescued_rows(
        ArchivedFiles(LANDING_FILES.scan(spark, data_dir))
    )


BRONZE_RESCUED_ROWS_SQL = f"""
SELECT file_path, line AS raw_line, len(header)::INT AS header_fields, len(fields)::INT AS record_fields
FROM ({FILE_RECORDS_SQL}) WHERE header_fields <> record_fields
"""


def bronze_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose header differs from the eleven expected columns."""
    return landing_audit.header_drift(
        ArchivedFiles(LANDING_FILES.scan(spark, data_dir))
    )


BRONZE_HEADER_DRIFT_SQL = f"""
WITH headers AS (SELECT file_path, coalesce(header, []) AS names, {RAW_COLUMNS} AS expected FROM ({FILE_LINES_SQL}))
SELECT file_path, len(names)::INT AS header_fields,
       coalesce(array_to_string([name FOR name IN expected IF name NOT IN names], ','), '') AS missing_columns,
       coalesce(array_to_string(
           [name FOR name, place IN names IF name NOT IN expected OR list_position(names, name) < place], ','
       ), '') AS unknown_columns,
       [name FOR name, place IN names IF name IN expected AND list_position(names, name) = place]
           <> [name FOR name IN expected IF name IN names] AS reordered
FROM headers WHERE names <> expected
"""


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files that were resent under a new name and would be double-counted."""
    return landing_audit.find_duplicate_files(
        ArchivedFiles(LANDING_FILES.scan(spark, data_dir))
    )


RESENT_FILES_SQL = f"""
SELECT file_path,
       first_value(file_path) OVER (
           PARTITION BY regexp_extract(file_path, '(?s)^(.*)/', 1), csv_text ORDER BY landed_at, file_path
       ) AS original_path,
       len(lines[2:]) AS repeated_records
FROM ({FILE_LINES_SQL}) QUALIFY file_path <> original_path
"""


def source_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report silver row counts, data quality issues and completed revenue per source file."""
    return landing_audit.file_lineage(
        ArchivedFiles(LANDING_FILES.scan(spark, data_dir))
    )


SOURCE_FILE_LINEAGE_SQL = f"""
SELECT file_path, count(rescued) AS row_count, count(*) FILTER (rescued) AS rescued_rows,
       count(rescued) FILTER (order_id IS NULL OR order_date IS NULL OR net_amount IS NULL) AS null_key_rows,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       coalesce(sum(net_amount) FILTER (order_status = 'COMPLETED'), 0) AS completed_net
FROM landing_files LEFT JOIN ({FOLDER_SILVER_SQL}) USING (file_path) GROUP BY ALL
"""
