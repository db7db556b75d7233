"""End-to-end runs of the daily job: single runs, refreshes, restarts and multi-environment runs."""

from __future__ import annotations

import logging
from contextlib import suppress
from dataclasses import astuple
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from oreline.functions.calendar import month_start
from oreline.functions.money import MONEY_TYPE
from oreline.operators.checks import CheckFailed
from oreline.operators.profiling import union_with_label
from oreline.plans.environments import run_environments
from oreline.plans.medallion import LandingMode, MedallionJob
from oreline.plans.run_log import run_and_log
from oreline.queries import inputs
from oreline.queries.inputs import (
    GOLD_OF_SQL,
    GOLD_SQL,
    JOB_ENVIRONMENTS,
    LANDING_FILES,
    LATEST_EXTRACT,
    PREVIOUS_EXTRACT,
    PREVIOUS_GOLD_SQL,
    PREVIOUS_SILVER_SQL,
    SILVER_OF_SQL,
    SILVER_SQL,
)
from oreline.queries.landing import FOLDER_SILVER_SQL
from oreline.queries.layers import CHECKS_OF_SQL, LANDED_OF_SQL
from oreline.queries.sandbox import Sandbox
from oreline.reports.inventory import summarize_layers
from oreline.sales.layers import to_gold, to_silver
from oreline.scratch import materialize
from oreline.session import create_local_df
from oreline.settings import Environment, SettingsError, resolve_environment
from oreline.sources import files
from oreline.sources.archive import restore_files
from oreline.sources.tables import Table, describe_table
from oreline.sources.warehouse import TargetNotFoundError

log = logging.getLogger(__name__)

NEW_BRONZE_SQL = f"({LANDED_OF_SQL.format(extract=LATEST_EXTRACT.name)})"
NEW_SILVER_SQL = SILVER_OF_SQL.format(bronze=NEW_BRONZE_SQL, carried="")
NEW_GOLD_SQL = GOLD_OF_SQL.format(silver=NEW_SILVER_SQL)
OLD_BRONZE_SQL = f"({LANDED_OF_SQL.format(extract=PREVIOUS_EXTRACT.name)})"
OLD_SILVER_SQL = SILVER_OF_SQL.format(bronze=OLD_BRONZE_SQL, carried="")
OLD_GOLD_SQL = GOLD_OF_SQL.format(silver=OLD_SILVER_SQL)


def _run_and_report(job: MedallionJob, run_id: str | None = None) -> None:
    try:
        run_and_log(job, run_id=run_id)
    except CheckFailed as error:
        log.error("The run failed, and its tables stay published. %s", error)


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the extract as CSV, run all four stages and return the gold table, even if validation fails."""
    job = Sandbox.open(spark).land_extract(LATEST_EXTRACT.spread(spark, data_dir))
    _run_and_report(job)
    return job.gold.read()


MEDALLION_END_TO_END_SQL = NEW_GOLD_SQL


def medallion_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the previous and then the latest extract into the same tables, and return layer metrics for each run."""
    sandbox, run_metrics = Sandbox.open(spark), []
    for run_no, extract in enumerate((PREVIOUS_EXTRACT, LATEST_EXTRACT), start=1):
        job = sandbox.land_extract(extract.spread(spark, data_dir), volume=extract.name)
        _run_and_report(job, run_id=extract.name)
        metrics_df = summarize_layers(
            job.bronze.read(), job.silver.read(), job.gold.read()
        )
        run_metrics.append(
            materialize(metrics_df.select(F.lit(run_no).alias("run_no"), "*"))
        )
    return reduce(DataFrame.unionByName, run_metrics)


FIGURES_OF_SQL = """
SELECT {run_no} AS run_no, 'bronze' AS layer, count(*) AS row_count, NULL::DECIMAL(38,2) AS net_revenue,
       least(count(*), 1) AS ingest_times
FROM {bronze}
UNION ALL SELECT {run_no}, 'silver', count(*), sum(net_amount), least(count(*), 1) FROM ({silver})
UNION ALL SELECT {run_no}, 'gold', count(*), sum(total_net_revenue), NULL FROM ({gold})
"""
MEDALLION_DAILY_REFRESH_SQL = f"""
{FIGURES_OF_SQL.format(run_no=1, bronze=OLD_BRONZE_SQL, silver=OLD_SILVER_SQL, gold=OLD_GOLD_SQL)}
UNION ALL
{FIGURES_OF_SQL.format(run_no=2, bronze=NEW_BRONZE_SQL, silver=NEW_SILVER_SQL, gold=NEW_GOLD_SQL)}
"""


def medallion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a completed run, advance a new run by one stage per restart and return the checks after each stage.

    Each attempt requests all stages up to its target stage. Stages already completed in this run are skipped.
    Each set of checks is pinned to the files stored at that point, which later stages do not modify. All checks are
    evaluated in one query plan, so a table that is unchanged across attempts is scanned only once.
    """
    sandbox = Sandbox.open(spark)
    previous_job = sandbox.land_extract(
        PREVIOUS_EXTRACT.spread(spark, data_dir), volume=PREVIOUS_EXTRACT.name
    )
    _run_and_report(previous_job, run_id=PREVIOUS_EXTRACT.name)
    job = sandbox.land_extract(
        LATEST_EXTRACT.spread(spark, data_dir), volume=LATEST_EXTRACT.name
    )
    checks_by_stage = {}
    for stage in ("bronze", "silver", "gold"):
        job.run([*checks_by_stage, stage], run_id=LATEST_EXTRACT.name)
        checks_by_stage[stage] = job.checks().select("check_no", "observed", "passed")
    return materialize(union_with_label(checks_by_stage, "last_stage"))


MEDALLION_RESTART_SQL = f"""
SELECT 'bronze' AS last_stage, check_no, observed, passed
FROM ({CHECKS_OF_SQL.format(bronze=NEW_BRONZE_SQL, silver=OLD_SILVER_SQL, gold=OLD_GOLD_SQL)})
UNION ALL SELECT 'silver', check_no, observed, passed
FROM ({CHECKS_OF_SQL.format(bronze=NEW_BRONZE_SQL, silver=NEW_SILVER_SQL, gold=OLD_GOLD_SQL)})
UNION ALL SELECT 'gold', check_no, observed, passed
FROM ({CHECKS_OF_SQL.format(bronze=NEW_BRONZE_SQL, silver=NEW_SILVER_SQL, gold=NEW_GOLD_SQL)})
"""


def medallion_atomic_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot month-partitioned silver and gold after an interrupted replacement and after a successful retry.

    The interruption occurs after the new rows are written. Readers still see all old rows and the old table comment.
    """

    def interrupt_replace(staged_df: DataFrame) -> None:
        raise InterruptedError

    job = Sandbox.open(spark).job(by_month=True)
    job.silver.declared_as(comment="previous extract").replace(
        to_silver(inputs.bronze(spark, data_dir, PREVIOUS_EXTRACT))
    )
    job.gold.declared_as(comment="previous extract").replace(to_gold(job.silver.read()))
    layer_specs = {
        "silver": (lambda: to_silver(inputs.bronze(spark, data_dir)), "net_amount"),
        "gold": (lambda: to_gold(job.silver.read()), "total_net_revenue"),
    }
    metrics_by_layer = {}
    for layer, (build_layer, revenue_column) in layer_specs.items():
        table = job.layers[layer].declared_as(comment="newest extract")
        snapshots = {}
        for phase, audit in (("stopped", interrupt_replace), ("finished", None)):
            with suppress(InterruptedError):
                table.replace(build_layer(), audit=audit)
            snapshots[phase] = _snapshot_monthly_metrics(table, revenue_column)
        metrics_by_layer[layer] = union_with_label(snapshots, "moment")
    return union_with_label(metrics_by_layer, "layer")


def _snapshot_monthly_metrics(table: Table, revenue: str) -> DataFrame:
    comment, _ = describe_table(table.spark, table.name)
    grouped_by_month = table.read().groupBy(
        month_start("order_date").alias("order_month")
    )
    metrics_df = grouped_by_month.agg(
        F.count("*").alias("row_count"),
        F.sum(revenue).cast(MONEY_TYPE).alias("net_revenue"),
    )
    return materialize(metrics_df.withColumn("table_comment", F.lit(comment)))


MONTHS_OF_SQL = """
SELECT layer, '{moment}' AS moment, date_trunc('month', order_date)::DATE AS order_month, count(*) AS row_count,
       sum(net_amount) AS net_revenue, '{comment}' AS table_comment
FROM (
    SELECT 'silver' AS layer, order_date, net_amount FROM ({silver})
    UNION ALL SELECT 'gold', order_date, total_net_revenue FROM ({gold})
)
GROUP BY ALL
"""
MEDALLION_ATOMIC_REPLACE_SQL = f"""
{MONTHS_OF_SQL.format(moment="stopped", comment="previous extract", silver=PREVIOUS_SILVER_SQL, gold=PREVIOUS_GOLD_SQL)}
UNION ALL
{MONTHS_OF_SQL.format(moment="finished", comment="newest extract", silver=SILVER_SQL, gold=GOLD_SQL)}
"""

# Two provisioned targets, each mapped to the extract in its bronze table, plus two deliberately misspelled targets.
TARGETS = {
    Environment("staging", "retail"): PREVIOUS_EXTRACT,
    Environment("live", "retail"): LATEST_EXTRACT,
}
RUN_TARGETS = (*TARGETS, Environment("lvie", "retail"), Environment("live", "retial"))

CURRENT_TOTALS = """
SELECT (SELECT count(*) FROM bronze_sales_transactions), (SELECT count(*) FROM silver_sales_transactions),
       count(*), coalesce(sum(total_net_revenue), 0)
FROM gold_sales_summary
"""
TARGET_SCHEMA = (
    "run_no int, target_found boolean, bronze_rows bigint, silver_rows bigint, gold_rows bigint, "
    "net_revenue decimal(38,2), failed_check int"
)


def medallion_use_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switch the current schema to each target, run the stages after bronze and return the table totals.

    All table names are unqualified. A missing target fails its own run and is not created.
    """
    warehouse = Sandbox.open(spark).warehouse
    failed_checks = {}
    for target, extract in TARGETS.items():
        MedallionJob(warehouse.schema(target)).bronze.replace(
            inputs.bronze(spark, data_dir, extract)
        )
    for target in RUN_TARGETS:
        try:
            with warehouse.existing_schema(target).use() as schema:
                failed_checks[target] = (
                    MedallionJob(schema)
                    .run(["silver", "gold", "validate"])
                    .failed_check
                )
        except CheckFailed as error:
            failed_checks[target] = error.verdict.failed_check
        except TargetNotFoundError as error:
            log.error("%s", error)

    def summarize_target(target: Environment) -> tuple:
        if target not in failed_checks:
            return False, *[None] * 5
        with warehouse.existing_schema(target).use():
            return True, *spark.sql(CURRENT_TOTALS).first(), failed_checks[target]

    return create_local_df(
        spark,
        [
            (run_no, *summarize_target(target))
            for run_no, target in enumerate(RUN_TARGETS, start=1)
        ],
        TARGET_SCHEMA,
    )


TARGET_OF_SQL = f"""
SELECT {{run_no}} AS run_no, true AS target_found, (SELECT count(*) FROM {{bronze}}) AS bronze_rows,
       (SELECT count(*) FROM ({{silver}})) AS silver_rows, count(*) AS gold_rows,
       coalesce(sum(total_net_revenue), 0) AS net_revenue,
       (SELECT min(check_no) FROM ({CHECKS_OF_SQL}) WHERE NOT passed) AS failed_check
FROM ({{gold}})
"""
MEDALLION_USE_CATALOG_SQL = f"""
{TARGET_OF_SQL.format(run_no=1, bronze=PREVIOUS_EXTRACT.name, silver=PREVIOUS_SILVER_SQL, gold=PREVIOUS_GOLD_SQL)}
UNION ALL {TARGET_OF_SQL.format(run_no=2, bronze=LATEST_EXTRACT.name, silver=SILVER_SQL, gold=GOLD_SQL)}
UNION ALL SELECT unnest([3, 4]), false, NULL, NULL, NULL, NULL, NULL
"""

OUTCOME_SCHEMA = (
    "env_name string, catalog_name string, schema_name string, volume_path string, bronze_rows bigint, "
    "silver_rows bigint, gold_rows bigint, net_revenue decimal(38,2), failed_check int"
)


def medallion_per_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job in every environment, each with its own settings, landing folder, tables and validation result."""
    sandbox = Sandbox.open(spark)
    # Safe to collect: one configuration row per environment, regardless of sales volume.
    deployments = JOB_ENVIRONMENTS.scan(spark, data_dir).collect()
    settings = {
        row.env_name: _try_resolve_environment(sandbox, index, row)
        for index, row in enumerate(deployments)
    }
    environments = {name: env for name, env in settings.items() if env is not None}
    volume_dirs = _restore_volumes(
        sandbox, data_dir, sorted({env.volume_path for env in environments.values()})
    )

    def create_job(environment: Environment) -> MedallionJob:
        return MedallionJob(
            sandbox.warehouse.schema(environment),
            volume_dirs[environment.volume_path],
            LandingMode.FOLDER,
        )

    job_factories = {
        name: partial(create_job, environment)
        for name, environment in environments.items()
    }
    rows = [(name, *[None] * 8) for name in settings.keys() - job_factories.keys()]
    for name, result in run_environments(spark, job_factories).items():
        metrics = (
            result.bronze_rows,
            result.silver_rows,
            result.gold_rows,
            result.net_revenue,
        )
        rows.append((name, *astuple(environments[name]), *metrics, result.failed_check))
    return create_local_df(spark, sorted(rows), OUTCOME_SCHEMA)


def _restore_volumes(
    sandbox: Sandbox, data_dir: str, volume_paths: list[str]
) -> dict[str, str]:
    """Restore each volume's archived files to a sandbox directory and return the directories by volume path."""
    if not volume_paths:
        return {}
    root = f"{sandbox.folder}/volumes"
    volume_ids = F.array(
        *(
            F.when(F.col("file_path").startswith(f"{path}/"), i)
            for i, path in enumerate(volume_paths)
        )
    )
    archive_df = LANDING_FILES.scan(sandbox.spark, data_dir).withColumn(
        "volume", F.explode(F.array_compact(volume_ids))
    )
    restore_files(archive_df, root, "volume")
    volume_dirs = {path: f"{root}/volume={i}" for i, path in enumerate(volume_paths)}
    for volume_dir in volume_dirs.values():
        files.make_folder(sandbox.spark, volume_dir)
    return volume_dirs


def _try_resolve_environment(
    sandbox: Sandbox, number: int, deployment: Row
) -> Environment | None:
    settings_file = f"{sandbox.folder}/settings/{number}.json"
    files.write_text(sandbox.spark, settings_file, deployment.config_json)
    parameters = {
        name: deployment[f"param_{name}"]
        for name in ("catalog", "schema", "volume_path")
    }
    try:
        return resolve_environment(sandbox.spark, parameters, settings_file)
    except SettingsError as error:
        log.warning("Environment %s is not run. %s", deployment.env_name, error)
        return None


MEDALLION_PER_ENVIRONMENT_SQL = rf"""
WITH given AS (
    SELECT *, if(json_valid(config_json), config_json, NULL) AS config,
           regexp_matches(param_catalog, '[^\s\v\pZ]') AND param_schema || param_volume_path IS NOT NULL AS complete
    FROM job_environments
), settings AS (
    SELECT env_name,
           CASE WHEN complete THEN [param_catalog, param_schema, param_volume_path]
                WHEN json_type(config, ['$.catalog', '$.schema', '$.volume_path']) = ['VARCHAR', 'VARCHAR', 'VARCHAR']
                THEN json_extract_string(config, ['$.catalog', '$.schema', '$.volume_path']) END AS chosen
    FROM given
), runs AS (
    SELECT env_name, count(file_path) AS bronze_rows,
           count(DISTINCT (order_date, region, category)) FILTER (order_status = 'COMPLETED') AS gold_rows,
           coalesce(sum(net_amount) FILTER (order_status = 'COMPLETED'), 0) AS net_revenue,
           3 * count(file_path) - count(order_id) - count(order_date) - count(net_amount) AS nulls
    FROM settings LEFT JOIN ({FOLDER_SILVER_SQL}) ON starts_with(file_path, chosen[3] || '/')
    WHERE chosen IS NOT NULL GROUP BY ALL
)
SELECT env_name, chosen[1] AS catalog_name, chosen[2] AS schema_name, chosen[3] AS volume_path,
       bronze_rows, bronze_rows AS silver_rows, gold_rows, net_revenue,
       CASE WHEN bronze_rows = 0 THEN 1 WHEN nulls > 0 THEN 3 WHEN gold_rows = 0 THEN 4 END AS failed_check
FROM settings LEFT JOIN runs USING (env_name)
"""
