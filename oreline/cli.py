"""Run a job or report in an environment. A failed check, a refused load or bad settings give exit status 1."""

from __future__ import annotations

import dataclasses
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from oreline.errors import JobError
from oreline.plans.backfill import backfill_gold
from oreline.plans.compaction import MAX_FILE_ROWS, compact_batches
from oreline.plans.current_sales import CURRENT_GOLD, CURRENT_SILVER, CurrentSales
from oreline.plans.dashboard import refresh_buyer_sketches, refresh_dashboard
from oreline.plans.environments import run_environments
from oreline.plans.medallion import STAGES, BadRowPolicy, LandingMode, MedallionJob
from oreline.plans.order_history import STATUS_HISTORY, StatusHistory
from oreline.plans.run_log import run_and_log
from oreline.plans.star_schema import refresh_star
from oreline.report_menu import INSPECTIONS, LANDING_REPORTS, REPORTS, ReportSources
from oreline.sales.layers import to_silver
from oreline.sales.tables import DELETION_SCHEMA, DELIVERY_SCHEMA, EXTRACT_SCHEMA
from oreline.session import build_session, create_local_df
from oreline.settings import Environment, resolve_environment
from oreline.sources.keyed import KeyedTable, restore_views
from oreline.sources.merged import MergedTable
from oreline.sources.warehouse import Warehouse
from oreline.streaming.folded import AggregateTable
from oreline.streaming.layers import (
    DAILY_QUALITY,
    STREAMED_GOLD,
    STREAMED_SILVER,
    STREAMED_SILVER_ORDER,
    bronze_stream,
    gold_stream,
    quality_stream,
    silver_stream,
)
from oreline.streaming.order_state import ORDER_STATE, order_state_stream
from oreline.streaming.overdue import OVERDUE_ORDERS, overdue_stream
from oreline.streaming.returns import MATCHED_RETURNS, returns_stream
from oreline.streaming.runtime import create_file_stream_reader, read_text_stream

log = logging.getLogger("oreline")

# Stream name -> (stream builder, schema of its Parquet input). Bronze reads CSV files instead.
STREAMS = {
    "bronze": (bronze_stream, None),
    "silver": (silver_stream, DELIVERY_SCHEMA),
    "gold": (gold_stream, EXTRACT_SCHEMA),
    "quality": (quality_stream, DELIVERY_SCHEMA),
    "order-state": (order_state_stream, DELIVERY_SCHEMA),
    "overdue": (overdue_stream, DELIVERY_SCHEMA),
    "returns": (returns_stream, DELIVERY_SCHEMA),
}

# Views over incrementally updated tables, grouped by table class.
VIEWS = {
    MergedTable: (CURRENT_SILVER,),
    KeyedTable: (
        CURRENT_GOLD,
        STATUS_HISTORY,
        STREAMED_GOLD,
        OVERDUE_ORDERS,
        MATCHED_RETURNS,
    ),
    AggregateTable: (ORDER_STATE, DAILY_QUALITY),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the command in ``argv`` and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.action(spark or build_session(f"oreline {options.command}"), options)
    except JobError as error:
        log.error("%s", error)
        return 1
    return 0


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(
        spark, options.warehouse or spark.conf.get("spark.sql.warehouse.dir")
    )


def _setup(spark: SparkSession, options: Namespace) -> None:
    environment = resolve_environment(
        spark, vars(options), options.settings, needs_volume=False
    )
    log.info(
        "%s is set up", _get_warehouse(spark, options).schema(environment).namespace
    )


def _build_job(
    spark: SparkSession, options: Namespace, needs_volume: bool = False
) -> MedallionJob:
    environment = resolve_environment(
        spark, vars(options), options.settings, needs_volume=needs_volume
    )
    return _build_job_for_environment(spark, options, environment)


def _build_job_for_environment(
    spark: SparkSession, options: Namespace, environment: Environment
) -> MedallionJob:
    log.info("Working in %s", environment)
    schema = _get_warehouse(spark, options).existing_schema(environment)
    return MedallionJob(
        schema,
        environment.volume_path,
        options.landing,
        options.bad_rows,
        options.repair,
        options.by_month,
    )


def _run(spark: SparkSession, options: Namespace) -> None:
    job = _build_job(spark, options, needs_volume="bronze" in options.stages)

    def inspect_stage(stage: str) -> None:
        for name in INSPECTIONS[stage]:
            print(f"{stage}: {name}")
            REPORTS[name](ReportSources(job)).show(options.show, truncate=False)

    with job.schema.use() as current_schema:
        scoped_job = dataclasses.replace(job, schema=current_schema)
        run_and_log(
            scoped_job,
            options.stages,
            options.run_id,
            inspect_stage if options.inspect else None,
        )
    if options.dashboard:
        refresh_dashboard(job)
        refresh_buyer_sketches(job.schema, job.silver.read())
    if options.star:
        refresh_star(job.schema, job.silver.read())


def _run_all(spark: SparkSession, options: Namespace) -> None:
    def build_job_from_settings(path: str) -> MedallionJob:
        return _build_job_for_environment(
            spark, options, resolve_environment(spark, {}, path)
        )

    results = run_environments(
        spark,
        {
            path: partial(build_job_from_settings, path)
            for path in options.settings_files
        },
    )
    for path, result in results.items():
        log.info("%s: %s", path, result)
    if failed_paths := [
        path for path, result in results.items() if not result.succeeded
    ]:
        raise JobError(f"The job failed for {', '.join(failed_paths)}")


def _report(spark: SparkSession, options: Namespace) -> None:
    job = _build_job(spark, options, needs_volume=options.name in LANDING_REPORTS)
    _output_result(
        REPORTS[options.name](ReportSources(job, options.deliveries, options.cutoff)),
        options,
    )


def _sql(spark: SparkSession, options: Namespace) -> None:
    schema = _build_job(spark, options).schema
    schema.published_tables()
    for table_cls, specs in VIEWS.items():
        restore_views(schema, specs, table_cls)
    with schema.use():
        _output_result(spark.sql(options.statement), options)


def _output_result(result_df: DataFrame, options: Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=False)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    job = _build_job(spark, options)
    backfill_gold(job.gold, job.silver.scan(), options.first, options.last)


def _load_current(spark: SparkSession, options: Namespace) -> None:
    job = _build_job(spark, options)
    sales = CurrentSales(job.schema)
    sales.load_extract(job.silver.read())
    sales.refresh_gold()


def _merge(spark: SparkSession, options: Namespace) -> None:
    schema = _build_job(spark, options).schema
    sales = CurrentSales(schema)
    history = StatusHistory(schema)
    for path in options.deliveries:
        batch_df = spark.read.schema(DELIVERY_SCHEMA).parquet(path)
        sales.merge(batch_df)
        sales.refresh_gold()
        history.add(to_silver(batch_df))
    for path in options.deletions:
        sales.merge(
            create_local_df(spark, [], DELIVERY_SCHEMA),
            spark.read.schema(DELETION_SCHEMA).parquet(path),
        )
        sales.refresh_gold()
    log.info("%s", sales.reconcile().summary())


def _stream(spark: SparkSession, options: Namespace) -> None:
    build_stream, input_schema = STREAMS[options.name]
    source_df = (
        create_file_stream_reader(spark).schema(input_schema).parquet(options.inbox)
        if input_schema
        else read_text_stream(spark, options.inbox)
    )
    build_stream(source_df, _build_job(spark, options).schema).run(
        options.interval, inbox=options.inbox
    )


def _compact(spark: SparkSession, options: Namespace) -> None:
    compact_batches(
        _build_job(spark, options).schema.table(STREAMED_SILVER),
        STREAMED_SILVER_ORDER,
        options.max_rows,
    )


def _list_superseded_folders(spark: SparkSession, options: Namespace) -> None:
    for table in _build_job(spark, options).schema.published_tables():
        for folder in table.superseded_folders():
            print(folder)


def _build_parser() -> ArgumentParser:
    env_args = ArgumentParser(add_help=False)
    env_args.add_argument("--catalog", help="catalog of the environment")
    env_args.add_argument("--schema", help="schema of the environment")
    env_args.add_argument("--volume-path", help="folder in which CSV files land")
    env_args.add_argument(
        "--settings",
        help="JSON file that stands in for the three above if they are incomplete",
    )
    layer_args = ArgumentParser(add_help=False)
    layer_args.add_argument(
        "--warehouse", help="folder for table files (default: spark.sql.warehouse.dir)"
    )
    layer_args.add_argument(
        "--landing",
        type=LandingMode,
        choices=list(LandingMode),
        default="extract",
        help=LandingMode.__doc__,
    )
    layer_args.add_argument(
        "--bad-rows",
        type=BadRowPolicy,
        choices=list(BadRowPolicy),
        default="keep",
        help=BadRowPolicy.__doc__,
    )
    layer_args.add_argument(
        "--repair",
        action="store_true",
        help="respell values like $9.50 on their way to silver",
    )
    layer_args.add_argument(
        "--by-month",
        action=BooleanOptionalAction,
        help="store silver and gold by order month (default: as they are)",
    )
    display_args = ArgumentParser(add_help=False)
    display_args.add_argument(
        "--show", type=int, default=50, help="rows to print of a result"
    )
    output_args = ArgumentParser(add_help=False, parents=[env_args, display_args])
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )

    parser = ArgumentParser(prog="oreline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable[..., None], help_text: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=[*parents, layer_args]
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command(
        "setup",
        _setup,
        "create the environment's schema; all other commands need it to exist",
        env_args,
    )
    run = add_command(
        "run", _run, "run the daily job, or some of its stages", env_args, display_args
    )
    run.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    run.add_argument(
        "--run-id", help="name of the run; give it again to resume after a stop"
    )
    run.add_argument(
        "--inspect",
        action="store_true",
        help="print counts, samples and profiles at each stage",
    )
    run.add_argument(
        "--dashboard",
        action="store_true",
        help="refresh the dashboard's tables afterwards",
    )
    run.add_argument(
        "--star",
        action="store_true",
        help="refresh the fact and dimension tables afterwards",
    )
    run_all = add_command(
        "run-all", _run_all, "run the daily job in several environments at once"
    )
    run_all.add_argument(
        "settings_files", nargs="+", help="one JSON settings file per environment"
    )
    report = add_command(
        "report",
        _report,
        "read a report, or learn a model and give its results",
        output_args,
    )
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    report.add_argument(
        "--deliveries",
        nargs="+",
        default=(),
        help="Parquet files or folders of delivered records",
    )
    report.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="models learn from the days before this one",
    )
    add_command(
        "sql", _sql, "run a statement in the environment's schema", output_args
    ).add_argument("statement")
    backfill = add_command(
        "backfill",
        _backfill,
        "rebuild a range of days in gold from stored silver",
        env_args,
    )
    backfill.add_argument("--first", type=date.fromisoformat, required=True)
    backfill.add_argument("--last", type=date.fromisoformat, required=True)
    add_command(
        "load-current",
        _load_current,
        "start the mergeable silver and gold over from stored silver",
        env_args,
    )
    merge = add_command(
        "merge",
        _merge,
        "merge deliveries into them and into the status history",
        env_args,
    )
    merge.add_argument(
        "deliveries",
        nargs="*",
        help="Parquet files or folders, each merged as one batch",
    )
    merge.add_argument(
        "--deletions",
        nargs="+",
        default=(),
        help="the same for notices of deleted orders",
    )
    stream = add_command(
        "stream",
        _stream,
        "keep a table current from the files that arrive in a folder",
        env_args,
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox",
        required=True,
        help="the watched folder: CSV for bronze, else Parquet",
    )
    stream.add_argument(
        "--interval",
        help="like '5 minutes'; without it the stream catches up and stops",
    )
    compact = add_command(
        "compact",
        _compact,
        "rewrite the files of the stopped silver stream into few",
        env_args,
    )
    compact.add_argument(
        "--max-rows", type=int, default=MAX_FILE_ROWS, help="the most rows in one file"
    )
    add_command(
        "superseded",
        _list_superseded_folders,
        "list the table folders that are no longer read",
        env_args,
    )
    return parser
