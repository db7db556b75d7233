"""End-to-end CLI tests, from landing files to printed reports."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from random import Random

import pytest

from oreline.cli import main
from oreline.plans.medallion import EXTRACT_NAME, MedallionJob
from oreline.report_menu import INSPECTIONS, REPORTS, ReportSources
from oreline.sales.tables import DELETION_SCHEMA, DELIVERY_SCHEMA, RAW_COLUMNS
from oreline.settings import Environment
from oreline.sources.warehouse import Warehouse
from tests import awkward
from tests.compare import tuples
from tests.samples import (
    HEADER,
    timestamp_at,
    make_csv_line,
    make_deletion,
    make_delivery,
    write_file,
    write_parquet,
)


@pytest.fixture
def environment(tmp_path):
    return {
        "catalog": "cli",
        "schema": tmp_path.name,
        "volume_path": str(tmp_path / "landing"),
    }


@pytest.fixture
def oreline(spark, tmp_path, environment):
    """Return a CLI runner for an isolated test environment defined by a settings file."""
    settings_path = write_file(tmp_path / "settings.json", json.dumps(environment))

    def run_command(*args):
        return main(
            [
                *args,
                "--settings",
                settings_path,
                "--warehouse",
                str(tmp_path / "tables"),
            ],
            spark,
        )

    assert run_command("setup") == 0
    return run_command


@pytest.fixture
def select(spark, oreline, tmp_path_factory):
    """Return a function that runs a SQL statement through the CLI and returns the sorted rows."""

    def run_query(statement):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        assert oreline("sql", statement, "--output", output_path) == 0
        return sorted(tuples(spark.read.parquet(output_path)))

    return run_query


def write_landing_file(tmp_path, *lines):
    write_file(tmp_path / "landing" / EXTRACT_NAME, "\n".join([HEADER, *lines]))


def test_stages_run_individually_and_publish_queryable_tables(
    oreline, select, tmp_path, caplog
):
    write_landing_file(tmp_path, make_csv_line(), make_csv_line(region="South"))
    assert oreline("run", "--stages", "silver") == 1
    assert "has not been published" in caplog.text
    assert [
        oreline("run", "--stages", stage)
        for stage in ("bronze", "silver", "gold", "validate")
    ] == [0] * 4
    assert "Check 5 passed" in caplog.text
    assert select("SELECT region, total_net_revenue FROM gold_sales_summary") == [
        ("North", 18),
        ("South", 18),
    ]


def test_failed_check_exits_nonzero_after_printing_inspections(
    oreline, tmp_path, caplog, capsys
):
    write_landing_file(tmp_path, make_csv_line(order_id=""))
    assert oreline("run", "--inspect") == 1
    assert "Check 3 failed" in caplog.text
    stdout = capsys.readouterr().out
    assert all(
        f"{stage}: {name}\n+-" in stdout
        for stage, names in INSPECTIONS.items()
        for name in names
    )


def test_all_reports_run_against_an_environment(
    spark, oreline, environment, tmp_path, capsys
):
    write_file(
        tmp_path / "landing" / EXTRACT_NAME,
        awkward.csv_text(Random(1), RAW_COLUMNS, 60, dirt=0),
    )
    deliveries_path = write_parquet(
        tmp_path / "load.parquet", awkward.deliveries(Random(1), 30), DELIVERY_SCHEMA
    )
    assert oreline("run", "--dashboard") == 0
    assert oreline("report", "restatement", "--deliveries", deliveries_path) == 1
    assert (
        oreline(
            "report",
            "restatement",
            "--deliveries",
            deliveries_path,
            "--cutoff",
            "2025-02-01",
        )
        == 0
    )
    assert "restated_by" in capsys.readouterr().out

    schema = Warehouse(spark, str(tmp_path / "tables")).schema(
        Environment(**environment)
    )
    sources = ReportSources(
        MedallionJob(schema, environment["volume_path"]),
        [deliveries_path],
        date(2024, 12, 1),
    )
    with ThreadPoolExecutor(5) as pool:
        row_counts = dict(
            zip(
                REPORTS,
                pool.map(lambda report: len(tuples(report(sources))), REPORTS.values()),
                strict=True,
            )
        )
    anomaly_reports = [
        "extract-changes",
        "header-drift",
        "rescued-rows",
        "resent-files",
        "stale-cells",
        "domain-violations",
    ]
    assert [row_counts[name] for name in anomaly_reports] == [0] * len(anomaly_reports)
    assert (
        row_counts["deduplicated"] < row_counts["recomputed-amounts"] == 60
    ) and row_counts["file-lineage"] == 1


def test_deliveries_are_merged_and_streamed(oreline, select, tmp_path):
    write_landing_file(tmp_path, make_csv_line())
    write_parquet(
        tmp_path / "inbox" / "load.parquet",
        [make_delivery(1, timestamp_at(0), quantity="5")],
        DELIVERY_SCHEMA,
    )
    inbox_dir = str(tmp_path / "inbox")
    commands = [
        ["run"],
        ["load-current"],
        ["merge", inbox_dir],
        ["stream", "order-state", "--inbox", inbox_dir],
    ]
    assert [oreline(*command) for command in commands] == [0] * len(commands)
    assert select("SELECT total_units_sold FROM gold_sales_current") == [(5,)]
    assert select(
        "SELECT net_amount, is_current FROM order_state JOIN order_status_history USING (order_id)"
    ) == [(45, True)]
    deletions_path = write_parquet(
        tmp_path / "gone.parquet", [make_deletion(1, timestamp_at(0))], DELETION_SCHEMA
    )
    assert oreline("merge", "--deletions", deletions_path) == 0
    assert select("SELECT order_id FROM silver_sales_current") == []


def test_backfill_supersedes_previous_gold_data(oreline, select, tmp_path, capsys):
    write_landing_file(
        tmp_path, make_csv_line(), make_csv_line(order_date="2024-03-06")
    )
    assert oreline("run") == 0
    write_landing_file(tmp_path, make_csv_line(quantity="9"))
    assert oreline("run", "--stages", "bronze", "silver") == 0
    assert oreline("backfill", "--first", "2024-03-05", "--last", "2024-03-05") == 0
    assert select(
        "SELECT day(order_date), total_units_sold FROM gold_sales_summary"
    ) == [(5, 9), (6, 2)]
    assert oreline("superseded") == 0
    assert len(capsys.readouterr().out.splitlines()) == 3


def test_subsequent_commands_detect_monthly_partitioning(oreline, select, tmp_path):
    write_landing_file(
        tmp_path, make_csv_line(), make_csv_line(order_date="2024-04-06")
    )
    assert oreline("run", "--by-month") == 0
    write_landing_file(tmp_path, make_csv_line(quantity="9"))
    assert oreline("run", "--stages", "bronze", "silver") == 0
    assert oreline("backfill", "--first", "2024-03-01", "--last", "2024-03-31") == 0
    assert select("SELECT order_month FROM silver_sales_transactions") == [("2024-03",)]
    assert select("SELECT order_month, total_units_sold FROM gold_sales_summary") == [
        ("2024-03", 9),
        ("2024-04", 2),
    ]


def test_run_fails_on_unknown_catalog(oreline, environment, tmp_path, caplog):
    write_landing_file(tmp_path, make_csv_line())
    assert (
        oreline(
            "run",
            "--catalog",
            "cil",
            "--schema",
            environment["schema"],
            "--volume-path",
            "/",
        )
        == 1
    )
    assert (
        "There is no catalog cil" in caplog.text
        and len(list((tmp_path / "tables").iterdir())) == 1
    )


def test_run_all_reports_failed_environments(
    spark, select, environment, tmp_path, caplog
):
    write_landing_file(tmp_path, make_csv_line())
    valid_config = write_file(tmp_path / "sound.json", json.dumps(environment))
    malformed_config = write_file(tmp_path / "bad.json", "{")
    missing_volume_config = write_file(
        tmp_path / "empty.json", json.dumps(environment | {"volume_path": "/none"})
    )
    options = ["--landing", "folder", "--warehouse", str(tmp_path / "tables")]
    assert (
        main(
            [
                "run-all",
                malformed_config,
                valid_config,
                missing_volume_config,
                *options,
            ],
            spark,
        )
        == 1
    )
    assert (
        caplog.messages[-1]
        == f"The job failed for {malformed_config}, {missing_volume_config}"
    )
    assert select("SELECT total_transactions FROM gold_sales_summary") == [(1,)]
