"""Tests for job settings resolution and environment isolation."""

from __future__ import annotations

import json
from functools import partial

import pytest

from oreline.plans.environments import RunResult, run_environments
from oreline.plans.medallion import EXTRACT_NAME, MedallionJob
from oreline.settings import Environment, SettingsError, resolve_environment
from oreline.sources.warehouse import TargetNotFoundError, Warehouse, flat_name
from tests.samples import HEADER, make_csv_line, write_file

PARAMETERS = {"catalog": "prd", "schema": "retail", "volume_path": "/prd"}
FILE_PARAMETERS = {"catalog": "dev", "schema": "trial", "volume_path": "/dev"}


@pytest.fixture
def settings_file(tmp_path):
    return write_file(tmp_path / "settings.json", json.dumps(FILE_PARAMETERS))


def test_complete_parameters_override_settings_file(spark, settings_file):
    assert resolve_environment(spark, PARAMETERS, settings_file) == Environment(
        **PARAMETERS
    )


@pytest.mark.parametrize(
    "flaw",
    [{"catalog": " \t"}, {"catalog": None}, {"schema": None}, {"volume_path": None}],
)
def test_all_settings_fall_back_to_file_if_any_parameter_is_invalid(
    spark, settings_file, flaw
):
    assert resolve_environment(spark, PARAMETERS | flaw, settings_file) == Environment(
        **FILE_PARAMETERS
    )


def test_volume_is_optional_for_downstream_stages(spark, settings_file):
    environment = resolve_environment(
        spark, PARAMETERS | {"volume_path": None}, settings_file, needs_volume=False
    )
    assert environment == Environment("prd", "retail")


@pytest.mark.parametrize(
    "text",
    [
        "",
        "{catalog",
        "[]",
        '{"catalog": "dev"}',
        json.dumps(FILE_PARAMETERS | {"schema": 1}),
    ],
)
def test_invalid_settings_file_raises(spark, tmp_path, text):
    with pytest.raises(SettingsError):
        resolve_environment(spark, {}, write_file(tmp_path / "settings.json", text))


def test_resolve_environment_raises_without_parameters_or_file(spark):
    with pytest.raises(SettingsError, match="no settings file"):
        resolve_environment(spark, {})


def test_flat_schema_names_are_unique_per_environment():
    pairs = [
        ("a", "b_c"),
        ("a_b", "c"),
        ("a_", "b"),
        ("a", "_b"),
        ("a__b", "c"),
        ("a", "b__c"),
        ("..", "/"),
        ("", ""),
    ]
    names = {flat_name(Environment(*pair)) for pair in pairs}
    assert len(names) == len(pairs) and all(name.isidentifier() for name in names)


def test_catalog_falls_back_only_when_missing_from_session(spark, tmp_path, caplog):
    warehouse = Warehouse(spark, str(tmp_path))
    assert (
        warehouse.schema(Environment("spark_catalog", "shop")).namespace
        == "`spark_catalog`.`shop`"
    )
    assert (
        warehouse.schema(Environment("elsewhere", "shop")).namespace
        == "`spark_catalog`.`elsewhere__shop`"
    )
    (warning,) = caplog.messages
    assert (
        warning
        == "The session has no catalog elsewhere; `spark_catalog`.`elsewhere__shop` stands in for it"
    )


def test_missing_target_is_reported_and_not_created(spark, sandbox):
    sandbox.warehouse.schema(Environment("live", "retail"))
    for target, message in [
        (("lvie", "retail"), "no catalog lvie"),
        (("live", "retial"), "no schema retial"),
    ]:
        with pytest.raises(TargetNotFoundError, match=message):
            sandbox.warehouse.existing_schema(Environment(*target))
    assert spark.sql(f"SHOW SCHEMAS LIKE '{sandbox.warehouse.prefix}*'").count() == 1


def test_previous_schema_is_restored_after_failure(spark, schema):
    with pytest.raises(InterruptedError), schema.use() as current_schema:
        assert spark.catalog.currentDatabase() == schema.name
        assert MedallionJob(current_schema).gold.name == "`gold_sales_summary`"
        raise InterruptedError
    assert spark.catalog.currentDatabase() == "default"


def test_environment_failures_are_isolated(sandbox, tmp_path):
    write_file(
        tmp_path / "sound" / EXTRACT_NAME,
        f"{HEADER}\n{make_csv_line()}\n{make_csv_line()}",
    )
    write_file(
        tmp_path / "undated" / EXTRACT_NAME, f"{HEADER}\n{make_csv_line(order_date='')}"
    )
    jobs = {
        name: partial(
            MedallionJob,
            sandbox.warehouse.schema(Environment(name, "retail")),
            str(tmp_path / name),
        )
        for name in ("missing", "sound", "undated")
    }
    results = run_environments(sandbox.spark, jobs)
    assert results["sound"] == RunResult(2, 2, 1, 36)
    assert results["undated"] == RunResult(1, 1, 1, 18, failed_check=3)
    assert "No extract" in results["missing"].error
    assert [name for name, result in results.items() if result.succeeded] == ["sound"]

    failing_job = partial(
        MedallionJob, jobs["sound"]().schema, str(tmp_path / "missing")
    )
    (result,) = run_environments(sandbox.spark, {"sound": failing_job}).values()
    assert result == RunResult(
        0, 0, 0, 0, failed_check=1, error=results["missing"].error
    )
