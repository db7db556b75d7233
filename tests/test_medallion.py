"""Tests for the daily job's stages, restarts, bad-row policies and backfills. The bad rows are synthetic."""

from __future__ import annotations

import dataclasses
from datetime import date

import pytest

from oreline.errors import JobError
from oreline.operators.checks import CheckFailed
from oreline.plans.backfill import backfill_gold
from oreline.plans.gates import UnparseableValuesError
from oreline.plans.medallion import STAGES, BadRowPolicy
from oreline.plans.run_log import run_and_log, read_run_history
from oreline.plans.star_schema import DIMENSIONS, refresh_star
from oreline.queries.layers import layer_data_dictionary
from oreline.queries.runs import medallion_restart
from oreline.sales.layers import to_gold
from oreline.sales.tables import BRONZE, EXTRACT_SCHEMA, GOLD, SILVER
from oreline.sources.lineage import INGESTED_AT, RESCUED, SOURCE_FILE
from tests.compare import assert_same_rows, records, tuples
from tests.samples import make_raw_df, make_sale, make_silver_df, write_parquet


@pytest.fixture
def land(spark, sandbox):
    """Return a factory that lands rows as a new extract and builds a job to load them into the sandbox tables."""
    volumes = iter("abcdef")
    return lambda *rows, **options: dataclasses.replace(
        sandbox.land_extract(make_raw_df(spark, rows).coalesce(1), next(volumes)),
        **options,
    )


def get_files_by_layer(job):
    return {name: set(table.read().inputFiles()) for name, table in job.layers.items()}


def test_run_overwrites_all_layers_and_propagates_lineage(land):
    land(make_sale(region="Gone"), make_sale()).run()
    job = land(make_sale(), make_sale(order_status="Pending"))
    inspected_stages = []
    check_results = job.run(inspect=inspected_stages.append)
    assert [result.observed for result in check_results.results] == [2, 2, 0, 1, 0]
    assert tuples(job.gold.read()) == [
        (date(2024, 3, 5), "North", "Books", 1, 2, 20, 18, 18)
    ]
    assert_same_rows(
        *(
            table.read().select(SOURCE_FILE, INGESTED_AT)
            for table in (job.silver, job.bronze)
        )
    )
    assert tuple(inspected_stages) == STAGES


def test_failed_check_leaves_tables_published(land):
    job = land(make_sale(order_date="N/A"))
    with pytest.raises(CheckFailed, match="Check 3"):
        job.run()
    assert tuples(job.gold.read().select("order_date", "total_net_revenue")) == [
        (None, 18)
    ]


def test_run_log_records_successful_and_failed_runs(land, schema):
    run_and_log(land(make_sale(), make_sale(), make_sale()), run_id="whole")
    with pytest.raises(CheckFailed):
        run_and_log(land(make_sale(order_status=None)), run_id="cut off")
    history_df = (
        read_run_history(schema)
        .filter("check_no IN (1, 4)")
        .select("run_id", "observed", "passed", "change")
    )
    assert tuples(history_df) == [
        ("cut off", 1, True, -2),
        ("cut off", 0, False, -1),
        ("whole", 3, True, None),
        ("whole", 1, True, None),
    ]


def test_dimension_surrogate_keys_are_stable_across_refreshes(spark, schema):
    for customers in (["m", "x"], ["x", "a", "x", None]):
        fact_table = refresh_star(
            schema,
            make_silver_df(spark, [make_sale(customer_id=name) for name in customers]),
        )
    dimension_df = (
        schema.table(DIMENSIONS["customer_id"])
        .read()
        .select("customer_key", "customer_id", "order_rows")
    )
    assert_same_rows(dimension_df, [(1, "m", 0), (2, "x", 2), (3, "a", 1)])
    assert_same_rows(
        fact_table.read().select("customer_key", "product_key"),
        [(2, 1), (3, 1), (2, 1), (None, 1)],
    )


def test_error_stops_downstream_stages(sandbox):
    job = sandbox.job()
    with pytest.raises(JobError, match="No extract"):
        job.run()
    assert not any(table.exists() for table in job.layers.values())
    with pytest.raises(ValueError, match="Unknown stages"):
        job.run(["platinum"])


def test_restart_resumes_from_first_incomplete_stage(land):
    land(make_sale()).run(run_id="monday")
    job = land(make_sale(), make_sale())
    initial_files = get_files_by_layer(job)
    job.run(["bronze"], run_id="tuesday")
    partial_run_files = get_files_by_layer(job)
    assert (
        [
            name
            for name in initial_files
            if partial_run_files[name] != initial_files[name]
        ]
        == job.finished_stages("tuesday")
        == ["bronze"]
    )
    with pytest.raises(CheckFailed, match="Check 2"):
        job.validate()

    job.run(run_id="tuesday")
    assert [
        name
        for name, files in get_files_by_layer(job).items()
        if files != partial_run_files[name]
    ] == ["silver", "gold"]


def test_restart_checks_reflect_table_state_after_each_stage(spark, tmp_path):
    latest_rows = [make_sale(order_id=None)] * 2 + [
        make_sale(region=None),
        dict.fromkeys(make_sale()),
    ]
    write_parquet(
        tmp_path / "sales_previous_extract.parquet", [make_sale()], EXTRACT_SCHEMA
    )
    write_parquet(tmp_path / "sales_transactions.parquet", latest_rows, EXTRACT_SCHEMA)
    expected = {
        "bronze": [(4, True), (1, False), (0, True), (1, True), (0, True)],
        "silver": [(4, True), (4, True), (5, False), (1, True), (36, False)],
        "gold": [(4, True), (4, True), (5, False), (2, True), (0, True)],
    }
    assert_same_rows(
        medallion_restart(spark, str(tmp_path)),
        [
            (stage, number, *check)
            for stage, checks in expected.items()
            for number, check in enumerate(checks, start=1)
        ],
    )


def test_new_source_columns_are_kept_only_in_bronze(spark, sandbox):
    job = sandbox.land_extract(
        make_raw_df(spark, [make_sale()]).selectExpr("'web' AS `sales channel`", "*")
    )
    job.run()
    assert tuples(job.bronze.read().select("order_id", "sales channel")) == [
        ("ORD-1", "web")
    ]
    assert job.silver.read().columns == SILVER.columns


def test_rejected_load_leaves_silver_unchanged(land):
    land(
        make_sale(order_id="earlier", customer_id=None), bad_rows=BadRowPolicy.REFUSE
    ).run()
    job = land(
        make_sale(quantity="3.0"),
        make_sale(quantity="two", unit_price="1e9"),
        bad_rows=BadRowPolicy.REFUSE,
    )
    with pytest.raises(
        UnparseableValuesError,
        match=r"quantity \(2, such as '3.0'\); unit_price \(1, such as '1e9'\)",
    ):
        job.run()
    assert tuples(job.silver.read().select("order_id")) == [("earlier",)]


def test_quarantine_preserves_raw_values_without_failing_run(land):
    job = land(
        make_sale(),
        make_sale(quantity=" -1"),
        make_sale(order_id=None, quantity="two"),
        bad_rows=BadRowPolicy.QUARANTINE,
    )
    job.run()
    assert_same_rows(
        job.quarantine.read().select("quantity", "reasons"),
        [
            (" -1", "invalid_quantity,negative_net_amount"),
            ("two", "null_order_id,null_net_amount"),
        ],
    )
    assert tuples(job.gold.read().select("total_net_revenue")) == [(18,)]


def test_repairs_apply_to_silver_but_not_bronze(land):
    malformed = make_sale(
        quantity="2.0",
        unit_price="$10",
        discount_pct="10%",
        region="NORTH",
        order_status="Complete",
    )
    job = land(make_sale(), malformed, repair=True, bad_rows=BadRowPolicy.REFUSE)
    job.run()
    assert tuples(job.gold.read().select("region", "total_net_revenue")) == [
        ("North", 36)
    ]
    assert job.bronze.read().filter("unit_price = '$10'").count() == 1


@pytest.mark.parametrize("by_month", [False, True])
def test_backfill_overwrites_only_requested_date_range(spark, sandbox, by_month):
    def make_daily_sales_df(days, quantity):
        return make_silver_df(
            spark, [make_sale(order_date=day, quantity=quantity) for day in days]
        )

    gold = sandbox.job(by_month=by_month).gold
    gold.replace(
        to_gold(
            make_daily_sales_df(
                ["2024-01-14", "2024-01-15", "2024-02-10", "2024-03-02", None], "1"
            )
        )
    )
    for _ in range(2):
        latest_df = make_daily_sales_df(
            ["2024-01-14", "2024-01-15", "2024-03-01", "2024-03-02", None], "7"
        )
        backfill_gold(gold, latest_df, date(2024, 1, 15), date(2024, 3, 1))
        assert_same_rows(
            gold.read().selectExpr("string(order_date)", "total_units_sold"),
            [
                ("2024-01-14", 1),
                ("2024-01-15", 7),
                ("2024-03-01", 7),
                ("2024-03-02", 1),
                (None, 1),
            ],
        )
    with pytest.raises(ValueError, match="before it starts"):
        backfill_gold(gold, latest_df, date(2024, 2, 1), date(2024, 1, 1))


def test_data_dictionary_covers_all_columns(spark, data_root):
    entries = records(layer_data_dictionary(spark, str(data_root / "sf0.001")))
    assert len(entries) == 37
    assert [entry["column_name"] for entry in entries if not entry["has_comment"]] == [
        RESCUED
    ]
    assert [tuple(entry.values()) for entry in entries] == [
        (
            layer,
            field.name,
            position,
            field.type,
            field.comment is not None,
            field.comment,
            spec.comment,
        )
        for layer, spec in (("bronze", BRONZE), ("silver", SILVER), ("gold", GOLD))
        for position, field in enumerate(spec.fields, start=1)
    ]
