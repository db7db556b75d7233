"""Tests for physical plan properties that drive cost at scale: pruning, pushdown, shuffles and broadcasts."""

from __future__ import annotations

import re
from datetime import date

import pytest

from oreline.operators.duplicates import greatest_per_key
from oreline.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    prepare_lookup,
    filter_by_keys,
)
from oreline.plans.backfill import filter_by_order_date
from oreline.plans.current_sales import GOLD_INPUTS, CurrentSales
from oreline.plans.gates import split_valid_invalid
from oreline.plans.order_history import StatusHistory
from oreline.queries import inputs, runs
from oreline.queries.layers import create_job_with_bronze
from oreline.reports import silver_quality
from oreline.reports.sales_reports import top_products
from oreline.sales.layers import to_gold, to_silver
from oreline.sales.repairs import apply_repairs
from oreline.scratch import materialize
from oreline.session import temporary_conf
from oreline.sources.keyed import KeyedTable
from oreline.sources.layout import Field, TableSpec
from oreline.streaming.layers import STREAMED_SILVER
from oreline.streaming.overdue import OverdueOrderMonitor
from oreline.streaming.redeliveries import SeenRecords
from tests.compare import assert_same_rows
from tests.samples import (
    LARGE_DATA_SETTINGS,
    timestamp_at,
    make_delivery,
    make_delivery_df,
    make_sale,
    make_silver_df,
)

# Adaptive Query Execution (AQE) skew thresholds, scaled down to kilobytes.
SMALL_SKEW_SETTINGS = LARGE_DATA_SETTINGS | {
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="simple"):
        with temporary_conf(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
        ):
            df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def job(spark, data_root):
    medallion_job = create_job_with_bronze(spark, str(data_root / "sf0.001"))
    medallion_job.run(["silver", "gold"])
    return medallion_job


@pytest.fixture
def skewed(spark):
    return spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "xxhash64(id) AS value"
    )


def test_silver_plan_has_no_shuffles_or_python_udfs(job, plan):
    assert not re.search("Exchange|Python|Arrow", plan(to_silver(job.bronze.read())))


def test_silver_codegen_stays_below_jit_method_size_limit(job, plan):
    # The JVM interprets methods over 8,000 bytes instead of JIT-compiling them, which is many times slower.
    for bronze_df in (job.bronze.read(), apply_repairs(job.bronze.read())):
        for df in (to_silver(bronze_df), *split_valid_invalid(bronze_df)):
            assert (
                0
                < max(
                    map(
                        int, re.findall(r"maxMethodCodeSize:(\d+)", plan(df, "codegen"))
                    )
                )
                < 8000
            )


def test_gold_uses_column_pruning_pushdown_and_partial_aggregation(job, plan):
    plan_text = plan(to_gold(job.silver.read()))
    columns = re.findall(r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan_text)[1])
    assert columns == [
        "order_date",
        "category",
        "quantity",
        "region",
        "order_status",
        "gross_amount",
        "net_amount",
    ]
    assert "EqualTo(order_status,COMPLETED)" in plan_text
    assert plan_text.count("Exchange") == 1 and plan_text.index(
        "Exchange"
    ) < plan_text.index("partial_sum")


def test_checks_scan_each_table_once(job, plan):
    assert plan(job.checks()).count("FileScan") == 3


def test_restart_checks_scan_each_table_version_once(
    spark, data_root, plan, monkeypatch
):
    executed_plans = []

    def materialize_spy(df):
        result = materialize(df)
        executed_plans.append(plan(df).partition("== Initial Plan ==")[0])
        return result

    monkeypatch.setattr(runs, "materialize", materialize_spy)
    assert runs.medallion_restart(spark, str(data_root / "sf0.001")).count() == 15
    scanned_layers = re.findall(
        r"FileScan parquet \S*\.(bronze|silver|gold)_", "".join(executed_plans)
    )
    assert sorted(scanned_layers) == ["bronze", "gold", "gold", "silver", "silver"]


def test_top_products_applies_group_limit_before_shuffle(spark, data_root, plan):
    silver_df = inputs.silver(spark, str(data_root / "sf0.001"))
    assert re.search("WindowGroupLimit .* Partial", plan(top_products(silver_df)))


@pytest.mark.parametrize(
    ("length", "join"), [(10, "BroadcastHashJoin"), (2000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, plan, length, join):
    lookup_df = spark.range(10).selectExpr("id", f"repeat('x', {length}) AS text")
    with temporary_conf(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        assert join in plan(spark.range(100).join(prepare_lookup(lookup_df), "id"))


def test_skew_join_is_applied_even_when_followed_by_aggregation(spark, skewed, plan):
    with temporary_conf(spark, SMALL_SKEW_SETTINGS):
        agg_df = (
            filter_by_keys(skewed, prepare_lookup(spark.range(-1, 3).toDF("key")))
            .groupBy("key")
            .agg({"value": "max"})
        )
        assert len(agg_df.collect()) == 3
        assert "skew=true" in plan(agg_df)


def test_skew_join_is_applied_when_reading_keyed_table(spark, schema, skewed, plan):
    spec = TableSpec(
        "values",
        "Values by key",
        (Field("key", "bigint"), Field("value", "bigint")),
        keys=("key",),
    )
    table = KeyedTable(schema, spec)
    table.replace(skewed)
    table.upsert(skewed.filter("key = 1"))
    with temporary_conf(spark, SMALL_SKEW_SETTINGS):
        df = table.read()
        assert len(df.collect()) == 60_000
        assert "skew=true" in plan(df)


def test_greatest_per_key_does_not_sort_input_splits(skewed, plan):
    operators = re.findall(
        r"Exchange|Sort |partial_max", plan(greatest_per_key(skewed, "key"))
    )
    assert operators == ["Sort ", "Exchange", "partial_max", "Sort ", "Exchange"]


def test_deduplicate_compares_only_rows_with_duplicate_order_ids(
    spark, any_size, monkeypatch
):
    compared_ids = []

    def greatest_per_key_spy(df, *args):
        compared_ids.extend(row.order_id for row in df.collect())
        return greatest_per_key(df, *args)

    monkeypatch.setattr(silver_quality, "greatest_per_key", greatest_per_key_spy)
    orders = [("a", "1"), ("a", "3"), ("A", "2"), (None, "4"), (None, "4")]
    deduped_df = silver_quality.deduplicate(
        make_silver_df(
            spark, [make_sale(order_id=key, quantity=n) for key, n in orders]
        )
    )
    assert compared_ids == ["a", "a"]
    assert_same_rows(
        deduped_df.select("order_id", "quantity", "source_rows"),
        [("a", 3, 2), ("A", 2, 1), (None, 4, 1), (None, 4, 1)],
    )


def detect_shuffled_scans(plan_text, table_name):
    """Return, for each scan of the table in the plan, whether its output is shuffled or sorted before any join."""
    nodes = [
        (re.search(r"[\w*]", line).start(), line)
        for line in plan_text.splitlines()
        if re.search(r"\w", line)
    ]
    shuffle_flags = []
    for index, (depth, line) in enumerate(nodes):
        if re.search(rf"FileScan parquet \S*\.{table_name}__", line):
            for ancestor_depth, ancestor in reversed(nodes[:index]):
                if ancestor_depth < depth:
                    depth = ancestor_depth
                    if operator_match := re.search(r"Join |Exchange |Sort ", ancestor):
                        shuffle_flags.append(operator_match[0] != "Join ")
                        break
    return shuffle_flags


def test_merge_and_read_avoid_shuffling_silver_and_gold_scans_only_new_revision(
    spark, schema, plan
):
    batch_df = make_delivery_df(spark, [make_delivery(1, timestamp_at(0))])
    with temporary_conf(spark, LARGE_DATA_SETTINGS):
        sales = CurrentSales(schema)
        sales.load_extract(
            make_silver_df(spark, [make_sale()] * 60)
            .coalesce(1)
            .checkpoint()
            .repartition(3)
        )
        sales.refresh_gold()
        sales.merge(batch_df)
        lookup_plan = plan(sales.silver.history_of(batch_df, GOLD_INPUTS))
        assert detect_shuffled_scans(lookup_plan, "silver_sales_current_revisions") == [
            False
        ]
        assert not re.search("Exchange|Sort", plan(sales.silver.read()))
        scans = [
            line
            for line in plan(sales.affected_cells()).splitlines()
            if ".silver_sales_current" in line
        ]
        assert scans and all(
            re.search(r"PartitionFilters: \[[^]]*revision#\d+L > 0", line)
            for line in scans
        )
        assert [
            count
            for _, count in sales.silver.stored.read([0])
            .groupBy("salt")
            .count()
            .collect()
        ] == [20] * 3


def test_merge_reads_batch_once_and_gold_scans_revision_once(spark, schema, plan):
    read_count = spark.sparkContext.accumulator(0)

    def count_read(record):
        read_count.add(1)
        return record

    batch_df = make_delivery_df(
        spark,
        [
            make_delivery(1, timestamp_at(0)),
            make_delivery(2, timestamp_at(1)),
            make_delivery(3, timestamp_at(0), order_id=None),
        ],
    )
    sales = CurrentSales(schema)
    sales.load_extract(make_silver_df(spark, [make_sale()]))
    sales.refresh_gold()
    sales.merge(batch_df.rdd.map(count_read).toDF(batch_df.schema))
    assert read_count.value == 3
    assert (
        len(
            re.findall(
                r"FileScan parquet \S*\.silver_sales_current",
                plan(sales.affected_cells()),
            )
        )
        == 1
    )


@pytest.mark.parametrize("shuffle_tasks", ["3", "5"])
def test_revision_write_shuffles_keys_once_and_rows_once(
    spark, schema, plan, monkeypatch, shuffle_tasks
):
    def arranged_spy(*args):
        written_dfs.append(original_arranged(*args))
        return written_dfs[-1]

    with temporary_conf(spark, LARGE_DATA_SETTINGS):
        sales = CurrentSales(schema)
        sales.load_extract(make_silver_df(spark, [make_sale()] * 2))
    written_dfs = []
    original_arranged = sales.silver.stored._arranged
    monkeypatch.setattr(sales.silver.stored, "_arranged", arranged_spy)
    with temporary_conf(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": shuffle_tasks}
    ):
        sales.merge(make_delivery_df(spark, [make_delivery(1, timestamp_at(0))]))
        operators = re.findall(
            r"Exchange|Sort |Window |Join |Scan ", plan(*written_dfs)
        )
    assert operators == [
        "Window ",
        "Sort ",
        "Exchange",
        "Scan ",
        "Join ",
        "Scan ",
        "Exchange",
        "Scan ",
    ]


def test_superseded_hot_key_rows_are_shuffled_by_only_one_merge(
    spark, schema, plan, monkeypatch
):
    def in_buckets_spy(df):
        assert detect_shuffled_scans(plan(df), "silver_sales_current_revisions") == [
            False,
            False,
        ]
        extract_row_counts.append(df.filter("record_id IS NULL").count())
        return original_in_buckets(df)

    with temporary_conf(spark, LARGE_DATA_SETTINGS):
        sales = CurrentSales(schema)
        sales.load_extract(make_silver_df(spark, [make_sale()] * 60))
        extract_row_counts = []
        original_in_buckets = sales.silver.stored.in_buckets
        monkeypatch.setattr(sales.silver.stored, "in_buckets", in_buckets_spy)
        for i in range(2):
            sales.merge(make_delivery_df(spark, [make_delivery(i, timestamp_at(i))]))
    assert extract_row_counts == [60, 0]


def test_batch_avoids_shuffling_logs_and_prunes_day_and_week_partitions(
    spark, schema, plan
):
    batch_df = make_delivery_df(spark, [make_delivery(1, timestamp_at(0))])
    with temporary_conf(spark, LARGE_DATA_SETTINGS):
        assert detect_shuffled_scans(
            plan(StatusHistory(schema).records_of(batch_df)), "order_status_log"
        ) == [False]
        dedup_plan = plan(SeenRecords(schema, STREAMED_SILVER).unseen(batch_df, 1))
        assert (
            re.search(r"PartitionFilters: \[[^]]*load_day#\d+ = 20089", dedup_plan)
            and "Arrow" not in dedup_plan
        )
        overdue_plan = plan(OverdueOrderMonitor(schema).verdicts(batch_df, {2870}))
        assert re.search(
            r"PartitionFilters: \[load_week#\d+ IN \(2870,2871\)", overdue_plan
        )
        assert detect_shuffled_scans(overdue_plan, "pending_weeks") == [False]


def test_backfill_prunes_silver_month_partitions(spark, sandbox, plan):
    sandbox.job(by_month=True).silver.replace(make_silver_df(spark, [make_sale()]))
    df = filter_by_order_date(
        sandbox.job().silver.scan(), date(2024, 2, 20), date(2024, 3, 5)
    )
    assert re.search(
        r"PartitionFilters: \[order_month#\d+ IN \(2024-02,2024-03\)", plan(df)
    )
