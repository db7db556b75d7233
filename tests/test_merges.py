"""Tests for merging incremental deliveries into silver, gold and the status history."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from oreline.plans.current_sales import CurrentSales
from oreline.plans.order_history import StatusHistory
from oreline.queries.changes import silver_compact_files
from oreline.queries.streams import STREAM_SILVER_RECORDS_SQL
from oreline.sales.layers import to_gold, to_silver
from oreline.sales.tables import DELETION_SCHEMA, GOLD
from oreline.sources.tables import Table
from tests import awkward
from tests.compare import assert_matches_sql, assert_same_rows, tuples
from tests.samples import (
    timestamp_at,
    make_deletion,
    make_delivery,
    make_delivery_df,
    make_df,
    make_sale,
    make_silver_df,
)


def load_sales(spark, schema, rows):
    sales = CurrentSales(schema)
    sales.load_extract(make_silver_df(spark, rows).coalesce(2))
    sales.refresh_gold()
    return sales


def assert_gold_is_current(sales):
    assert_same_rows(
        sales.gold.read().select(GOLD.columns), to_gold(sales.silver.read())
    )


def test_merge_keeps_latest_record_per_order_with_out_of_order_batches(
    spark, schema, any_size
):
    rng = Random(11)
    extract, deliveries = [
        awkward.random_sale(rng) for _ in range(150)
    ], awkward.deliveries(rng, 120)
    deliveries += [
        make_delivery(1000 + i % 2, timestamp_at(0), order_id=None) for i in range(9)
    ]
    sales = load_sales(spark, schema, extract)
    for batch_index in (2, 0, 1, 2):
        sales.merge(make_delivery_df(spark, deliveries[batch_index::3]))
        sales.refresh_gold()

    sorted_records = sorted(
        deliveries, key=lambda record: (record["_ingested_at"], record["record_id"])
    )
    latest_ids = {
        record["order_id"]: record["record_id"]
        for record in sorted_records
        if record["order_id"] is not None
    }
    unchanged_rows = [
        (row["order_id"], None) for row in extract if row["order_id"] not in latest_ids
    ]
    assert_same_rows(
        sales.silver.read().select("order_id", "record_id"),
        [*latest_ids.items(), *unchanged_rows],
    )
    null_key_rows = {
        (record["record_id"],) for record in deliveries if record["order_id"] is None
    }
    assert null_key_rows and sorted(
        tuples(sales.quarantine.read().select("record_id"))
    ) == sorted(null_key_rows)
    assert_gold_is_current(sales)


def test_merge_quarantines_distinct_null_key_records_but_not_deletions(
    spark, schema, any_size
):
    # Synthetic records: exact duplicates, distinct records sharing an ID, and one with an all-null payload.
    null_key_rows = [
        make_delivery(1, timestamp_at(0), order_id=None, quantity=quantity)
        for quantity in ("2", " two", "", None)
    ]
    null_key_rows.append(dict.fromkeys(null_key_rows[0]) | {"record_id": 2})
    batch_df = make_delivery_df(
        spark, null_key_rows * 2 + [make_delivery(3, timestamp_at(0), order_id="")] * 2
    )
    sales = load_sales(spark, schema, [make_sale(order_id=None)] * 2)
    for _ in range(2):
        sales.merge(
            batch_df,
            make_df(spark, [make_deletion(1, timestamp_at(5), None)], DELETION_SCHEMA),
        )
    sales.refresh_gold()
    assert_same_rows(sales.quarantine.read(), make_delivery_df(spark, null_key_rows))
    assert_same_rows(
        sales.silver.read().select("order_id", "record_id"),
        [(None, None), (None, None), ("", 3)],
    )
    assert_gold_is_current(sales)


def test_gold_refresh_inserts_updates_and_deletes_aggregate_rows(spark, schema):
    regions = ["returned", "moved", "unpriced", "untouched", None]
    sales = load_sales(
        spark,
        schema,
        [make_sale(order_id=f"order {region}", region=region) for region in regions],
    )
    updates = [
        make_delivery(
            1,
            timestamp_at(0),
            order_id="order returned",
            region="returned",
            order_status="Returned",
        ),
        make_delivery(2, timestamp_at(0), order_id="order moved", region=None),
        make_delivery(
            3,
            timestamp_at(0),
            order_id="order unpriced",
            region="unpriced",
            unit_price=None,
        ),
        make_delivery(4, timestamp_at(0), order_id="order new", region="new"),
    ]
    sales.merge(make_delivery_df(spark, updates))
    sales.refresh_gold()
    assert_same_rows(
        sales.gold.read().select("region", "total_transactions", "total_net_revenue"),
        [(None, 2, 36), ("unpriced", 1, None), ("untouched", 1, 18), ("new", 1, 18)],
    )
    assert ("untouched",) not in tuples(sales.gold.stored.read([1]).select("region"))
    sales.reconcile()


def test_gold_refresh_applies_multiple_merges_even_after_compaction(
    spark, schema, any_size
):
    sales = load_sales(
        spark, schema, [make_sale(), make_sale(), make_sale(order_id="ORD-2")]
    )
    for i, order_id in enumerate(["ORD-1", "ORD-2", "ORD-1"]):
        sales.merge(
            make_delivery_df(
                spark,
                [make_delivery(i, timestamp_at(i), order_id=order_id, region=f"R{i}")],
            )
        )
    sales.refresh_gold()
    assert_same_rows(
        sales.gold.read().select("region", "total_transactions"), [("R1", 1), ("R2", 1)]
    )
    assert sales.gold.revisions() == ([0, 3] if sales.silver.remembers(0) else [3])


def test_tombstone_suppresses_older_records_but_not_newer_ones(spark, schema, any_size):
    def merge_and_read(records=(), deletions=()):
        sales.merge(
            make_delivery_df(spark, records), make_df(spark, deletions, DELETION_SCHEMA)
        )
        sales.refresh_gold()
        return sorted(
            tuples(sales.silver.read().selectExpr("ifnull(order_id, '')", "record_id"))
        )

    sales = load_sales(
        spark, schema, [make_sale()] * 9 + [make_sale(order_id=None, region="South")]
    )
    tombstones = [
        make_deletion(1, timestamp_at(5)),
        make_deletion(2, timestamp_at(5), None),
        make_deletion(3, timestamp_at(9), "ord-1"),
    ]
    assert merge_and_read(deletions=tombstones * 2) == [("", None)]
    assert tuples(sales.gold.read().select("region")) == [("South",)]
    assert merge_and_read(
        [make_delivery(1, timestamp_at(4))], [make_deletion(4, timestamp_at(1))]
    ) == [("", None)]
    assert merge_and_read([make_delivery(2, timestamp_at(5))]) == [("", None)]
    assert merge_and_read([make_delivery(3, timestamp_at(5, 1))], tombstones) == [
        ("", None),
        ("ORD-1", 3),
    ]
    assert_gold_is_current(sales)


def test_compaction_preserves_records_in_few_files_clustered_by_date(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    compacted_df = silver_compact_files(spark, data_dir, max_rows=100)
    assert_matches_sql(
        compacted_df.drop("data_file"), STREAM_SILVER_RECORDS_SQL, data_dir
    )
    day = F.expr("ifnull(string(order_date), '')")
    file_stats = sorted(
        tuples(
            compacted_df.groupBy("data_file")
            .agg(F.min(day), F.max(day), F.count("*"))
            .drop("data_file")
        )
    )
    assert all(previous[1] <= current[0] for previous, current in pairwise(file_stats))
    assert max(count for *_, count in file_stats) <= 100 and len(file_stats) <= 2 * -(
        -compacted_df.count() // 100
    )


def test_new_extract_overwrites_previous_merges(spark, schema):
    sales = load_sales(spark, schema, [make_sale()])
    for day, region in enumerate(["Monday", "Tuesday"]):
        sales.load_extract(make_silver_df(spark, [make_sale(region=region)]))
        sales.merge(
            make_delivery_df(
                spark,
                [make_delivery(day, timestamp_at(day), order_id=region, region=region)],
            )
        )
        sales.refresh_gold()
        assert tuples(sales.gold.read().select("region", "total_transactions")) == [
            (region, 2)
        ]


@pytest.mark.parametrize("stopped_table", ["silver", "gold"])
def test_interrupted_merge_can_be_retried(spark, schema, monkeypatch, stopped_table):
    sales = load_sales(spark, schema, [make_sale()])
    batch_df = make_delivery_df(
        spark,
        [
            make_delivery(1, timestamp_at(0), quantity="5"),
            make_delivery(2, timestamp_at(0), order_id=None),
        ],
    )
    original_publish = Table._publish

    def fail_before_publish(table, *args, **kwargs):
        if table.spec.name.startswith(stopped_table):
            raise InterruptedError
        original_publish(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", fail_before_publish)
        sales.merge(batch_df)
        sales.refresh_gold()
    assert tuples(sales.gold.read().select("total_units_sold")) == [(2,)]

    restarted = CurrentSales(schema)
    restarted.merge(batch_df)
    restarted.refresh_gold()
    assert tuples(
        restarted.gold.read().select("total_transactions", "total_units_sold")
    ) == [(1, 5)]
    assert restarted.quarantine.read().count() == 1


def test_late_arriving_record_is_inserted_into_status_history(spark, schema):
    statuses = StatusHistory(schema)
    initial_batch = [
        make_delivery(i, timestamp_at(i), order_status="Pending") for i in (1, 2, 5)
    ]
    late_batch = [
        make_delivery(3, timestamp_at(2), order_status=None),
        make_delivery(9, timestamp_at(0), order_id=None),
    ]
    for batch in (initial_batch, late_batch, initial_batch):
        statuses.add(to_silver(make_delivery_df(spark, batch)))
    assert_same_rows(
        statuses.history.read(),
        [
            ("ORD-1", 1, "PENDING", timestamp_at(1), timestamp_at(2), False, 2),
            ("ORD-1", 2, None, timestamp_at(2), timestamp_at(5), False, 1),
            ("ORD-1", 3, "PENDING", timestamp_at(5), None, True, 1),
        ],
    )
