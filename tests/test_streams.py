"""Test that streams match the full-data result regardless of micro-batch boundaries, arrival order and crashes."""

from __future__ import annotations

import dataclasses
import re
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from oreline.plans.compaction import compact_batches
from oreline.queries import streams as queries
from oreline.queries.inputs import LANDING_FILES
from oreline.sales.tables import DELIVERY_SCHEMA, EXTRACT_SCHEMA
from oreline.session import temporary_conf
from oreline.sources.archive import restore_files
from oreline.sources.keyed import MAX_REVISIONS_SETTING
from oreline.sources.lineage import RESCUED
from oreline.streaming.layers import (
    STREAMED_SILVER_ORDER,
    bronze_stream,
    gold_stream,
    quality_stream,
    silver_stream,
)
from oreline.streaming.order_state import order_state_stream
from oreline.streaming.overdue import overdue_stream
from oreline.streaming.returns import returns_stream
from oreline.streaming.runtime import create_file_stream_reader, read_text_stream
from tests import awkward
from tests.compare import assert_matches_sql, assert_same_rows, tuples
from tests.samples import (
    HEADER,
    timestamp_at,
    make_csv_line,
    make_delivery,
    make_sale,
    write_file,
    write_parquet,
)


def crash_before_commit(job):
    """Write a micro-batch to the table, then fail before Spark commits it to the checkpoint."""

    def apply_and_crash(batch_df, batch_no):
        job.apply(batch_df, batch_no)
        raise InterruptedError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        dataclasses.replace(job, apply=apply_and_crash).run(state_partitions=2)


@pytest.fixture
def feed(spark, schema, tmp_path):
    """Return a function that writes input records, restarts a stream and reads its output table."""
    file_ids = count()

    def run_stream(stream, records, crash=False):
        write_parquet(
            tmp_path / "inbox" / f"{next(file_ids)}.parquet", records, DELIVERY_SCHEMA
        )
        job = stream(
            create_file_stream_reader(spark)
            .schema(DELIVERY_SCHEMA)
            .parquet(str(tmp_path / "inbox")),
            schema,
        )
        if crash:
            crash_before_commit(job)
        job.run(state_partitions=2)
        return job.table.read()

    return run_stream


@pytest.mark.parametrize(
    ("stream", "statement"),
    [
        pytest.param(silver_stream, queries.STREAM_SILVER_RECORDS_SQL, id="silver"),
        pytest.param(gold_stream, queries.STREAM_GOLD_SUMMARY_SQL, id="gold"),
        pytest.param(quality_stream, queries.STREAM_QUALITY_MONITOR_SQL, id="quality"),
        pytest.param(
            order_state_stream, queries.STREAM_ORDER_STATE_SQL, id="order_state"
        ),
        pytest.param(overdue_stream, queries.STREAM_OVERDUE_PENDING_SQL, id="overdue"),
        pytest.param(returns_stream, queries.STREAM_RETURNS_MATCHED_SQL, id="returns"),
    ],
)
def test_late_batches_and_crash_do_not_change_result(
    spark, feed, tmp_path, stream, statement
):
    records = sorted(
        awkward.deliveries(Random(2), 300), key=lambda record: record["_ingested_at"]
    )
    middle = records[160:320]
    newest = records[300:]
    oldest = records[:180]
    feed(stream, middle)
    with temporary_conf(spark, {MAX_REVISIONS_SETTING: "1"}):
        feed(stream, newest, crash=True)
    result_df = feed(stream, oldest)
    write_parquet(
        tmp_path / "all" / "sales_deliveries.parquet",
        middle + newest + oldest,
        DELIVERY_SCHEMA,
    )
    write_parquet(
        tmp_path / "all" / "sales_transactions.parquet",
        middle + newest + oldest,
        EXTRACT_SCHEMA,
    )
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, statement, str(tmp_path / "all"))


def test_overdue_alert_fires_after_one_week_and_is_retracted_if_settled_in_time(feed):
    def feed_and_get_overdue(*records):
        return sorted(
            order_id
            for (order_id,) in tuples(feed(overdue_stream, records).select("order_id"))
        )

    pending = [
        make_delivery(
            record_id, timestamp_at(0), order_id=order_id, order_status="Pending"
        )
        for record_id, order_id in enumerate("ab")
    ]
    assert (
        feed_and_get_overdue(
            *pending, make_delivery(2, timestamp_at(168), order_id=None)
        )
        == []
    )
    assert feed_and_get_overdue(
        make_delivery(3, timestamp_at(168, 1), order_id=None)
    ) == ["a", "b"]
    assert feed_and_get_overdue(
        make_delivery(4, timestamp_at(168), order_id="a"),
        make_delivery(5, timestamp_at(168, 1), order_id="b"),
    ) == ["b"]


def test_late_completion_matches_returns_within_thirty_days(feed):
    def feed_and_get_matches(*records):
        return dict(
            tuples(
                feed(returns_stream, records).select(
                    "return_record_id", "completed_record_id"
                )
            )
        )

    returns = [
        make_delivery(i, timestamp_at(720, i), order_status="Returned") for i in (0, 1)
    ]
    assert feed_and_get_matches(*returns) == {0: None, 1: None}
    assert feed_and_get_matches(make_delivery(2, timestamp_at(0))) == {0: 2, 1: None}
    assert feed_and_get_matches(make_delivery(3, timestamp_at(1))) == {0: 3, 1: 3}
    assert feed_and_get_matches(
        make_delivery(4, timestamp_at(2), order_status="Pending")
    ) == {0: 3, 1: 3}


def test_each_landed_file_is_appended_to_bronze_exactly_once(spark, schema, tmp_path):
    job = bronze_stream(create_file_stream_reader(spark).text(str(tmp_path)), schema)
    write_file(tmp_path / "first.csv", f"{HEADER}\n{make_csv_line()}\n")
    job.run()
    write_file(tmp_path / "copy.csv", f"{HEADER}\n{make_csv_line()}\n")
    write_file(tmp_path / "short.csv", "region,order_id\nSouth,ORD-2\nWest\n")
    crash_before_commit(job)
    job.run()
    assert_same_rows(
        job.table.read().select("order_id", "region", RESCUED),
        [("ORD-1", "North", None)] * 2
        + [("ORD-2", "South", None), (None, "West", "West")],
    )


def test_small_files_on_mount_share_tasks_and_need_no_listing_job(spark, sandbox):
    sc, batch_stats = spark.sparkContext, []
    n_files = 70 * sc.defaultParallelism
    archive_df = spark.range(n_files).selectExpr(
        "string(id) AS file_path", "'order_id' AS csv_text", "0 AS batch"
    )
    restore_files(archive_df, sandbox.staging, "batch")

    def record_batch_stats(batch_df, _):
        (query,) = spark.streams.active
        prior_job_ids = sc.statusTracker().getJobIdsForGroup(query.runId)
        batch_stats.append(
            (prior_job_ids, batch_df.rdd.getNumPartitions(), batch_df.count())
        )

    sandbox.replay(
        dataclasses.replace(
            bronze_stream(
                create_file_stream_reader(spark).text(sandbox.inbox()), sandbox.schema
            ),
            apply=record_batch_stats,
        )
    )
    assert batch_stats == [([], sc.defaultParallelism, n_files)]


def test_file_backlog_is_fully_loaded_in_bounded_batches(spark, schema, tmp_path):
    for i in range(5):
        write_file(tmp_path / f"{i}.csv", f"order_id\n{i}\n")
    job = bronze_stream(
        read_text_stream(spark, str(tmp_path), files_per_batch=3), schema
    )
    job.run()
    assert_same_rows(job.table.scan().groupBy("batch_no").count(), [(0, 3), (1, 2)])
    assert_same_rows(job.table.read().select("order_id"), [(str(i),) for i in range(5)])


def test_files_with_same_landing_time_are_split_across_batches(spark, tmp_path):
    landing_files = [
        {
            "file_path": f"/{n}.csv",
            "landed_at": timestamp_at(0),
            "csv_text": f"{HEADER}\n{make_csv_line()}",
        }
        for n in range(16)
    ]
    write_parquet(
        tmp_path / "landing_files.parquet", landing_files, LANDING_FILES.schema
    )
    bronze_df = queries.stream_bronze_files(spark, str(tmp_path))
    batch_numbers = [
        re.search(r"batch_no=(\d)", path)[1]
        for (path,) in tuples(bronze_df.selectExpr("input_file_name()"))
    ]
    assert sorted(batch_numbers) == ["0"] * 8 + ["1"] * 8


def test_compaction_between_crash_and_replay_does_not_lose_or_duplicate_rows(
    spark, schema, feed, tmp_path
):
    feed(silver_stream, [make_delivery(1, timestamp_at(0))])
    write_parquet(
        tmp_path / "inbox" / "next.parquet",
        [make_delivery(1, timestamp_at(0)), make_delivery(2, timestamp_at(0))],
        DELIVERY_SCHEMA,
    )
    job = silver_stream(
        create_file_stream_reader(spark)
        .schema(DELIVERY_SCHEMA)
        .parquet(str(tmp_path / "inbox")),
        schema,
    )
    crash_before_commit(job)
    compact_batches(job.table, STREAMED_SILVER_ORDER)
    silver_df = feed(
        silver_stream,
        [make_delivery(2, timestamp_at(0)), make_delivery(3, timestamp_at(0))],
    )
    assert_same_rows(silver_df.select("record_id"), [(1,), (2,), (3,)])


def test_stream_with_trigger_interval_runs_until_stopped(spark, schema, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    job = gold_stream(
        create_file_stream_reader(spark).schema(EXTRACT_SCHEMA).parquet(str(inbox)),
        schema,
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run, "100 milliseconds", state_partitions=2)
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for file_no in (1, 2):
                write_parquet(tmp_path / "unfinished", [make_sale()], EXTRACT_SCHEMA)
                (tmp_path / "unfinished").rename(inbox / f"{file_no}.parquet")
                while (
                    sum(progress.numInputRows for progress in query.recentProgress)
                    < file_no
                ):
                    query.processAllAvailable()
                assert tuples(job.table.read().select("total_transactions")) == [
                    (file_no,)
                ]
        finally:
            query.stop()
    future.result()
