"""Tests for cluster-specific conditions: remote storage and executor loss."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from oreline.plans.medallion import LandingMode
from oreline.queries.landing import to_archived_records
from oreline.queries.sandbox import Sandbox
from oreline.scratch import new_scratch_path, get_shared_folder
from oreline.session import temporary_conf, create_local_df
from oreline.sources.archive import restore_files
from tests.catalogue import QUERIES, get_reference_sql
from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import LARGE_DATA_SETTINGS, HEADER, make_csv_line


def make_fake_cluster_session(settings):
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(conf=settings, sparkContext=spark_context)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
    assert new_scratch_path(session, "trial").startswith("hdfs:///scratch/trial-")


def test_cluster_does_not_fall_back_to_local_directory():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))


def test_job_runs_on_hadoop_only_filesystem(spark):
    job = Sandbox(spark, "viewfs://remote/shared/0123456789ab").job(
        landing=LandingMode.FOLDER
    )
    archive = [
        ("/in/a.csv", f"{HEADER}\n{make_csv_line()}"),
        ("/in/" + "long" * 70, f"{HEADER}\n{make_csv_line()}\n"),
        ("", ""),
    ]
    restore_files(
        create_local_df(spark, archive, "file_path string, csv_text string"), job.volume
    )
    job.run()
    assert_same_rows(
        to_archived_records(job.bronze.read()).select("file_path"),
        [(path,) for path, _ in archive[:2]],
    )


@pytest.mark.parametrize("name", ["customer_value", "order_status_transitions"])
def test_query_recovers_from_loss_of_all_shuffle_output(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    with temporary_conf(spark, LARGE_DATA_SETTINGS):
        result_df = QUERIES[name](spark, data_dir)
        assert_matches_sql(result_df, get_reference_sql(name), data_dir)
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert_matches_sql(result_df, get_reference_sql(name), data_dir)
