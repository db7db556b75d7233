"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import Phase, settings
from pyspark.sql import SparkSession

from oreline.queries.sandbox import Sandbox
from oreline.session import build_session, temporary_conf
from oreline.sources.warehouse import Schema
from tests.samples import LARGE_DATA_SETTINGS

# Each example is a batch of values and triggers a Spark job, so limit the example count and disable shrinking.
settings.register_profile(
    "spark", max_examples=8, deadline=None, derandomize=True, phases=[Phase.generate]
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "oreline-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.hadoop.fs.viewfs.mounttable.remote.link./shared": tmp_path_factory.mktemp(
                "remote"
            ).as_uri(),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "FATAL",
        },
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data at scale factors ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def sandbox(spark: SparkSession) -> Sandbox:
    return Sandbox.open(spark)


@pytest.fixture
def schema(sandbox: Sandbox) -> Schema:
    return sandbox.schema


@pytest.fixture(params=[{}, LARGE_DATA_SETTINGS], ids=["small", "as_if_large"])
def any_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with default settings, and with low thresholds that force the large-data code paths."""
    with temporary_conf(spark, request.param):
        yield
