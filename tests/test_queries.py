"""Run every query on sample, edge-case and empty data, comparing with DuckDB where reference SQL exists."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import write_edge_case_datasets, write_empty_datasets
from tests.catalogue import QUERIES, run_in_isolated_session, get_reference_sql
from tests.compare import assert_matches_sql
from tests.samples import LARGE_DATA_SETTINGS

SETTINGS = {
    "sample": {},
    "awkward": LARGE_DATA_SETTINGS
    | {"spark.sql.session.timeZone": "America/Los_Angeles"},
    "empty": {},
}

# Approximations, samples, model fits and catalog metadata. Tested separately against bounds and brute-force results.
WITHOUT_SQL = {
    "approx_distinct_customers",
    "approx_heavy_customers",
    "approx_order_value_quantiles",
    "bronze_sample_rows",
    "customer_segments",
    "layer_data_dictionary",
    "product_recommendations",
    "return_risk_model",
    "revenue_forecast",
    "sales_mix_expected",
    "silver_compact_files",
    "stratified_audit_sample",
}


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    return {
        "sample": str(data_root / "sf0.001"),
        "awkward": write_edge_case_datasets(tmp_path_factory.mktemp("awkward")),
        "empty": write_empty_datasets(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently and yield their futures, since query planning dominates at this data size."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (name, data): pool.submit(
            run_in_isolated_session, spark, QUERIES[name], folders[data], SETTINGS[data]
        )
        for name, data in ((case["name"], case["data"]) for case in selected_cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", SETTINGS)
def test_query_returns_expected_rows(results, folders, name, data):
    result = results[name, data].result()
    if name in WITHOUT_SQL:
        assert (result.num_rows > 0) == (
            data != "empty" or name == "layer_data_dictionary"
        )
    else:
        assert_matches_sql(result, get_reference_sql(name), folders[data])


def test_only_exempt_queries_lack_reference_sql():
    assert {name for name in QUERIES if get_reference_sql(name) is None} == WITHOUT_SQL
