"""Test reports on small boundary-case inputs whose results can be verified by hand."""

from __future__ import annotations

import bz2
import gzip
import zlib
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from oreline.queries.inputs import LANDING_FILES
from oreline.reports import (
    delivery_reports,
    gold_reports,
    identifiers,
    landing_audit,
    repair_preview,
    sales_reports,
    silver_quality,
)
from oreline.sales.layers import to_gold, to_silver
from oreline.session import temporary_conf, create_local_df
from oreline.sources.csv_folder import ArchivedFiles, FolderFiles
from tests import awkward
from tests.compare import assert_same_rows, tuples
from tests.samples import (
    LARGE_DATA_SETTINGS,
    HEADER,
    timestamp_at,
    make_csv_line,
    make_delivery,
    make_delivery_df,
    make_raw_df,
    make_sale,
    make_silver_df,
    write_file,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def make_sale_with_amount(order_date, amount, **overrides):
    return (
        make_sale(
            order_date=str(order_date),
            quantity="1",
            unit_price=str(amount),
            discount_pct="0",
        )
        | overrides
    )


@pytest.fixture
def gold_of(spark):
    return lambda rows: to_gold(make_silver_df(spark, rows))


@pytest.fixture
def records_of(spark):
    return lambda rows: to_silver(make_delivery_df(spark, rows))


def test_rolling_revenue_uses_calendar_days_and_resets_year_to_date(gold_of):
    end_date = date(2024, 1, 7)
    gold_df = gold_of(
        [
            make_sale_with_amount(end_date - timedelta(days_ago), 10**power)
            for power, days_ago in enumerate([0, 6, 7, 27, 28])
        ]
    )
    assert max(tuples(gold_reports.rolling_revenue(gold_df))) == (
        end_date,
        "North",
        "Books",
        1,
        11,
        1111,
        11,
    )


def test_monthly_growth_requires_previous_calendar_month_and_positive_base(gold_of):
    gold_df = gold_of(
        [
            make_sale_with_amount("2023-03-09", 50),
            make_sale_with_amount(JANUARY, 0),
            make_sale_with_amount(FEBRUARY, 80),
            make_sale_with_amount(MARCH, 100),
        ]
    )
    assert_same_rows(
        gold_reports.monthly_growth(gold_df)
        .drop("region")
        .filter("year(order_month) = 2024"),
        [
            (JANUARY, 0, None, None, None, None),
            (FEBRUARY, 80, 0, None, None, None),
            (MARCH, 100, 80, 50, 0.25, 1.0),
        ],
    )


def test_anomaly_requires_fourteen_prior_days_with_nonzero_variance(gold_of):
    histories = {"enough": [9, 11] * 7, "short": [9, 11] * 6 + [10], "flat": [10] * 20}
    rows = [
        make_sale_with_amount(MARCH - timedelta(days_ago), amount, region=region)
        for region, history in histories.items()
        for days_ago, amount in enumerate([99, *history])
    ]
    anomalies_df = gold_reports.revenue_anomalies(gold_of(rows)).select(
        "region", "order_date", "baseline_mean"
    )
    assert tuples(anomalies_df) == [("enough", MARCH, 10.0)]


def test_price_outliers_differ_from_lower_median_by_more_than_factor_of_three(spark):
    silver_df = make_silver_df(
        spark,
        [
            make_sale_with_amount(MARCH, price)
            for price in ("0", "9.99", "10", "30", "31", "90", "90.01")
        ],
    )
    outliers_df = silver_quality.price_outliers(silver_df).select(
        "unit_price", "median_price"
    )
    assert_same_rows(outliers_df, [(Decimal("9.99"), 30), (Decimal("90.01"), 30)])


def test_revenue_bridge_reconciles_gross_to_net(spark):
    rows = [
        make_sale(),
        make_sale_with_amount(MARCH, 1, order_status="Returned"),
        make_sale_with_amount(MARCH, 3, order_status=None),
    ]
    silver_df = make_silver_df(
        spark, [*rows, make_sale_with_amount(MARCH, 5, discount_pct=None)]
    )
    assert tuples(sales_reports.revenue_bridge(silver_df)) == [
        (MARCH, 29, 1, 3, 5, 2, 18)
    ]


def test_revenue_change_decomposes_into_volume_price_and_assortment(spark):
    before = [
        make_sale_with_amount("2023", 10, quantity="4"),
        make_sale_with_amount("2023", 7, product_name="Lost"),
    ]
    after = [
        make_sale_with_amount("2024", 11, quantity="6"),
        make_sale_with_amount("2024", 9, product_name="New"),
        make_sale_with_amount("2024", 5, quantity="-1"),
    ]
    mix_df = sales_reports.price_volume_mix(make_silver_df(spark, before + after))
    assert_same_rows(
        mix_df,
        [
            ("Books", 2023, 0, 0, 0, 47, 0, 0, 47),
            ("Books", 2024, 47, 20, 6, 9, -7, -5, 70),
        ],
    )


def test_price_volume_mix_reconciles_to_gold_by_category_and_year(spark):
    silver_df = make_silver_df(spark, awkward.generate_extract_rows(Random(1)))
    mix_df = sales_reports.price_volume_mix(silver_df)
    gold_totals_df = (
        to_gold(silver_df)
        .groupBy("category", F.year("order_date"))
        .sum("total_net_revenue")
    )
    assert_same_rows(
        mix_df.select("category", "order_year", "net_revenue"), gold_totals_df
    )
    assert all(
        sum(components) == (net or 0) for _, _, *components, net in tuples(mix_df)
    )


def test_field_corrections_use_extract_as_baseline_and_have_additive_effects(
    spark, records_of
):
    extract_df = make_silver_df(
        spark, [make_sale(), make_sale(), make_sale(order_id="ORD-2")]
    )
    correction = make_delivery(
        1,
        timestamp_at(0),
        quantity="3",
        unit_price="20",
        discount_pct="50",
        order_status="Pending",
    )
    records_df = records_of(
        [
            correction,
            correction,
            correction | {"record_id": 2, "order_status": "Completed"},
        ]
    )
    assert_same_rows(
        delivery_reports.field_corrections(extract_df, records_df),
        [
            ("quantity", 1, 1, 9),
            ("unit_price", 1, 1, 27),
            ("discount_pct", 1, 1, -24),
            ("order_status", 2, 1, 0),
        ],
    )


def test_order_id_gaps_parses_padded_ids_and_reports_oversized_ids(spark):
    ids = [
        "ORD-1",
        "ord-" + "2".zfill(20),
        "ORD-5",
        "ORD-" + "9" * 19,
        "ORD-" + "9" * 19,
        "UNKNOWN",
        None,
    ]
    assert_same_rows(
        identifiers.order_id_gaps(
            make_raw_df(spark, [make_sale(order_id=order_id) for order_id in ids])
        ),
        [("ORD-", 3, 4, 2, None), ("ORD-", None, None, None, "ORD-" + "9" * 19)],
    )


def test_value_repairs_do_not_fuzzy_match_labels(spark):
    rows = [
        make_sale(
            category="Boots",
            region="Test",
            payment_method="Dash",
            order_status="Sending",
        )
    ]
    rows += [make_sale(category="Shorts")]
    rows += [
        make_sale(
            order_status="Canceled", region="\tnorth", payment_method="Credit  card"
        )
    ]
    assert_same_rows(
        repair_preview.value_repairs(make_raw_df(spark, rows)).select(
            "raw_value", "repaired_value"
        ),
        [
            ("Canceled", "CANCELLED"),
            ("\tnorth", "North"),
            ("Credit  card", "Credit Card"),
        ],
    )


def test_mix_drift_detects_new_source_spelling(spark):
    rows = (
        [make_sale_with_amount(JANUARY, 1), make_sale_with_amount(FEBRUARY, 1)]
        + [make_sale_with_amount(FEBRUARY, 1, region="N")] * 3
        + [make_sale_with_amount("2024-04", 1)]
    )
    drift_df = silver_quality.mix_drift(make_silver_df(spark, rows)).filter(
        "shifted_share > 0"
    )
    assert tuples(drift_df) == [(FEBRUARY, "region", 4, 0.75, "N", 0.75)]


def test_repairs_recover_revenue_and_assign_it_to_correct_month(spark):
    rows = [
        make_sale(),
        make_sale(unit_price="$10"),
        make_sale(order_status="Completed\t"),
        make_sale(order_date="25/03/2024"),
    ]
    assert_same_rows(
        repair_preview.repairable_revenue(make_raw_df(spark, rows)),
        [(MARCH, 2, 4, 18, 72, 54), (None, 1, 0, 18, 0, -18)],
    )


def test_pending_backlog_moves_to_corrected_region(records_of):
    pending = make_delivery(1, timestamp_at(0), order_status="Pending")
    correction = make_delivery(
        2, timestamp_at(24), order_status="Pending", region="South", quantity="1"
    )
    assert_same_rows(
        delivery_reports.pending_backlog(
            records_of(
                [pending, pending, correction, make_delivery(3, timestamp_at(72))]
            )
        ),
        [
            ("North", date(2025, 1, 1), 1, 1, 18),
            ("North", date(2025, 1, 2), -1, 0, 0),
            ("North", date(2025, 1, 3), 0, 0, 0),
            ("North", date(2025, 1, 4), 0, 0, 0),
            ("South", date(2025, 1, 2), 1, 1, 9),
            ("South", date(2025, 1, 3), 0, 1, 9),
            ("South", date(2025, 1, 4), -1, 0, 0),
        ],
    )


def test_load_calendar_flags_missing_loads_and_volume_anomalies(records_of):
    daily_counts = [4, 4, 4, 0, 1, 2, 9]
    rows = [
        make_delivery(100 * day + i, timestamp_at(24 * day))
        for day, count in enumerate(daily_counts)
        for i in range(count)
    ]
    calendar = sorted(
        tuples(delivery_reports.load_calendar(records_of(rows * 2), hours=24))
    )
    assert [(count, finding) for _, count, _, finding in calendar] == list(
        zip(
            daily_counts,
            [None, None, None, "missing", "thin", None, "swollen"],
            strict=True,
        )
    )


def test_revenue_restatement_cutoff_is_exclusive(spark, records_of):
    records_df = records_of(
        [
            make_delivery(1, timestamp_at(0), quantity="4"),
            make_delivery(2, timestamp_at(5), order_status="Returned"),
        ]
    )
    restated_df = delivery_reports.revenue_restatement(
        make_silver_df(spark, [make_sale(), make_sale()]), records_df, timestamp_at(5)
    )
    assert tuples(restated_df) == [(MARCH, "North", 1, 0, 36, 0, -36)]


def test_duplicate_files_must_be_in_same_folder(spark):
    text = f"{HEADER}\n{make_csv_line()}\n"
    files = [
        ("/a/z.csv", timestamp_at(0), text),
        ("/a/b.csv", timestamp_at(1), text),
        ("/b/z.csv", timestamp_at(2), text),
    ]
    landing_df = create_local_df(
        spark,
        [*files, ("/a/crlf.csv", timestamp_at(3), text.replace("\n", "\r\n"))],
        LANDING_FILES.schema,
    )
    assert tuples(landing_audit.find_duplicate_files(ArchivedFiles(landing_df))) == [
        ("/a/b.csv", "/a/z.csv", 1)
    ]


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 0], ids=["whole", "split"])
def test_duplicate_files_require_identical_content_regardless_of_size_or_compression(
    spark, tmp_path, whole_file_bytes
):
    text = b"id\n1\n2\n"
    duplicate_files = {
        "b +%20#.csv": text,
        "c.csv.gz": gzip.compress(text),
        "d.csv.bz2": bz2.compress(text),
    }
    duplicate_files["e +%20#.csv.deflate"] = zlib.compress(text)
    similar_contents = [
        b"id\n2\n1\n",
        b"id\r\n1\r\n2\r\n",
        b"id\n\n1\n2\n",
        text[:-1],
        b"\xef\xbb\xbf" + text,
    ]
    similar_files = {
        f"similar-{i}.csv": content for i, content in enumerate(similar_contents)
    }
    blank_files = {"x.csv": b"\n", "y.csv.gz": gzip.compress(b"\n"), "z.csv": b"\n\n"}
    for name, content in {
        "a.csv": text,
        **duplicate_files,
        **similar_files,
        **blank_files,
    }.items():
        (tmp_path / name).write_bytes(content)
    duplicates_df = landing_audit.find_duplicate_files(
        FolderFiles.under(spark, str(tmp_path), whole_file_bytes)
    )
    actual = [
        (*(path.rpartition("/")[2][0] for path in paths), count)
        for *paths, count in tuples(duplicates_df)
    ]
    assert sorted(actual) == [
        *((name[0], "a", 2) for name in duplicate_files),
        ("y", "x", 0),
    ]


def test_audits_split_large_files_across_tasks_without_changing_results(
    spark, tmp_path
):
    text = "region,order_id\n" + "".join(f"North,{i},surplus\n" for i in range(300))
    for name, content in {
        "a.csv": text,
        "b.csv": text,
        "c.csv": text + "West,1\n",
        "small.csv": HEADER,
    }.items():
        write_file(tmp_path / name, content)
    whole_files = FolderFiles.under(spark, str(tmp_path))
    reports = (
        landing_audit.header_drift,
        landing_audit.find_duplicate_files,
        landing_audit.file_lineage,
    )

    def count_file_partitions(files):
        rescued_df = landing_audit.rescued_rows(files).filter("file_path LIKE '%a.csv'")
        return len(set(tuples(rescued_df.select(F.spark_partition_id()))))

    with temporary_conf(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        split_files = FolderFiles.under(spark, str(tmp_path), whole_file_bytes=1000)
        for audit in (landing_audit.rescued_rows, *reports):
            assert (findings := tuples(audit(whole_files)))
            assert_same_rows(audit(split_files), findings)
        assert count_file_partitions(split_files) == 3
    with temporary_conf(spark, LARGE_DATA_SETTINGS):
        assert (
            count_file_partitions(
                ArchivedFiles(whole_files.texts, whole_file_bytes=1000)
            )
            == 3
        )
