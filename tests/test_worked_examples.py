"""Edge-case tests for queries, using small handwritten inputs with explicit expected column types and rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from oreline.queries.inputs import (
    DELIVERIES,
    LANDING_FILES,
    LATEST_EXTRACT,
    PREVIOUS_EXTRACT,
)
from tests.catalogue import QUERIES
from tests.compare import assert_same_rows
from tests.samples import (
    HEADER,
    timestamp_at,
    make_csv_line,
    make_delivery,
    make_sale,
    write_parquet,
)

DAY, MARCH = date(2024, 3, 5), date(2024, 3, 1)
MONEY = "decimal(38,2)"


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that runs a query on the given rows and checks the result's types and rows matching ``where``."""

    def assert_query_result(
        query_name, rows, types, expected, source=LATEST_EXTRACT, where="true"
    ):
        write_parquet(tmp_path / f"{source.name}.parquet", rows, source.schema)
        result_df = QUERIES[query_name](spark, str(tmp_path))
        assert [dtype for _, dtype in result_df.dtypes] == types.split()
        assert_same_rows(result_df.filter(where), expected)

    return assert_query_result


def landed(**file_contents):
    return [
        {"file_path": path, "landed_at": timestamp_at(0), "csv_text": text}
        for path, text in file_contents.items()
    ]


def test_null_profile_counts_propagated_nulls_but_not_blanks(expect):
    rows = [
        make_sale(order_id="", customer_id=" "),
        make_sale(order_id=None, order_date="N/A", quantity="3.0"),
    ]
    rows += [make_sale(discount_pct="10%"), make_sale(customer_id=None)]
    expect("silver_null_profile", rows, "bigint " * 8, [(1, 1, 1, 1, 0, 1, 2, 4)])


def test_invalid_profile_validates_values_after_rounding(expect):
    rows = [make_sale(quantity=units) for units in ("0", "-1", None)] + [
        make_sale(unit_price="0.004"),
        make_sale(unit_price="0.005"),
    ]
    rows += [
        make_sale(discount_pct=percent) for percent in ("0", "100", "-0.01", "100.05")
    ]
    expect("silver_invalid_profile", rows, "bigint " * 4, [(2, 1, 2, 2)])


def test_null_keys_form_groups_but_are_excluded_from_distinct_counts(expect):
    rows = [
        make_sale(),
        make_sale(),
        make_sale(region="north"),
        make_sale(region=" "),
        make_sale(order_date=None, category=None),
    ]
    rows += [make_sale(region="West", order_status="Pending")]
    expect("gold_cardinality", rows, "bigint " * 4, [(4, 1, 3, 1)])
    expect(
        "layer_row_counts",
        rows,
        "string bigint",
        [("bronze", 6), ("silver", 6), ("gold", 4)],
    )


def test_load_has_single_ingest_time_and_accepts_csv_special_characters(expect):
    expect(
        "bronze_load_summary",
        [make_sale(), make_sale(), make_sale(product_name='a,"b"\nc')],
        "bigint " * 4,
        [(3, 0, 0, 1)],
    )


def test_column_profile_distinguishes_blank_and_padded_values(expect):
    rows = [
        make_sale(region=region)
        for region in (
            None,
            "",
            "  ",
            " b",
            "\tc",
            "b",
            "b",
            "a",
            "a",
            "\U0001f600" * 3,
        )
    ]
    types = "string bigint bigint bigint bigint int string bigint"
    expect(
        "bronze_column_profile",
        rows,
        types,
        [("region", 1, 2, 1, 7, 3, "a", 2)],
        where="column_name = 'region'",
    )


def test_header_drift_ignores_case_and_quotes(expect):
    reordered_header = HEADER.replace("order_id,order_date", "order_date,order_id")
    files = landed(
        same="﻿" + HEADER.upper(),
        swapped=reordered_header,
        changed=HEADER.replace("region", "area") + ",quantity",
    )
    expected = [
        ("swapped", 11, "", "", True),
        ("changed", 12, "region", "area,quantity", False),
    ]
    expect(
        "bronze_header_drift",
        files,
        "string int string string boolean",
        expected,
        LANDING_FILES,
    )


def test_rescues_only_records_with_mismatched_field_count(expect):
    files = landed(f='a,b\r\n"1,2",3\r\n\r\n1,2,\r\n "x" \r\n1,2,')
    expected = [("f", "1,2,", 2, 3), ("f", "1,2,", 2, 3), ("f", ' "x" ', 2, 1)]
    expect(
        "bronze_rescued_rows", files, "string string int int", expected, LANDING_FILES
    )


def test_lineage_includes_every_source_file(expect):
    lines = [
        HEADER,
        make_csv_line(),
        make_csv_line(order_id="", order_date="x"),
        "ORD-2,2024-03-01",
    ]
    expected = [("full", 3, 1, 2, MARCH, DAY, 36), ("empty", 0, 0, 0, None, None, 0)]
    types = f"string bigint bigint bigint date date {MONEY}"
    expect(
        "source_file_lineage",
        landed(full="\n".join(lines), empty=""),
        types,
        expected,
        LANDING_FILES,
    )


def test_domain_checks_match_exactly_and_ignore_nulls(expect):
    rows = [
        make_sale(region="north", discount_pct="30"),
        make_sale(region="north", category=" ", discount_pct="30.01"),
    ]
    rows += [make_sale(region=None, order_status=" pending ", discount_pct="-5")]
    expected = [
        ("region", "north", 2),
        ("category", "", 1),
        ("discount_pct", "30.01", 1),
        ("discount_pct", "-5.00", 1),
    ]
    expect("domain_violations", rows, "string string bigint", expected)


def test_distinguishes_exact_duplicates_from_conflicting_records(expect):
    rows = [
        make_sale(),
        make_sale(region=" North"),
        make_sale(order_id="ord-1"),
        make_sale(order_id=None),
        make_sale(order_id=None),
    ]
    rows += [
        make_sale(order_id="X", quantity=None),
        make_sale(order_id="X", order_status="Returned"),
    ]
    expected = [("ORD-1", 2, 1, 2, 36), ("X", 2, 2, 1, 0)]
    expect(
        "duplicate_order_ids", rows, f"string bigint bigint bigint {MONEY}", expected
    )


def test_cube_distinguishes_null_region_from_grand_total(expect):
    expected = [
        (False, True, False, None, "North", None, 1, 2, 20, 18),
        (False, True, False, None, None, None, 1, 2, None, None),
        (False, False, False, None, None, None, 2, 4, 20, 18),
    ]
    types = f"boolean boolean boolean date string string bigint bigint {MONEY} {MONEY}"
    rows = [make_sale(), make_sale(region=None, unit_price=None)]
    expect("gold_cube", rows, types, expected, where="NOT (by_month OR by_category)")


def test_missing_days_reports_gaps_between_completed_sales(expect):
    rows = [
        make_sale(order_date=day)
        for day in ("2024-02-27", "2024-02-28", "2024-03-02", None)
    ]
    rows += [
        make_sale(order_date="2024-03-01", order_status="Pending"),
        make_sale(order_date="2024-03-01", region="West"),
    ]
    expect(
        "gold_missing_days",
        rows,
        "string date date int",
        [("North", date(2024, 2, 29), MARCH, 2)],
    )


def test_one_cent_difference_marks_gold_row_stale(expect, tmp_path):
    previous_rows = [make_sale(), make_sale(region=None), make_sale(region="Old")]
    write_parquet(
        tmp_path / f"{PREVIOUS_EXTRACT.name}.parquet",
        previous_rows,
        PREVIOUS_EXTRACT.schema,
    )
    rows = [
        make_sale(discount_pct="9.95"),
        make_sale(region=None),
        make_sale(region="New"),
    ]
    expected = [
        (DAY, "North", "Books", "changed", 1, 1, 18, Decimal("18.01"), Decimal("0.01")),
        (DAY, "Old", "Books", "obsolete", 1, None, 18, None, -18),
        (DAY, "New", "Books", "missing", None, 1, None, 18, 18),
    ]
    types = (
        f"date string string string bigint bigint decimal(37,2) decimal(37,2) {MONEY}"
    )
    expect("reconcile_stale_gold", rows, types, expected)


def test_ranks_top_five_products_and_breaks_ties_by_name(expect):
    rows = [make_sale(product_name=name) for name in [*"zzedcBa", *[None] * 3]] + [
        make_sale(product_name="A", quantity=None)
    ]
    expected = [("North", "Books", 1, "z", 2, 4, 36)]
    expected += [
        ("North", "Books", rank, name, 1, 2, 18)
        for rank, name in enumerate("Bacd", start=2)
    ]
    expect(
        "top_products",
        rows,
        f"string string int string bigint bigint {MONEY}",
        expected,
    )


def test_unrecognized_payment_method_spellings_are_grouped_as_other(expect):
    rows = [
        make_sale(payment_method=method)
        for method in ("Cash", " Cash", "PayPal", "cash", None, "Gift Card")
    ]
    expect(
        "payment_method_mix",
        rows,
        "date string " + f"{MONEY} " * 6,
        [(MARCH, "North", 0, 0, 18, 0, 36, 54)],
    )


def test_discount_band_upper_bound_is_inclusive(expect):
    rows = [
        make_sale(discount_pct=percent) for percent in ("0", "10", "30", "50", None)
    ]
    rows += [
        make_sale(order_status="Returned"),
        make_sale(discount_pct="10.01", order_status="Cancelled"),
    ]
    expected = [
        ("Books", "none", 1, 1, 0, 0, 0.0, 0),
        ("Books", "up_to_10", 2, 1, 0, 1, 0.5, 2),
        ("Books", "up_to_20", 1, 0, 1, 0, None, 0),
        ("Books", "up_to_30", 1, 1, 0, 0, 0.0, 6),
        ("Books", "out_of_range", 1, 1, 0, 0, 0.0, 10),
        ("Books", "unknown", 1, 1, 0, 0, 0.0, 0),
    ]
    expect(
        "discount_band_outcomes",
        rows,
        f"string string bigint bigint bigint bigint double {MONEY}",
        expected,
    )


def test_linear_regression_requires_two_distinct_discounts(expect):
    points = [("0", "1"), ("15", "5"), ("30", "3"), ("31", "99"), ("10", "0")]
    rows = [
        make_sale(discount_pct=percent, quantity=units) for percent, units in points
    ] + [make_sale(category=None)] * 2
    expected = [("Books", 3, 1 / 15, 2.0), (None, 2, None, None)]
    expect("discount_response_fit", rows, "string bigint double double", expected)


def test_ranking_includes_customers_without_revenue(expect):
    rows = [make_sale(customer_id=customer_id) for customer_id in ("b", "a", None)] + [
        make_sale(customer_id="A", order_status="Returned")
    ]
    rows += [make_sale(customer_id="b", order_date="2024-03", unit_price=None)]
    expected = [
        ("a", 1, 1, 0, DAY, DAY, 18, 1, 18),
        ("b", 2, 2, 0, MARCH, DAY, 18, 2, 36),
        ("A", 1, 0, 1, None, None, 0, 3, 36),
    ]
    expect(
        "customer_value",
        rows,
        f"string bigint bigint bigint date date {MONEY} bigint {MONEY}",
        expected,
    )


def test_retention_counts_calendar_months(expect):
    rows = [
        make_sale(order_date=day)
        for day in ("2024-03-31", "2024-04-01", "2024-04-30", None)
    ]
    rows += [
        make_sale(customer_id="other"),
        make_sale(customer_id="other", order_date="2024-01", order_status="Pending"),
    ]
    expected = [(MARCH, 0, 2, 2, 1.0, 36), (MARCH, 1, 1, 2, 0.5, 36)]
    expect(
        "customer_cohort_retention",
        rows,
        f"date int bigint bigint double {MONEY}",
        expected,
    )


def test_most_frequent_customer_id_variant_is_canonical(expect):
    rows = [
        make_sale(customer_id=customer_id)
        for customer_id in ("cust-1", "cust-1", "CUST-1", " CUST-1", "CUST-2", None)
    ]
    types = f"string bigint string bigint bigint {MONEY}"
    expect("customer_id_variants", rows, types, [("CUST-1", 3, "cust-1", 4, 2, 36)])


def test_status_transitions_skip_null_statuses(expect):
    statuses = [
        (0, "Pending"),
        (0, "Pending"),
        (1, None),
        (3, "Completed"),
        (4, "Pending"),
        (10, "Completed"),
    ]
    rows = [
        make_delivery(i, timestamp_at(hour), order_status=status)
        for i, (hour, status) in enumerate(statuses)
    ] * 2
    expected = [
        ("PENDING", "PENDING", 1, 1, 0.0, 0.0),
        ("PENDING", "COMPLETED", 2, 1, 4.5, 6.0),
        ("COMPLETED", "PENDING", 1, 1, 1.0, 1.0),
    ]
    expect(
        "order_status_transitions",
        rows,
        "string string bigint bigint double double",
        expected,
        DELIVERIES,
    )


def test_late_arrivals_are_bucketed_at_one_and_seven_days(expect):
    days = [
        None,
        "2025-01-02",
        "2025-01-01",
        "2024-12-31",
        "2024-12-30",
        "2024-12-25",
        "2024-12-24",
    ]
    rows = [
        make_delivery(i, timestamp_at(24, -1), order_date=day)
        for i, day in enumerate(days)
    ] * 2
    types = "date bigint bigint bigint bigint bigint bigint int bigint"
    expect(
        "late_arrival_profile",
        rows,
        types,
        [(date(2025, 1, 1), 7, 1, 1, 2, 2, 1, 8, 6)],
        DELIVERIES,
    )


def test_dashboard_shows_completed_sales_and_full_status_breakdown(expect):
    completed_metrics = (2, 6, 60, 54, 27)
    expected = [
        ("headline", None, None, *completed_metrics),
        ("day", DAY, None, *completed_metrics),
        ("month", MARCH, None, *completed_metrics),
    ]
    expected += [
        ("region", None, "North", *completed_metrics),
        ("category", None, "Books", *completed_metrics),
    ]
    expected += [
        ("status", None, "COMPLETED", *completed_metrics),
        ("status", None, "PENDING", 1, 2, 20, 18, 18),
    ]
    types = f"string date string bigint bigint {MONEY} {MONEY} {MONEY}"
    expect(
        "summary_dashboard_refresh",
        [make_sale(), make_sale(quantity="4"), make_sale(order_status="Pending")],
        types,
        expected,
    )
