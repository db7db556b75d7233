"""Tests for parsing, normalization, money and calendar column expressions. The malformed values are synthetic."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oreline.functions import spelling
from oreline.functions.calendar import add_hours, utc_date
from oreline.functions.money import mean_amount
from oreline.functions.parsing import (
    parse_code,
    parse_date,
    parse_decimal,
    parse_integer,
)
from oreline.sales.rules import REGIONS
from oreline.session import temporary_conf, create_local_df
from tests.compare import tuples


def evaluate_column_function(spark, function, values, data_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(
        tuples(
            df.repartition(1).select("value", function(F.col("value")).alias("outcome"))
        )
    )


def read_price(text):
    return parse_decimal(text, 10, 2)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_cast_mode(request, spark):
    with temporary_conf(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parse_date(spark, either_cast_mode):
    valid_dates = [
        "2024-01-05",
        "2024-1-5",
        " 2024-01-05\t",
        "2024-01-05T10:00:00",
        "2024-01-05 anything",
    ]
    unparseable = [
        None,
        "",
        " ",
        "N/A",
        "05/01/2024",
        "2024-02-30",
        "2023-02-29",
        "24-01-05",
        "2024-01-05x",
    ]
    unparseable += [
        "2024-01T10",
        "2024-001-05",
        "0000-01-01",
        "\x012024-01-05",
        "2024-01-05\N{NO-BREAK SPACE}",
    ]
    expected = dict.fromkeys(valid_dates, date(2024, 1, 5)) | dict.fromkeys(unparseable)
    expected |= {
        "2024": date(2024, 1, 1),
        "2024-3": date(2024, 3, 1),
        "2024-02-29": date(2024, 2, 29),
    }
    assert evaluate_column_function(spark, parse_date, expected) == expected


def test_parse_integer(spark, either_cast_mode):
    expected = {
        " 3 ": 3,
        "+3": 3,
        "03": 3,
        "-3": -3,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            "3.0",
            "3.",
            "1e2",
            "two",
            "2147483648",
            "- 3",
            "\N{ARABIC-INDIC DIGIT ONE}",
        ]
    )
    assert evaluate_column_function(spark, parse_integer, expected) == expected


def test_parse_decimal(spark, either_cast_mode):
    parseable = {
        "2.505": "2.51",
        "2.495": "2.50",
        "-2.505": "-2.51",
        " .5": "0.50",
        "5.": "5",
        "10303E-2": "103.03",
    }
    parseable |= {
        "99999999.99": "99999999.99",
        "1e-99999999": "0",
        "0e99": "0",
        "5e-3": "0.01",
        "0" * 50 + "7": "7",
    }
    parseable |= {
        "0.004" + "9" * 60: "0",
        "1.005" + "0" * 60: "1.01",
        "1e+7": "10000000",
        "1e-99999999999": "0",
    }
    unparseable = [
        None,
        "",
        ".",
        "NaN",
        "Infinity",
        "$1",
        "1,50",
        "1.5d",
        "99999999.995",
        "1e99999999",
        "1" * 60,
    ]
    expected = {
        text: Decimal(value) for text, value in parseable.items()
    } | dict.fromkeys(unparseable)
    assert evaluate_column_function(spark, read_price, expected) == expected


@given(
    st.lists(st.text("0123456789559..+-e \t", max_size=7), min_size=100, max_size=100)
)
def test_parse_decimal_matches_python_decimal(spark, texts):
    def parse_with_python(text):
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text.strip()):
            return None
        value = Decimal(text)
        return (
            value.quantize(Decimal("0.01"), ROUND_HALF_UP)
            if abs(value) < Decimal("99999999.995")
            else None
        )

    assert evaluate_column_function(spark, read_price, texts) == {
        text: parse_with_python(text) for text in texts
    }


def test_parse_code_uppercases_and_trims_only_spaces(spark):
    expected = {
        " completed  ": "COMPLETED",
        "\t x \t": "\t X \t",
        "straße": "STRASSE",
        "  ": "",
        None: None,
    }
    assert evaluate_column_function(spark, parse_code, expected) == expected


@pytest.mark.parametrize(
    ("respell", "expected"),
    [
        (
            spelling.normalize_count,
            {
                "3.0": "3",
                " 3 pcs": "3",
                "-2.": "-2",
                "3": None,
                "3.5": None,
                "two": None,
            },
        ),
        (
            spelling.normalize_price,
            {
                "$9.50": "9.50",
                "9,5": "9.5",
                "9.50": None,
                "9,500": None,
                "$1,200.00": None,
            },
        ),
        (
            spelling.normalize_percent,
            {"10%": "10", "12.5 %": "12.5", "10": None, "%": None, None: None},
        ),
        (
            spelling.normalize_date,
            {
                "25/01/2024": "2024-01-25",
                "1/25/2024": "2024-01-25",
                "03/03/2024": "2024-03-03",
            },
        ),
        (
            spelling.normalize_date,
            {"05/01/2024": None, "30/02/2024": None, "2024-01-05": None},
        ),
    ],
)
def test_only_unambiguous_values_are_normalized(spark, respell, expected):
    assert evaluate_column_function(spark, respell, expected) == expected


def test_repair_label_fixes_only_case_and_whitespace(spark):
    expected = {"NORTH": "North", "\tEast": "East", "West\N{NO-BREAK SPACE}": "West"}
    expected |= dict.fromkeys(["North", "Wast", "Sout", "Overseas", "", None])
    assert (
        evaluate_column_function(
            spark, lambda text: spelling.repair_label(text, REGIONS), expected
        )
        == expected
    )


def test_mean_amount_rounds_to_six_decimals_then_to_cents(spark):
    # 100.00 / 20,001 is 0.00499975, which would be 0.00 if rounded directly to cents.
    expected = {
        20_001: Decimal("0.01"),
        20_003: Decimal("0.00"),
        3: Decimal("33.33"),
        0: None,
    }
    total = F.lit(100).cast("decimal(37,2)")
    assert (
        evaluate_column_function(
            spark, lambda count: mean_amount(total, count), expected, "bigint"
        )
        == expected
    )


def test_timestamp_functions_ignore_session_time_zone(spark):
    before_dst = datetime(2025, 3, 8, 0, 30, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    with temporary_conf(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        dates = evaluate_column_function(
            spark, utc_date, [before_dst, before_epoch], "timestamp"
        )
        shifted = evaluate_column_function(
            spark,
            lambda timestamp: add_hours(timestamp, 168),
            [before_dst],
            "timestamp",
        )
    assert dates == {before_dst: date(2025, 3, 8), before_epoch: date(1969, 12, 31)}
    assert shifted == {before_dst: datetime(2025, 3, 15, 0, 30, tzinfo=UTC)}
