"""Generators for edge-case datasets: nulls, duplicates, hot keys, ties, boundary values and malformed files.

All data is synthetic and intentionally corrupted.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

from oreline.queries.inputs import (
    DELETIONS,
    DELIVERIES,
    JOB_ENVIRONMENTS,
    LANDING_FILES,
    LATEST_EXTRACT,
    PREVIOUS_EXTRACT,
)
from oreline.sales.rules import PAYMENT_METHODS
from oreline.sales.tables import RAW_COLUMNS
from tests.samples import (
    HEADER,
    timestamp_at,
    make_csv_line,
    make_deletion,
    make_delivery,
    make_sale,
    write_parquet,
)

DATASETS = (
    LATEST_EXTRACT,
    PREVIOUS_EXTRACT,
    DELIVERIES,
    LANDING_FILES,
    JOB_ENVIRONMENTS,
    DELETIONS,
)

DIRTY_VALUES = {
    "order_id": [
        "ord-7",
        " ORD-7",
        "UNKNOWN",
        "#9",
        "ORD-" + "9" * 18,
        "ORD-" + "9" * 19,
    ],
    "order_date": [
        "2024",
        "2024-3",
        " 2024-1-5\t",
        "2024-12-31T23:00",
        "2024-02-30",
        "05/01/2024",
        "25/01/2024",
    ]
    + ["1970-01-01", "2099-12-31", "N/A"],
    "customer_id": ["cust-1", "CUST-1 ", "\U0001f600", "\uff5e"],
    "product_name": [
        "  Lamp ",
        'Pipe 3/4", brass',
        "C:\\temp\\",
        "two\r\nlines",
        "x" * 5000,
        '"',
        "\tLamp",
    ],
    "category": ["books", "Books\N{NO-BREAK SPACE}", "Électronique"],
    "quantity": [
        "+3",
        "03",
        "3.0",
        "0",
        "-4",
        "2147483647",
        "-2147483648",
        "2147483648",
        "two",
        "3 pcs",
    ],
    "unit_price": [
        "2.505",
        "-2.505",
        "1e2",
        ".5",
        "5.",
        "$9.50",
        "9,50",
        "NaN",
        "0",
        "99999999.99",
        "99999999.995",
    ],
    "discount_pct": ["12.345", "10%", "-5", "30.01", "100", "150", "999.99", "1000"],
    "payment_method": ["cash", " PayPal ", "Gift Card"],
    "region": ["north", "\tNorth", "Süd", "Wast"],
    "order_status": [" completed ", "Completed\t", "Canceled", "straße", "COMPLÉTÉ"],
}


def random_sale(random: Random, dirt: float = 0.06) -> dict[str, str | None]:
    """Generate a raw sales row with skewed keys.

    One order, one customer and one product each account for about a third of the generated rows.
    """

    def sample_skewed_key(prefix: str, cardinality: int) -> str:
        return (
            f"{prefix}{1 if random.random() < 1 / 3 else random.randrange(cardinality)}"
        )

    order_date = date(2024, 12, 31) - timedelta(
        days=random.randrange(random.choice([40, 130, 500]))
    )
    row = make_sale(
        order_id=sample_skewed_key("ORD-", 150),
        order_date=order_date.isoformat(),
        customer_id=sample_skewed_key("CUST-", 40),
        product_name=sample_skewed_key("Item ", 12),
        category=random.choice(["Books", "Sports"]),
        quantity=str(random.randint(1, 5)),
        unit_price=f"{random.uniform(5, 60):.2f}",
        discount_pct=random.choice(["0", "10", "12.5", "20", "30"]),
        payment_method=random.choice(PAYMENT_METHODS),
        region=random.choice(["North", "South"]),
        order_status=random.choice(
            ["Completed"] * 4 + ["Pending", "Pending", "Returned", "Cancelled"]
        ),
    )
    return row | {
        name: random.choice([None, None, "", " ", *DIRTY_VALUES[name]])
        for name in row
        if random.random() < dirt
    }


def generate_extract_rows(random: Random) -> list[dict]:
    dirty_rows = [
        make_sale(**{name: value})
        for name, values in DIRTY_VALUES.items()
        for value in [None, "", " ", *values]
    ]
    rows = (
        [random_sale(random) for _ in range(900)]
        + dirty_rows
        + [dict.fromkeys(RAW_COLUMNS)] * 2
    )
    return rows + rows[:20] + [make_sale(order_id="ORD-COPY")] * 100


def deliveries(random: Random, count: int = 500) -> list[dict]:
    """Generate delivery records in random order.

    Load times fall on whole days or one microsecond later, to test exact deadline boundaries.
    """
    records = [
        make_delivery(
            i,
            timestamp_at(24 * random.randrange(60), random.randrange(2)),
            **random_sale(random),
        )
        for i in range(count)
    ]
    records += records[: count // 10] + records[-1:] * (count // 2)
    random.shuffle(records)
    return records


def deletions(random: Random, count: int = 150) -> list[dict]:
    records = [
        make_deletion(
            i,
            timestamp_at(24 * random.randrange(60), random.randrange(2)),
            random_sale(random)["order_id"],
        )
        for i in range(count)
    ]
    return records + records[:20]


def csv_text(
    random: Random,
    columns: list[str],
    n_rows: int,
    dirt: float = 0.06,
    **dialect: object,
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow(columns)
    for _ in range(n_rows):
        row = random_sale(random, dirt)
        writer.writerow(
            [
                (row.get(name.lower(), "extra") or "").replace("\r\n", " ")
                for name in columns
            ]
        )
    return buffer.getvalue()


def generate_landing_files(random: Random) -> dict[str, str]:
    standard_csv = csv_text(random, RAW_COLUMNS, 40)
    ragged_lines = [
        HEADER,
        make_csv_line(),
        make_csv_line() + ",",
        "ORD-2,2024-03-05",
        HEADER,
        ",,,,,,,,,,",
        '"a,b"',
        HEADER,
    ]
    return {
        "/v/dev/usual.csv": standard_csv,
        "/v/dev/copy of usual [1]*.csv": standard_csv,
        "/v/dev/_hidden.csv.gz": standard_csv,
        "/v/dev/deeper/usual.csv": standard_csv,
        "/v/dev/reordered.csv": csv_text(
            random, RAW_COLUMNS[::-1], 10, lineterminator="\r"
        ),
        "/v/dev/quoted.csv": "\ufeff"
        + csv_text(random, HEADER.upper().split(","), 10, quoting=csv.QUOTE_ALL),
        "/v/dev/drifted.csv": csv_text(
            random, ["note", *RAW_COLUMNS[2:], "region", " order_id", ""], 10
        ),
        "/v/dev/ragged.csv": "\n \t\r\n" + "\n\n".join(ragged_lines),
        "/v/dev/empty.csv": "",
        "/v/dev/also empty.csv": "",
        "/v/dev/mark only.csv": "\ufeff\n",
        "/v/dev2/other.csv": csv_text(random, RAW_COLUMNS, 5),
        "/v/prd/tidy.csv": csv_text(random, RAW_COLUMNS, 30, dirt=0),
        "/v/unsold/pending.csv": f"{HEADER}\n{make_csv_line(order_status='Pending')}",
        "/v/trial/header.csv": HEADER + "\r\n",
        "../ü=%41:" + "long" * 80: f"{HEADER}\n{make_csv_line()}",
    }


def make_environment_rows() -> list[dict]:
    def make_config_json(env_name: str) -> str:
        return json.dumps(
            {"catalog": env_name, "schema": "retail", "volume_path": f"/v/{env_name}"}
        )

    rows = [
        ("dev", None, None, None, make_config_json("dev")),
        ("prd", "prd", "retail", "/v/prd", make_config_json("dev")),
        ("prd twin", "PRD", "retail", "/v/unsold", "{}"),
        ("trial", " \t", "scratch", "/v/dev", make_config_json("trial")),
        ("odd names", "a.b `c`", "", "/v/nowhere", "{}"),
        ("not json", "x", None, "/v/dev", "{catalog"),
        (
            "not text",
            "",
            "s",
            "/v/dev",
            '{"catalog": 1, "schema": "s", "volume_path": "/v/dev"}',
        ),
    ]
    columns = [
        "env_name",
        "param_catalog",
        "param_schema",
        "param_volume_path",
        "config_json",
    ]
    return [dict(zip(columns, row, strict=True)) for row in rows]


def write_edge_case_datasets(output_dir: Path, seed: int = 7) -> str:
    random = Random(seed)
    latest_rows = generate_extract_rows(random)
    previous_rows = (
        latest_rows[60:-30]
        + [random_sale(random) for _ in range(40)]
        + [make_sale(order_id="ORD-GONE", region="Gone")]
    )
    files = [
        {
            "file_path": path,
            "landed_at": timestamp_at(random.randrange(3)),
            "csv_text": text,
        }
        for path, text in generate_landing_files(random).items()
    ]
    tables = (
        latest_rows,
        previous_rows,
        deliveries(random),
        files,
        make_environment_rows(),
        deletions(random),
    )
    for dataset, rows in zip(DATASETS, tables, strict=True):
        write_parquet(output_dir / f"{dataset.name}.parquet", rows, dataset.schema)
    return str(output_dir)


def write_empty_datasets(output_dir: Path) -> str:
    for dataset in DATASETS:
        write_parquet(output_dir / f"{dataset.name}.parquet", [], dataset.schema)
    return str(output_dir)
