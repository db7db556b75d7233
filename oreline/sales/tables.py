"""Table definitions and catalog comments for the bronze, silver and gold sales layers."""

from __future__ import annotations

from oreline.sources.layout import Field, TableSpec, by_month
from oreline.sources.lineage import INGESTED_AT, RESCUED, SOURCE_FILE, UNKNOWN_FIELDS

RAW_FIELDS = (
    Field("order_id", "string", "Order number exactly as the source wrote it"),
    Field("order_date", "string", "Day of the order as text, normally year-month-day"),
    Field("customer_id", "string", "Customer number exactly as the source wrote it"),
    Field("product_name", "string", "Free-text name of the product, not cleaned"),
    Field("category", "string", "Product group, not cleaned"),
    Field("quantity", "string", "Number of units as text"),
    Field("unit_price", "string", "US dollars per unit as text"),
    Field("discount_pct", "string", "Percent taken off the price, as text"),
    Field("payment_method", "string", "How the customer paid, not cleaned"),
    Field("region", "string", "Sales territory, not cleaned"),
    Field(
        "order_status", "string", "Where the order stands, in the source's own spelling"
    ),
)
RAW_COLUMNS = [field.name for field in RAW_FIELDS]

# Schemas of the raw Parquet inputs: full extracts, and the incremental records and deletions delivered between them.
EXTRACT_SCHEMA = ", ".join(f"{name} string" for name in RAW_COLUMNS)
DELIVERY_SCHEMA = (
    f"record_id bigint, {EXTRACT_SCHEMA}, {SOURCE_FILE} string, {INGESTED_AT} timestamp"
)
DELETION_SCHEMA = f"deletion_id bigint, order_id string, {SOURCE_FILE} string, {INGESTED_AT} timestamp"

LINEAGE_FIELDS = (
    Field(SOURCE_FILE, "string", "Lineage: the file that brought the row"),
    Field(INGESTED_AT, "timestamp", "Lineage: when that file was loaded into bronze"),
)

CLEAN_FIELDS = (
    Field(
        "order_id",
        "string",
        "Order number, unchanged; meant to be unique, but not enforced",
    ),
    Field("order_date", "date", "Day of the order; null if missing or unreadable"),
    Field("customer_id", "string", "Customer number, unchanged"),
    Field("product_name", "string", "Name of the product, without outer spaces"),
    Field("category", "string", "Product group, without outer spaces"),
    Field("quantity", "int", "Number of units; null if missing or unreadable"),
    Field(
        "unit_price",
        "decimal(10,2)",
        "US dollars per unit; null if missing or unreadable",
    ),
    Field(
        "discount_pct",
        "decimal(5,2)",
        "Percent taken off the price; null if missing or unreadable",
    ),
    Field("payment_method", "string", "How the customer paid, without outer spaces"),
    Field("region", "string", "Sales territory, without outer spaces"),
    Field(
        "order_status",
        "string",
        "Where the order stands, in upper case without outer spaces",
    ),
    Field(
        "gross_amount",
        "decimal(21,2)",
        "Value of the order before its discount: units times price",
    ),
    Field(
        "net_amount",
        "decimal(27,2)",
        "Value of the order after its discount, to the cent",
    ),
)
CLEAN_COLUMNS = [field.name for field in CLEAN_FIELDS]

RECORD_ID = Field("record_id", "bigint", "The delivered record that the row comes from")

BRONZE = TableSpec(
    "bronze_sales_transactions",
    "Sales records as they landed: every value is text, and each row names its file and load time.",
    (*RAW_FIELDS, Field(RESCUED, "string"), *LINEAGE_FIELDS),
)

BRONZE_FROM_FOLDER = BRONZE.with_fields(
    Field(
        UNKNOWN_FIELDS,
        "array<struct<name:string,value:string>>",
        "Fields under header names that bronze lacks",
    )
)

SILVER = TableSpec(
    "silver_sales_transactions",
    "Sales records with typed values, tidied labels and the gross and net amount of each order.",
    (*CLEAN_FIELDS, *LINEAGE_FIELDS),
)

GOLD = TableSpec(
    "gold_sales_summary",
    "Completed sales, totalled for each day, region and category.",
    (
        Field("order_date", "date", "Day on which the orders were placed"),
        Field("region", "string", "Sales territory of the orders"),
        Field("category", "string", "Product group of the orders"),
        Field(
            "total_transactions", "bigint", "How many completed orders the cell holds"
        ),
        Field("total_units_sold", "bigint", "Units in those orders"),
        Field("total_gross_revenue", "decimal(31,2)", "Their value before discounts"),
        Field("total_net_revenue", "decimal(37,2)", "Their value after discounts"),
        Field(
            "avg_transaction_value",
            "decimal(28,2)",
            "Mean net amount of those that have one",
        ),
    ),
    keys=("order_date", "region", "category"),
)
GOLD_KEYS = list(GOLD.keys)

QUARANTINE = TableSpec(
    "quarantined_sales_transactions",
    "Bronze rows kept out of silver, with their raw values and the rules that they break.",
    (
        *RAW_FIELDS,
        Field("reasons", "string", "Names of the broken rules, joined by commas"),
        *LINEAGE_FIELDS,
    ),
)

BY_ORDER_MONTH = by_month("order_date", "order_month")
