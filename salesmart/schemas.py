"""Column layouts shared by every job.

The three inputs are positional comma-separated files; the names below are the
fields in file order. The fact layout is the 14-column table the loads write.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Dataset labels, as used in rejects and in the list of landed files.
ORDERS = "list_of_orders"
DETAILS = "order_details"
TARGETS = "sales_target"
DATASETS = (ORDERS, DETAILS, TARGETS)

# Field names by position in each file.
ORDER_FIELDS = ("order_id", "order_date", "customer_name", "state", "city")
DETAIL_FIELDS = ("order_id", "amount", "profit", "quantity", "category", "sub_category")
TARGET_FIELDS = ("month_of_order_date", "category", "target")

# Reject reasons, in the order they are tested.
REASONS = ("blank_line", "short_row", "bad_number", "empty_field", "bad_date")

LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

INPUT_LINE_SCHEMA = StructType([StructField("dataset", StringType())] + LINE_SCHEMA.fields)

LANDING_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("dataset", StringType()),
        StructField("arrived_at", TimestampType()),
        StructField("line_end", StringType()),
    ]
)

SALES_FACT_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("amount", DoubleType()),
        StructField("profit", DoubleType()),
        StructField("quantity", LongType()),
        StructField("category", StringType()),
        StructField("sub_category", StringType()),
        StructField("order_date", DateType()),
        StructField("customer_name", StringType()),
        StructField("state", StringType()),
        StructField("city", StringType()),
        StructField("order_period", StringType()),
        StructField("month_of_order_date", StringType()),
        StructField("target", DoubleType()),
        StructField("sales_target_period", StringType()),
    ]
)
SALES_FACT_COLUMNS = tuple(f.name for f in SALES_FACT_SCHEMA.fields)

REJECT_SCHEMA = StructType(
    [
        StructField("dataset", StringType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("reason", StringType()),
        StructField("raw_line", StringType()),
    ]
)
REJECT_COLUMNS = tuple(f.name for f in REJECT_SCHEMA.fields)

HEADER_ELEMENT = StructType(
    [
        StructField("order_date", StringType()),
        StructField("customer_name", StringType()),
        StructField("state", StringType()),
        StructField("city", StringType()),
    ]
)
LINE_ELEMENT = StructType(
    [
        StructField("amount", DoubleType()),
        StructField("profit", DoubleType()),
        StructField("quantity", LongType()),
        StructField("category", StringType()),
        StructField("sub_category", StringType()),
    ]
)
ORDER_GROUP_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("headers", ArrayType(HEADER_ELEMENT)),
        StructField("lines", ArrayType(LINE_ELEMENT)),
    ]
)
