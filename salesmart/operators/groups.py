"""Per-order groups of headers and lines, and fact rows rebuilt from them.

`cogroup_orders_details` gives one row per order id seen on either side, with every
valid header and every valid line of it as arrays (an absent side is an empty
array). It is an inspection and exchange format: an order's lines live in one row,
so a very large order makes one large row. The fact load itself uses the joins of
`salesmart.operators.enrich`; `expand_order_groups` rebuilds the same rows from the
groups and is kept as a cross-check of the two paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.periods import order_period, parse_order_date
from salesmart.operators.enrich import BATCH_SALES_FACT_SQL, join_sales_targets, project_sales_fact
from salesmart.schemas import HEADER_ELEMENT, LINE_ELEMENT


def cogroup_orders_details(orders: DataFrame, details: DataFrame) -> DataFrame:
    """(order_id, headers, lines) for every order id among valid headers or lines."""
    headers = orders.groupBy("order_id").agg(
        F.collect_list(
            F.struct(
                F.col("order_date_text").alias("order_date"), "customer_name", "state", "city"
            )
        ).alias("headers")
    )
    lines = details.groupBy("order_id").agg(
        F.collect_list(
            F.struct("amount", "profit", "quantity", "category", "sub_category")
        ).alias("lines")
    )
    empty_headers = F.array().cast(f"array<{HEADER_ELEMENT.simpleString()}>")
    empty_lines = F.array().cast(f"array<{LINE_ELEMENT.simpleString()}>")
    return headers.join(lines, "order_id", "full").select(
        "order_id",
        F.coalesce("headers", empty_headers).alias("headers"),
        F.coalesce("lines", empty_lines).alias("lines"),
    )


def expand_order_groups(groups: DataFrame, targets: DataFrame) -> DataFrame:
    """Every line of an order paired with every header of it (NULL header when none)."""
    lines = groups.select("order_id", "headers", F.inline("lines"))
    pairs = lines.select(
        "order_id",
        "amount",
        "profit",
        "quantity",
        "category",
        "sub_category",
        F.explode_outer("headers").alias("h"),
    )
    date = parse_order_date(F.col("h.order_date"))
    enriched = pairs.select(
        "order_id",
        "amount",
        "profit",
        "quantity",
        "category",
        "sub_category",
        date.alias("order_date"),
        F.col("h.customer_name").alias("customer_name"),
        F.col("h.state").alias("state"),
        F.col("h.city").alias("city"),
        order_period(date).alias("order_period"),
    )
    return project_sales_fact(join_sales_targets(enriched, targets))


# Reference SQL (DuckDB): rebuilt from the groups, the rows equal the joined fact rows.
EXPAND_ORDER_GROUPS_SQL = BATCH_SALES_FACT_SQL
