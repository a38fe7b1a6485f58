"""Joining order lines to their headers and targets.

The fact table is

    valid order lines  LEFT JOIN valid headers          ON order_id (byte-equal)
                       LEFT JOIN de-duplicated targets  ON (order month, category)

Lines are the left side: a line without a header keeps NULL header and target
columns, and m header copies times n lines give m x n rows. The header join is a
shuffle join on order_id; one order can hold a large share of all lines, which
adaptive execution splits into several tasks (skew join), and no step gathers an
order's lines into one row. Each task holds its headers in a hash table and passes the
lines by, so an order's lines are never sorted in one task's memory. Targets do not grow with the data and are broadcast
after their size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import exact_sum
from salesmart.operators.broadcast import broadcast_if_small
from salesmart.operators.validate import VALID_ROWS_SQL
from salesmart.schemas import SALES_FACT_COLUMNS


def summed_lines(details: DataFrame) -> DataFrame:
    """Valid lines summed up per order, category and sub-category; `lines` says how many each row stands for.

    An order with a large share of all lines enters the header join as a few rows.
    """
    return details.groupBy("order_id", "category", "sub_category").agg(
        exact_sum(F.col("amount")).alias("amount"),
        exact_sum(F.col("profit")).alias("profit"),
        F.sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
    )


def join_details_orders(details: DataFrame, orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each valid line with every valid header of its order id (left join).

    The line's file_name, line_no and lines come along when present, and any `keep` columns.
    """
    header_cols = orders.select(
        "order_id", "order_date", "customer_name", "state", "city", "order_period"
    ).hint("shuffle_hash")
    line_cols = details.select(
        "order_id", "amount", "profit", "quantity", "category", "sub_category", *(
            [c for c in ("file_name", "line_no", "lines") if c in details.columns]
        ), *keep
    )
    return line_cols.join(header_cols, "order_id", "left")


def join_sales_targets(lines: DataFrame, targets: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add month_of_order_date, target and sales_target_period for the line's month and category, and any `keep` columns."""
    side = broadcast_if_small(
        targets.select(
            F.col("sales_target_period"),
            F.col("category").alias("target_category"),
            "month_of_order_date",
            "target",
            *keep,
        )
    )
    cond = (lines["order_period"] == side["sales_target_period"]) & (
        lines["category"] == side["target_category"]
    )
    return lines.join(side, cond, "left").drop("target_category")


def project_sales_fact(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 14 fact columns in table order, plus any requested extra columns."""
    return rows.select(*SALES_FACT_COLUMNS, *keep)


def sales_fact(details: DataFrame, orders: DataFrame, targets: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows from valid lines, valid headers and de-duplicated targets."""
    return project_sales_fact(join_sales_targets(join_details_orders(details, orders), targets), keep)


# Reference SQL (DuckDB): the fact rows, continuing the CTEs of VALID_ROWS_SQL with
# tdd (one target per raw key) and fact (the 14 columns plus the line's file_name).
SALES_FACT_SQL = f"""{VALID_ROWS_SQL},
tdd AS (
  SELECT month_of_order_date, category, arg_max(target, line_no) AS target,
         arg_max(sales_target_period, line_no) AS sales_target_period, max(line_no) AS line_no
  FROM tgt_v GROUP BY month_of_order_date, category
),
fact AS (
  SELECT d.order_id, d.amount, d.profit, d.quantity, d.category, d.sub_category,
         h.order_date, h.customer_name, h.state, h.city, strftime(h.order_date, '%Y-%m') AS order_period,
         t.month_of_order_date, t.target, t.sales_target_period, d.file_name
  FROM det_v d
  LEFT JOIN hdr_v h ON d.order_id = h.order_id
  LEFT JOIN tdd t ON strftime(h.order_date, '%Y-%m') = t.sales_target_period AND d.category = t.category
)"""

BATCH_SALES_FACT_SQL = f"""WITH {SALES_FACT_SQL}
SELECT {", ".join(SALES_FACT_COLUMNS)} FROM fact"""
