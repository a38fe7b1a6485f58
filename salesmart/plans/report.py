"""The two-page sales report, as one long table of figures.

Page 1, sales overview: overall totals; sales, profit and quantity per category;
sales and profit per state; profit per month; the ten best customers.
Page 2, targets: per month and category, sales against the month's target and the
attainment.

Each figure is one row (page, panel, dimension, period, measure, value), so a
dashboard can lay the panels out without knowing how they were computed. Every
panel is an aggregation of the fact rows; the panels are unioned, never joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import exact_sum
from salesmart.plans import sales

REPORT_COLUMNS = ("page", "panel", "dimension", "period", "measure", "value")


def _panel(rows: DataFrame, page: int, panel: str, dimension, period, measures: list[str]) -> DataFrame:
    long = rows.select(
        F.lit(page).alias("page"),
        F.lit(panel).alias("panel"),
        (dimension if dimension is not None else F.lit(None)).cast("string").alias("dimension"),
        (period if period is not None else F.lit(None)).cast("string").alias("period"),
        *[F.col(m).cast("double").alias(m) for m in measures],
    ).unpivot(["page", "panel", "dimension", "period"], measures, "measure", "value")
    return long.select(*REPORT_COLUMNS)


def report_pages(fact: DataFrame) -> DataFrame:
    """All figures of both report pages, computed from the fact rows."""
    totals = fact.agg(
        exact_sum(F.col("amount")).alias("sales"),
        exact_sum(F.col("profit")).alias("profit"),
        F.sum("quantity").alias("quantity"),
        F.count_distinct("order_id").alias("orders"),
    )
    by_category = fact.groupBy("category").agg(
        exact_sum(F.col("amount")).alias("sales"),
        exact_sum(F.col("profit")).alias("profit"),
        F.sum("quantity").alias("quantity"),
    )
    by_state = sales.sales_by_state(fact).where(F.col("state").isNotNull())
    monthly = sales.monthly_sales(fact).where(F.col("order_period").isNotNull())
    best = sales.top_customers(sales.customer_summary(fact))
    targets = sales.sales_vs_target(fact).where(F.col("order_period").isNotNull())
    panels = [
        _panel(totals, 1, "totals", None, None, ["sales", "profit", "quantity", "orders"]),
        _panel(by_category, 1, "by_category", F.col("category"), None, ["sales", "profit", "quantity"]),
        _panel(by_state, 1, "by_state", F.col("state"), None, ["sales", "profit"]),
        _panel(monthly, 1, "monthly_profit", None, F.col("order_period"), ["profit"]),
        _panel(best, 1, "top_customers", F.col("customer_name"), None, ["sales"]),
        _panel(targets, 2, "category_target", F.col("category"), F.col("order_period"), ["sales", "target", "attainment"]),
    ]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out
