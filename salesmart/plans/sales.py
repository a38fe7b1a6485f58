"""Sales reports over the fact table.

Every report is a grouped aggregation of fact rows. Sums of money use `exact_sum`,
so a total does not depend on partitioning; a NaN amount makes its group's sum NaN.
Grouping keys are raw text: case and white space make different groups, and a
NULL key (a line without a header) is a group of its own.

Reports take fact rows, or fact rows summed up per order, category and sub-category with
their number in `lines`. Summed rows are far fewer, and a very large order is a few of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import exact_sum, ratio, sql_exact_sum, sql_ratio
from salesmart.operators.enrich import SALES_FACT_SQL


def _totals() -> list[Column]:
    return [
        exact_sum(F.col("amount")).alias("sales"),
        exact_sum(F.col("profit")).alias("profit"),
        F.sum("quantity").cast("bigint").alias("quantity"),
    ]


def _lines(rows: DataFrame) -> Column:
    """How many fact rows; `rows` may hold sums of several, with their number in `lines`."""
    return (F.sum("lines") if "lines" in rows.columns else F.count(F.lit(1))).alias("lines")


def _orders() -> Column:
    return F.count_distinct("order_id").alias("orders")


def _with_header(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_period").isNotNull())


def sales_vs_target(fact: DataFrame) -> DataFrame:
    """Monthly sales, profit and quantity per category with the month's target and attainment.

    The target repeats on every line of its month and category, so it is taken once
    (the largest), never summed.
    """
    grouped = fact.groupBy("order_period", "category").agg(*_totals(), F.max("target").alias("target"))
    return grouped.select(
        "order_period",
        "category",
        "sales",
        "profit",
        "quantity",
        "target",
        ratio(F.col("sales"), F.col("target")).alias("attainment"),
    )


def yearly_sales_vs_target(monthly: DataFrame) -> DataFrame:
    """Per year and category: sales against the sum of the monthly targets of months with sales."""
    grouped = (
        monthly.where(F.col("order_period").isNotNull())
        .groupBy(F.substring("order_period", 1, 4).cast("int").alias("year"), "category")
        .agg(
            F.count(F.lit(1)).alias("months"),
            F.count("target").alias("months_with_target"),
            exact_sum(F.col("sales")).alias("sales"),
            exact_sum(F.col("profit")).alias("profit"),
            exact_sum(F.col("target")).alias("target"),
        )
    )
    return grouped.withColumn("attainment", ratio(F.col("sales"), F.col("target")))


def category_sales_vs_target_ytd(monthly: DataFrame) -> DataFrame:
    """Per category and month: sales and target so far in the calendar year, and attainment.

    Running totals over the monthly rows of `sales_vs_target` (months with sales), in
    month order within each category and year, the view a sales dashboard keeps. A
    month without a target adds nothing to the year-to-date target. The window works
    on one row per category and month, so its partitions stay small at any input size.
    """
    by_month = monthly.where(F.col("order_period").isNotNull()).select(
        "category",
        F.substring("order_period", 1, 4).cast("int").alias("year"),
        "order_period",
        "sales",
        "target",
    )
    so_far = (
        Window.partitionBy("category", "year")
        .orderBy("order_period")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return by_month.select(
        "category",
        "year",
        "order_period",
        "sales",
        "target",
        exact_sum(F.col("sales"), so_far).alias("ytd_sales"),
        exact_sum(F.col("target"), so_far).alias("ytd_target"),
    ).withColumn("ytd_attainment", ratio(F.col("ytd_sales"), F.col("ytd_target")))


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Totals per calendar month of the order date (NULL month: lines without a header)."""
    return fact.groupBy("order_period").agg(_lines(fact), _orders(), *_totals())


def daily_sales(fact: DataFrame) -> DataFrame:
    """Totals per order date."""
    return fact.groupBy("order_date").agg(_lines(fact), *_totals())


def sales_by_state(fact: DataFrame) -> DataFrame:
    return fact.groupBy("state").agg(_orders(), _lines(fact), *_totals())


def sales_by_city(fact: DataFrame) -> DataFrame:
    return fact.groupBy("state", "city").agg(_orders(), _lines(fact), *_totals())


def state_monthly_sales(fact: DataFrame) -> DataFrame:
    return _with_header(fact).groupBy("state", "order_period").agg(_orders(), _lines(fact), *_totals())


def sales_by_category(fact: DataFrame) -> DataFrame:
    """Sales, profit and margin per category and sub-category."""
    grouped = fact.groupBy("category", "sub_category").agg(_lines(fact), *_totals())
    return grouped.withColumn("margin", ratio(F.col("profit"), F.col("sales")))


def sub_category_rank(by_category: DataFrame) -> DataFrame:
    """Sub-categories ranked by sales within their category (ties share a rank), with their share.

    The window is partitioned by category; its input is already one row per
    sub-category, so each window partition is small.
    """
    rows = by_category.where(~F.isnan("sales"))
    per_category = Window.partitionBy("category")
    return rows.select(
        "category",
        "sub_category",
        "sales",
        ratio(F.col("sales"), exact_sum(F.col("sales"), per_category)).alias("share"),
        F.rank().over(per_category.orderBy(F.col("sales").desc())).cast("bigint").alias("rank"),
    )


def category_share_by_state(fact: DataFrame) -> DataFrame:
    """Each category's share of its state's sales."""
    grouped = fact.where(F.col("state").isNotNull()).groupBy("state", "category").agg(
        exact_sum(F.col("amount")).alias("sales")
    )
    state_total = exact_sum(F.col("sales"), Window.partitionBy("state"))
    return grouped.select("state", "category", "sales", ratio(F.col("sales"), state_total).alias("share"))


def month_over_month_growth(monthly: DataFrame) -> DataFrame:
    """Monthly sales per category against the same category's sales in the calendar month before.

    The row before counts only if it is that month, so a gap month gives NULL.
    """
    current = monthly.where(F.col("order_period").isNotNull())
    before = F.lag(F.struct("order_period", "sales")).over(Window.partitionBy("category").orderBy("order_period"))
    month_before = F.date_format(F.add_months(F.to_date(F.concat("order_period", F.lit("-01"))), -1), "yyyy-MM")
    with_before = current.select("category", "order_period", "sales", before.alias("before"))
    return with_before.select(
        "category",
        "order_period",
        "sales",
        F.when(F.col("before.order_period") == month_before, F.col("before.sales")).alias("prev_sales"),
    ).withColumn("growth", ratio(F.col("sales"), F.col("prev_sales")) - 1)


def order_totals(fact: DataFrame) -> DataFrame:
    """Totals per order id; has_header tells whether its rows carry a header."""
    return fact.groupBy("order_id").agg(
        _lines(fact), *_totals(), F.max(F.col("order_date").isNotNull()).alias("has_header")
    )


def _top(rows: DataFrame, measure: str, k: int) -> DataFrame:
    """Rows whose rank by `measure` (1 + rows strictly greater) is at most k, ties included.

    With a limit on the rank, each task passes on only its own top rows.
    """
    rank = F.rank().over(Window.orderBy(F.col(measure).desc())).cast("bigint")
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def top_orders_by_sales(totals: DataFrame, k: int = 10) -> DataFrame:
    rows = totals.where(~F.isnan("sales")).select("order_id", "sales", "lines")
    return _top(rows, "sales", k)


def largest_orders_by_lines(totals: DataFrame, k: int = 20) -> DataFrame:
    """The orders with the most fact rows and their share of all fact rows.

    Any number of orders can tie for the last place. So the line counts are ranked, not the
    orders: only few counts are different, as n of them need n * n / 2 lines.
    """
    orders = totals.select("order_id", "lines")
    counts = orders.groupBy("lines").agg(F.count(F.lit(1)).alias("n"))
    larger = Window.orderBy(F.col("lines").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.select(
        "lines",
        (F.col("lines") / F.sum(F.col("lines") * F.col("n")).over(Window.partitionBy())).alias("share"),
        (F.coalesce(F.sum("n").over(larger), F.lit(0)) + 1).alias("rank"),
    ).where(F.col("rank") <= k)
    return orders.join(F.broadcast(ranked), "lines").select("order_id", "lines", "share", "rank")  # at most k ranks


def loss_making_orders(totals: DataFrame) -> DataFrame:
    return totals.where(F.col("profit") < 0).select(
        "order_id", "sales", "profit", ratio(F.col("profit"), F.col("sales")).alias("margin")
    )


def customer_summary(fact: DataFrame) -> DataFrame:
    """Per raw customer name: orders, lines, sales, profit, first and last order date."""
    return _with_header(fact).groupBy("customer_name").agg(
        _orders(),
        _lines(fact),
        exact_sum(F.col("amount")).alias("sales"),
        exact_sum(F.col("profit")).alias("profit"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def top_customers(summary: DataFrame, k: int = 10) -> DataFrame:
    rows = summary.where(~F.isnan("sales")).select("customer_name", "sales", "orders")
    return _top(rows, "sales", k)


def new_vs_returning_customers(fact: DataFrame) -> DataFrame:
    """Per month: distinct customers, those ordering for the first time, and the rest."""
    active = _with_header(fact).select("customer_name", "order_period").distinct()
    first = F.min("order_period").over(Window.partitionBy("customer_name"))  # a row for each month
    return (
        active.withColumn("first_period", first)
        .groupBy("order_period")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("order_period") == F.col("first_period")).alias("new_customers"),
        )
        .withColumn("returning_customers", F.col("customers") - F.col("new_customers"))
    )


def average_order_value_by_month(fact: DataFrame) -> DataFrame:
    grouped = _with_header(fact).groupBy("order_period").agg(_orders(), exact_sum(F.col("amount")).alias("sales"))
    return grouped.withColumn("avg_order_value", F.col("sales") / F.col("orders"))


# Relative standard deviation of the distinct-count sketch; well inside a 10% error bound.
DISTINCT_RSD = 0.02


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customer names per month (HyperLogLog++), exact distinct orders.

    Names and order ids are told apart in rows of their own, so there is one sketch for each month. Beside
    a distinct count in the same aggregation, Spark would keep a sketch for each order.
    """
    name = F.struct("customer_name", F.lit(None).cast("string").alias("order_id"))
    order = F.struct(F.lit(None).cast("string").alias("customer_name"), "order_id")
    each = _with_header(fact).select("order_period", F.inline(F.array(name, order))).distinct()
    return each.groupBy("order_period").agg(
        F.approx_count_distinct("customer_name", rsd).alias("customers"), F.count("order_id").alias("orders")
    )


# Relative rank error of the quantile sketch is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_amount_quantiles_by_category(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of line amount per category, NaN amounts left out."""
    rows = fact.where(~F.isnan("amount") & F.col("amount").isNotNull())
    quantiles = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), quantiles.alias("q"))
        .select("category", "n", F.col("q")[0].alias("median_amount"), F.col("q")[1].alias("p90_amount"))
    )


# ---- reference SQL (DuckDB) for the reports above ------------------------------

_SQL_TOTALS = (
    f"{sql_exact_sum('amount')} AS sales, {sql_exact_sum('profit')} AS profit, sum(quantity)::BIGINT AS quantity"
)
_SQL_MONTHLY = f"""SELECT order_period, category, {_SQL_TOTALS}, max(target) AS target
  FROM fact GROUP BY order_period, category"""

SALES_VS_TARGET_SQL = f"""WITH {SALES_FACT_SQL}, m AS ({_SQL_MONTHLY})
SELECT order_period, category, sales, profit, quantity, target, {sql_ratio('sales', 'target')} AS attainment FROM m"""

YEARLY_SALES_VS_TARGET_SQL = f"""WITH {SALES_FACT_SQL}, m AS ({_SQL_MONTHLY}),
y AS (
  SELECT left(order_period, 4)::INT AS year, category, count(*) AS months, count(target) AS months_with_target,
         {sql_exact_sum('sales')} AS sales, {sql_exact_sum('profit')} AS profit, {sql_exact_sum('target')} AS target
  FROM m WHERE order_period IS NOT NULL GROUP BY year, category
)
SELECT *, {sql_ratio('sales', 'target')} AS attainment FROM y"""

_SQL_SO_FAR = "OVER (PARTITION BY category, year ORDER BY order_period ROWS UNBOUNDED PRECEDING)"

CATEGORY_SALES_VS_TARGET_YTD_SQL = f"""WITH {SALES_FACT_SQL}, m AS ({_SQL_MONTHLY}),
c AS (SELECT category, left(order_period, 4)::INT AS year, order_period, sales, target
      FROM m WHERE order_period IS NOT NULL),
r AS (SELECT *, {sql_exact_sum('sales', _SQL_SO_FAR)} AS ytd_sales,
             {sql_exact_sum('target', _SQL_SO_FAR)} AS ytd_target FROM c)
SELECT *, {sql_ratio('ytd_sales', 'ytd_target')} AS ytd_attainment FROM r"""

MONTHLY_SALES_SQL = f"""WITH {SALES_FACT_SQL}
SELECT order_period, count(*) AS lines, count(DISTINCT order_id) AS orders, {_SQL_TOTALS}
FROM fact GROUP BY order_period"""

DAILY_SALES_SQL = f"""WITH {SALES_FACT_SQL}
SELECT order_date, count(*) AS lines, {_SQL_TOTALS} FROM fact GROUP BY order_date"""

SALES_BY_STATE_SQL = f"""WITH {SALES_FACT_SQL}
SELECT state, count(DISTINCT order_id) AS orders, count(*) AS lines, {_SQL_TOTALS} FROM fact GROUP BY state"""

SALES_BY_CITY_SQL = f"""WITH {SALES_FACT_SQL}
SELECT state, city, count(DISTINCT order_id) AS orders, count(*) AS lines, {_SQL_TOTALS}
FROM fact GROUP BY state, city"""

STATE_MONTHLY_SALES_SQL = f"""WITH {SALES_FACT_SQL}
SELECT state, order_period, count(DISTINCT order_id) AS orders, count(*) AS lines, {_SQL_TOTALS}
FROM fact WHERE order_period IS NOT NULL GROUP BY state, order_period"""

_SQL_BY_CATEGORY = f"""SELECT category, sub_category, count(*) AS lines, {_SQL_TOTALS}
  FROM fact GROUP BY category, sub_category"""

SALES_BY_CATEGORY_SQL = f"""WITH {SALES_FACT_SQL}, c AS ({_SQL_BY_CATEGORY})
SELECT *, {sql_ratio('profit', 'sales')} AS margin FROM c"""

SUB_CATEGORY_RANK_SQL = f"""WITH {SALES_FACT_SQL}, c AS ({_SQL_BY_CATEGORY})
SELECT category, sub_category, sales,
       {sql_ratio('sales', 'sum(sales) OVER (PARTITION BY category)')} AS share,
       rank() OVER (PARTITION BY category ORDER BY sales DESC) AS rank
FROM c WHERE NOT isnan(sales)"""

CATEGORY_SHARE_BY_STATE_SQL = f"""WITH {SALES_FACT_SQL},
s AS (SELECT state, category, {sql_exact_sum('amount')} AS sales FROM fact WHERE state IS NOT NULL GROUP BY state, category)
SELECT state, category, sales, {sql_ratio('sales', 'sum(sales) OVER (PARTITION BY state)')} AS share FROM s"""

MONTH_OVER_MONTH_GROWTH_SQL = f"""WITH {SALES_FACT_SQL}, m AS ({_SQL_MONTHLY}),
c AS (SELECT category, order_period, sales FROM m WHERE order_period IS NOT NULL)
SELECT c.category, c.order_period, c.sales, p.sales AS prev_sales,
       {sql_ratio('c.sales', 'p.sales')} - 1 AS growth
FROM c LEFT JOIN c p ON p.category = c.category
  AND strftime(strptime(p.order_period || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH, '%Y-%m') = c.order_period"""

_SQL_ORDER_TOTALS = f"""SELECT order_id, count(*) AS lines, {_SQL_TOTALS}, bool_or(order_date IS NOT NULL) AS has_header
  FROM fact GROUP BY order_id"""

ORDER_TOTALS_SQL = f"""WITH {SALES_FACT_SQL} {_SQL_ORDER_TOTALS}"""

TOP_ORDERS_BY_SALES_SQL = f"""WITH {SALES_FACT_SQL}, o AS ({_SQL_ORDER_TOTALS}),
r AS (SELECT order_id, sales, lines, rank() OVER (ORDER BY sales DESC) AS rank FROM o WHERE NOT isnan(sales))
SELECT * FROM r WHERE rank <= 10"""

LARGEST_ORDERS_BY_LINES_SQL = f"""WITH {SALES_FACT_SQL}, o AS ({_SQL_ORDER_TOTALS}),
r AS (SELECT order_id, lines, lines / sum(lines) OVER () AS share, rank() OVER (ORDER BY lines DESC) AS rank FROM o)
SELECT * FROM r WHERE rank <= 20"""

LOSS_MAKING_ORDERS_SQL = f"""WITH {SALES_FACT_SQL}, o AS ({_SQL_ORDER_TOTALS})
SELECT order_id, sales, profit, {sql_ratio('profit', 'sales')} AS margin FROM o WHERE profit < 0"""

_SQL_CUSTOMERS = f"""SELECT customer_name, count(DISTINCT order_id) AS orders, count(*) AS lines,
         {sql_exact_sum('amount')} AS sales, {sql_exact_sum('profit')} AS profit,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM fact WHERE order_period IS NOT NULL GROUP BY customer_name"""

CUSTOMER_SUMMARY_SQL = f"""WITH {SALES_FACT_SQL} {_SQL_CUSTOMERS}"""

TOP_CUSTOMERS_SQL = f"""WITH {SALES_FACT_SQL}, c AS ({_SQL_CUSTOMERS}),
r AS (SELECT customer_name, sales, orders, rank() OVER (ORDER BY sales DESC) AS rank FROM c WHERE NOT isnan(sales))
SELECT * FROM r WHERE rank <= 10"""

NEW_VS_RETURNING_CUSTOMERS_SQL = f"""WITH {SALES_FACT_SQL}, c AS ({_SQL_CUSTOMERS}),
a AS (SELECT DISTINCT customer_name, order_period FROM fact WHERE order_period IS NOT NULL)
SELECT order_period, count(*) AS customers,
       count(*) FILTER (WHERE strftime(first_order_date, '%Y-%m') = order_period) AS new_customers,
       count(*) FILTER (WHERE strftime(first_order_date, '%Y-%m') <> order_period) AS returning_customers
FROM a JOIN c USING (customer_name) GROUP BY order_period"""

AVERAGE_ORDER_VALUE_BY_MONTH_SQL = f"""WITH {SALES_FACT_SQL},
m AS (SELECT order_period, count(DISTINCT order_id) AS orders, {sql_exact_sum('amount')} AS sales
      FROM fact WHERE order_period IS NOT NULL GROUP BY order_period)
SELECT *, sales / orders AS avg_order_value FROM m"""

APPROX_DISTINCT_CUSTOMERS_BY_MONTH_SQL = f"""WITH {SALES_FACT_SQL}
SELECT order_period, count(DISTINCT customer_name) AS customers, count(DISTINCT order_id) AS orders
FROM fact WHERE order_period IS NOT NULL GROUP BY order_period"""
