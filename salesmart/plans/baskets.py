"""Which sub-categories are bought in the same order more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.validate import VALID_ROWS_SQL


def sub_categories_bought_together(valid_details: DataFrame) -> DataFrame:
    """Each pair of sub-categories found in one order, with their orders and lift.

    An order is reduced to its distinct sub-categories, and orders that hold the same ones are
    counted before pairs are formed. So neither a long order nor a common basket costs more
    than one set of pairs.
    """
    baskets = (
        valid_details.groupBy("order_id").agg(F.sort_array(F.collect_set("sub_category")).alias("items"))
        .groupBy("items").agg(F.count(F.lit(1)).alias("orders"))
    )
    firsts = baskets.select("items", "orders", F.posexplode("items").alias("at", "sub_category_a"))
    # An item with itself gives the number of its orders.
    pairs = (
        firsts.select("orders", "sub_category_a", F.explode(F.slice("items", F.col("at") + 1, F.size("items"))).alias("sub_category_b"))
        .groupBy("sub_category_a", "sub_category_b").agg(F.sum("orders").alias("orders_both"))
    )
    of_item = pairs.where(F.col("sub_category_a") == F.col("sub_category_b"))
    counts = lambda side: of_item.select(f"sub_category_{side}", F.col("orders_both").alias(f"orders_{side}"))
    total = baskets.agg(F.sum("orders").alias("all_orders"))
    return (
        pairs.where(F.col("sub_category_a") != F.col("sub_category_b"))
        .join(counts("a"), "sub_category_a").join(counts("b"), "sub_category_b").crossJoin(F.broadcast(total))  # one row
        .select(
            "sub_category_a", "sub_category_b", "orders_a", "orders_b", "orders_both",
            (F.col("orders_both") * F.col("all_orders").cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


SUB_CATEGORIES_BOUGHT_TOGETHER_SQL = f"""WITH {VALID_ROWS_SQL},
items AS (SELECT DISTINCT order_id, sub_category FROM det_v),
one AS (SELECT sub_category, count(*) AS n FROM items GROUP BY ALL),
both_ AS (
  SELECT a.sub_category AS sub_category_a, b.sub_category AS sub_category_b, count(*) AS orders_both
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.sub_category < b.sub_category GROUP BY ALL
)
SELECT sub_category_a, sub_category_b, a.n AS orders_a, b.n AS orders_b, orders_both,
       orders_both * (SELECT count(DISTINCT order_id) FROM items)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM both_ JOIN one a ON a.sub_category = sub_category_a JOIN one b ON b.sub_category = sub_category_b"""
