"""Monthly category targets: one per raw key, the last revision winning.

A month label and category pair is a raw-text key: 'APR-18' and 'Apr-18' are two
keys for one period, and both survive. Later lines of the target file revise
earlier ones, so the line with the greatest line_no wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.periods import month_label_period
from salesmart.operators.enrich import SALES_FACT_SQL
from salesmart.operators.validate import VALID_ROWS_SQL


def dedupe_sales_targets(valid_targets: DataFrame) -> DataFrame:
    """(month_of_order_date, category, target, sales_target_period, line_no), one row per raw key."""
    winner = F.max_by(
        F.struct("target", "sales_target_period", "line_no"), F.struct("line_no", "file_name")
    )
    return (
        valid_targets.groupBy("month_of_order_date", "category")
        .agg(winner.alias("w"))
        .select(
            "month_of_order_date",
            "category",
            F.col("w.target").alias("target"),
            F.col("w.sales_target_period").alias("sales_target_period"),
            F.col("w.line_no").alias("line_no"),
        )
    )


def month_label_periods(target_input_lines: DataFrame) -> DataFrame:
    """Each distinct first field of the target lines with the period it denotes."""
    label = F.substring_index("line", ",", 1)
    return (
        target_input_lines.where(F.col("line").contains(","))
        .groupBy(label.alias("month_label"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("month_label", month_label_period(F.col("month_label")).alias("period"), "lines")
    )


def target_key_collisions(valid_targets: DataFrame) -> DataFrame:
    """Periods and categories with two or more valid target lines."""
    last = F.max_by("target", F.struct("line_no", "file_name"))
    return (
        valid_targets.groupBy("sales_target_period", "category")
        .agg(
            F.count(F.lit(1)).alias("valid_lines"),
            F.count_distinct("month_of_order_date").alias("labels"),
            last.alias("last_target"),
        )
        .where(F.col("valid_lines") >= 2)
    )


def target_revisions(valid_targets: DataFrame) -> DataFrame:
    """Every valid line of a target key that appears more than once, in file order.

    revision numbers the key's lines from 1; previous_target is the value the line
    replaces (NULL for the first) and change the difference. The target file does not
    grow with the order data, so the per-key window stays small.
    """
    key = Window.partitionBy("month_of_order_date", "category")
    ordered = key.orderBy("line_no", "file_name")
    previous = F.lag("target").over(ordered)
    return (
        valid_targets.select(
            "month_of_order_date",
            "category",
            "sales_target_period",
            "line_no",
            "target",
            F.count(F.lit(1)).over(key).alias("_lines"),
            F.row_number().over(ordered).cast("bigint").alias("revision"),
            previous.alias("previous_target"),
            (F.col("target") - previous).alias("change"),
        )
        .where(F.col("_lines") >= 2)
        .drop("_lines")
    )


# Reference SQL (DuckDB) for the functions above.
DEDUPE_SALES_TARGETS_SQL = f"""WITH {SALES_FACT_SQL}
SELECT month_of_order_date, category, target, sales_target_period, line_no FROM tdd"""

MONTH_LABEL_PERIODS_SQL = f"""WITH {VALID_ROWS_SQL}
SELECT f[1] AS month_label, any_value(sales_target_period) AS period, count(*) AS lines
FROM tgt WHERE len(f) >= 2 GROUP BY f[1]"""

TARGET_KEY_COLLISIONS_SQL = f"""WITH {VALID_ROWS_SQL}
SELECT sales_target_period, category, count(*) AS valid_lines,
       count(DISTINCT month_of_order_date) AS labels, arg_max(target, line_no) AS last_target
FROM tgt_v GROUP BY sales_target_period, category HAVING count(*) >= 2"""

TARGET_REVISIONS_SQL = f"""WITH {VALID_ROWS_SQL},
r AS (
  SELECT month_of_order_date, category, sales_target_period, line_no, target,
         count(*) OVER (PARTITION BY month_of_order_date, category) AS n,
         row_number() OVER (PARTITION BY month_of_order_date, category ORDER BY line_no, file_name) AS revision,
         lag(target) OVER (PARTITION BY month_of_order_date, category ORDER BY line_no, file_name) AS previous_target
  FROM tgt_v
)
SELECT month_of_order_date, category, sales_target_period, line_no, target, revision, previous_target,
       target - previous_target AS change
FROM r WHERE n >= 2"""
