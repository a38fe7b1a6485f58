"""Data-quality reports over the landed inputs.

These answer "what did we receive and what did we set aside": reject counts per
reason and per file, repeated deliveries, orders whose lines landed before their
header, and keys that do not line up across datasets. All are aggregations over the
classified input lines; none brings rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.fields import is_blank, split_fields
from salesmart.functions.money import exact_sum, sql_exact_sum
from salesmart.operators.enrich import SALES_FACT_SQL
from salesmart.operators.validate import VALID_ROWS_SQL
from salesmart.schemas import REASONS


def split_input_fields(input_lines: DataFrame) -> DataFrame:
    """Every input line cut at every comma, empty fields kept, with the field count."""
    fields = split_fields(F.col("line"))
    return input_lines.select(
        "dataset", "file_name", "line_no", fields.alias("fields"), F.size(fields).alias("n_fields")
    )


def reject_summary(classified: DataFrame) -> DataFrame:
    """Rejected lines per (dataset, reason), with the dataset's input line count and the share.

    `classified` holds (dataset, reason) for every input line, reason NULL when valid:
    one grouped count gives both the per-reason and the per-dataset totals.
    """
    counts = classified.groupBy("dataset", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    # At most three datasets times six outcomes: the window runs over a handful of rows.
    dataset_lines = F.sum("rejected").over(Window.partitionBy("dataset"))
    return (
        counts.select("dataset", "reason", "rejected", dataset_lines.cast("bigint").alias("dataset_lines"))
        .where(F.col("reason").isNotNull())
        .select(
            "dataset",
            "reason",
            "rejected",
            "dataset_lines",
            (F.col("rejected") / F.col("dataset_lines")).alias("share"),
        )
    )


def file_quality_report(classified: DataFrame, landing: DataFrame) -> DataFrame:
    """Per landed file: lines read, valid lines and rejects per reason.

    `classified` holds (file_name, reason) for every input line of every dataset;
    reason is NULL for a valid line. Files with no line after their title get zeros.
    """
    counts = [F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reason").isNull()).alias("valid")]
    counts += [F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
    per_file = classified.groupBy("file_name").agg(*counts)
    measures = ["lines", "valid", *REASONS]
    return landing.join(per_file, "file_name", "left").select(
        "file_name",
        "dataset",
        "arrived_at",
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures],
    )


def repeated_detail_lines(detail_input_lines: DataFrame) -> DataFrame:
    """Non-blank order-line texts seen at least twice, with copies and distinct files."""
    return (
        detail_input_lines.where(~is_blank(F.col("line")))
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("file_name").alias("files"))
        .where(F.col("copies") >= 2)
    )


def city_in_several_states(valid_orders: DataFrame) -> DataFrame:
    """Cities found under two or more distinct raw state values, with those states sorted."""
    pairs = valid_orders.select("city", "state").distinct()
    return (
        pairs.groupBy("city")
        .agg(F.count(F.lit(1)).alias("n_states"), F.sort_array(F.collect_list("state")).alias("states"))
        .where(F.col("n_states") >= 2)
    )


def _with_arrival(rows: DataFrame, landing: DataFrame) -> DataFrame:
    """Rows with the arrived_at of the file they came from (the landing list is one row per file)."""
    return rows.join(landing.select("file_name", "arrived_at"), "file_name", "left")


def lines_before_header(valid_orders: DataFrame, valid_details: DataFrame, landing: DataFrame) -> DataFrame:
    """Orders with valid lines that landed before the first valid header of the order."""
    header_arrival = (
        _with_arrival(valid_orders.select("file_name", "order_id"), landing)
        .groupBy("order_id")
        .agg(F.min("arrived_at").alias("header_arrival"))
    )
    # Pre-aggregate the lines per (order, file) before joining: a hot order then
    # contributes one row per file, not one per line.
    line_files = valid_details.groupBy("order_id", "file_name").agg(F.count(F.lit(1)).alias("n"))
    lines = _with_arrival(line_files, landing).join(header_arrival, "order_id")
    early = lines.where(F.col("arrived_at") < F.col("header_arrival"))
    return early.groupBy("order_id").agg(
        F.sum("n").cast("bigint").alias("early_lines"),
        F.min("arrived_at").alias("first_line_arrival"),
        F.first("header_arrival").alias("header_arrival"),
    )


# Lines whose order date lies further back than this many days count as late.
LATE_AFTER_DAYS = 30
SECONDS_PER_DAY = 86400


def arrival_lag_by_month(fact_with_file: DataFrame, landing: DataFrame) -> DataFrame:
    """Days from order date to line arrival, per order month, over fact rows with a header.

    `fact_with_file` is the fact table with the source file_name of each line kept.
    """
    rows = _with_arrival(
        fact_with_file.where(F.col("order_date").isNotNull())
        .groupBy("file_name", "order_period", "order_date")
        .agg(F.count(F.lit(1)).alias("n")),
        landing,
    )
    # Day numbers since 1970-01-01: the arrival's is taken in UTC, whatever the session time zone.
    arrival_day = F.floor(F.unix_seconds(F.col("arrived_at")) / SECONDS_PER_DAY)
    lag = arrival_day - F.unix_date(F.col("order_date"))
    return (
        rows.select("order_period", "n", lag.alias("lag_days"))
        .groupBy("order_period")
        .agg(
            F.sum("n").alias("lines"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
            F.sum(F.when(F.col("lag_days") > LATE_AFTER_DAYS, F.col("n")).otherwise(0)).alias("late_lines"),
        )
    )


def lines_without_target(fact: DataFrame) -> DataFrame:
    """Fact rows with no target, per order month and category."""
    return (
        fact.where(F.col("target").isNull())
        .groupBy("order_period", "category")
        .agg(F.count(F.lit(1)).alias("lines"), exact_sum(F.col("amount")).alias("sales"))
    )


def targets_without_sales(targets: DataFrame, fact: DataFrame) -> DataFrame:
    """De-duplicated targets whose month and category have no fact row."""
    sold = fact.where(F.col("order_period").isNotNull()).select(
        F.col("order_period").alias("sales_target_period"), "category"
    ).distinct()
    return targets.join(sold, ["sales_target_period", "category"], "left_anti").select(
        "month_of_order_date", "category", "sales_target_period", "target"
    )


def fanout_reconciliation(valid_details: DataFrame, fact: DataFrame) -> DataFrame:
    """Per category: valid lines and their sales against fact rows and fact sales."""
    lines = valid_details.groupBy("category").agg(
        F.count(F.lit(1)).alias("valid_lines"), exact_sum(F.col("amount")).alias("line_sales")
    )
    rows = fact.groupBy("category").agg(
        F.count(F.lit(1)).alias("fact_rows"), exact_sum(F.col("amount")).alias("fact_sales")
    )
    return lines.join(rows, "category", "full").select(
        "category",
        F.coalesce("valid_lines", F.lit(0)).cast("bigint").alias("valid_lines"),
        "line_sales",
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
        "fact_sales",
        (F.coalesce("fact_rows", F.lit(0)) - F.coalesce("valid_lines", F.lit(0))).cast("bigint").alias("extra_rows"),
    )


# ---- reference SQL (DuckDB) for the reports above ------------------------------

SPLIT_INPUT_FIELDS_SQL = f"""WITH {VALID_ROWS_SQL}
SELECT dataset, file_name, line_no, string_split(line, ',') AS fields,
       len(string_split(line, ','))::INT AS n_fields
FROM inp"""

REJECT_SUMMARY_SQL = f"""WITH {VALID_ROWS_SQL},
per_reason AS (SELECT dataset, reason, count(*) AS rejected FROM rej GROUP BY dataset, reason),
per_dataset AS (SELECT dataset, count(*) AS dataset_lines FROM inp GROUP BY dataset)
SELECT dataset, reason, rejected, dataset_lines, rejected / dataset_lines AS share
FROM per_reason JOIN per_dataset USING (dataset)"""

FILE_QUALITY_REPORT_SQL = f"""WITH {VALID_ROWS_SQL},
c AS (
  SELECT file_name, reason FROM hdr_r UNION ALL SELECT file_name, reason FROM det_r
  UNION ALL SELECT file_name, reason FROM tgt_r
),
per_file AS (
  SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS valid,
         {", ".join(f"count(*) FILTER (WHERE reason = '{r}') AS {r}" for r in REASONS)}
  FROM c GROUP BY file_name
)
SELECT l.file_name, l.dataset, l.arrived_at, coalesce(lines, 0) AS lines, coalesce(valid, 0) AS valid,
       {", ".join(f"coalesce({r}, 0) AS {r}" for r in REASONS)}
FROM landing_files l LEFT JOIN per_file USING (file_name)"""

REPEATED_DETAIL_LINES_SQL = f"""WITH {VALID_ROWS_SQL}
SELECT line, count(*) AS copies, count(DISTINCT file_name) AS files
FROM det_r WHERE reason IS DISTINCT FROM 'blank_line' GROUP BY line HAVING count(*) >= 2"""

CITY_IN_SEVERAL_STATES_SQL = f"""WITH {VALID_ROWS_SQL}
SELECT city, count(DISTINCT state) AS n_states, list_sort(list(DISTINCT state)) AS states
FROM hdr_v GROUP BY city HAVING count(DISTINCT state) >= 2"""

LINES_BEFORE_HEADER_SQL = f"""WITH {VALID_ROWS_SQL},
ha AS (SELECT order_id, min(arrived_at) AS header_arrival FROM hdr_v JOIN landing_files USING (file_name) GROUP BY order_id),
la AS (SELECT order_id, arrived_at FROM det_v JOIN landing_files USING (file_name))
SELECT order_id, count(*) AS early_lines, min(arrived_at) AS first_line_arrival, any_value(header_arrival) AS header_arrival
FROM la JOIN ha USING (order_id) WHERE arrived_at < header_arrival GROUP BY order_id"""

ARRIVAL_LAG_BY_MONTH_SQL = f"""WITH {SALES_FACT_SQL},
r AS (
  SELECT order_period,
         (floor(epoch(l.arrived_at) / 86400) - (order_date - DATE '1970-01-01'))::BIGINT AS lag_days
  FROM fact JOIN landing_files l USING (file_name) WHERE order_date IS NOT NULL
)
SELECT order_period, count(*) AS lines, max(lag_days)::INT AS max_lag_days,
       count(*) FILTER (WHERE lag_days > {LATE_AFTER_DAYS}) AS late_lines
FROM r GROUP BY order_period"""

LINES_WITHOUT_TARGET_SQL = f"""WITH {SALES_FACT_SQL}
SELECT order_period, category, count(*) AS lines, {sql_exact_sum('amount')} AS sales
FROM fact WHERE target IS NULL GROUP BY order_period, category"""

TARGETS_WITHOUT_SALES_SQL = f"""WITH {SALES_FACT_SQL}
SELECT month_of_order_date, category, sales_target_period, target FROM tdd t
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.order_period = t.sales_target_period AND f.category = t.category)"""

FANOUT_RECONCILIATION_SQL = f"""WITH {SALES_FACT_SQL},
l AS (SELECT category, count(*) AS valid_lines, {sql_exact_sum('amount')} AS line_sales FROM det_v GROUP BY category),
r AS (SELECT category, count(*) AS fact_rows, {sql_exact_sum('amount')} AS fact_sales FROM fact GROUP BY category)
SELECT coalesce(l.category, r.category) AS category, coalesce(valid_lines, 0) AS valid_lines, line_sales,
       coalesce(fact_rows, 0) AS fact_rows, fact_sales, coalesce(fact_rows, 0) - coalesce(valid_lines, 0) AS extra_rows
FROM l FULL JOIN r ON l.category = r.category"""
