"""Validation of raw lines.

Each dataset's lines are classified in one projection: the fields are split and
parsed, and `reason` holds the first check that fails, in this order:

  blank_line   empty or white space only
  short_row    fewer fields than the dataset has
  bad_number   a numeric field without decimal (or integer) syntax, empty included
  empty_field  an empty text field
  bad_date     an order date or month label that does not parse

A NULL reason means the line is valid. Valid lines and rejects are two filters of
the same classified frame, so together they always equal the input lines.
Fields past the expected count are ignored, and nothing is trimmed: a single
space is a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.fields import decimal_core, decimal_value, field, integer_core, is_blank, split_fields
from salesmart.functions.periods import month_label_period, order_period, parse_order_date
from salesmart.schemas import (
    DETAIL_FIELDS,
    DETAILS,
    ORDER_FIELDS,
    ORDERS,
    REJECT_COLUMNS,
    TARGET_FIELDS,
    TARGETS,
)

KEY = ("file_name", "line_no")


def _reason(*checks: tuple[str, Column]) -> Column:
    out = None
    for name, failed in checks:
        out = F.when(failed, F.lit(name)) if out is None else out.when(failed, F.lit(name))
    return out


def _any_empty(cols: list[Column]) -> Column:
    cond = None
    for c in cols:
        empty = F.coalesce(c == "", F.lit(True))
        cond = empty if cond is None else (cond | empty)
    return cond


def _split(lines: DataFrame, names: tuple[str, ...], extra: dict[str, Column], keep: tuple[str, ...]) -> DataFrame:
    """Lines with their fields split once: the raw fields by name, `_n` (field count),
    `_blank`, the `keep` columns of the lines, and the `extra` columns (number cores), each
    computed once per line."""
    split = lines.select(*KEY, "line", *keep, split_fields(F.col("line")).alias("_f"))
    return split.select(
        *KEY,
        "line",
        *keep,
        *[field(F.col("_f"), i).alias(name) for i, name in enumerate(names)],
        F.size("_f").alias("_n"),
        is_blank(F.col("line")).alias("_blank"),
        *[c.alias(name) for name, c in extra.items()],
    )


def _settle(split: DataFrame, columns: list[Column]) -> DataFrame:
    """Project `columns` once per line.

    The projection is emitted through a one-element `inline`, so later filters on
    its outputs (such as `reason IS NULL`) stay above it instead of being pushed
    below and re-deriving the parsed values a second time.
    """
    return split.select(F.inline(F.array(F.struct(*columns))))


def classify_orders(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Order header lines with parsed fields and a reject reason (NULL when valid), and any `keep` columns."""
    split = _split(lines, ORDER_FIELDS, {}, keep)
    date = parse_order_date(F.col("order_date"))
    split = split.withColumn("_date", date)
    reason = _reason(
        ("blank_line", F.col("_blank")),
        ("short_row", F.col("_n") < len(ORDER_FIELDS)),
        ("empty_field", _any_empty([F.col(n) for n in ORDER_FIELDS])),
        ("bad_date", F.col("_date").isNull()),
    )
    return _settle(
        split,
        [
            *[F.col(k) for k in KEY],
            F.col("line"),
            F.col("order_id"),
            F.col("order_date").alias("order_date_text"),
            F.col("_date").alias("order_date"),
            F.col("customer_name"),
            F.col("state"),
            F.col("city"),
            reason.alias("reason"),
            *[F.col(c) for c in keep],
        ],
    )


def classify_details(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Order detail lines with typed amount, profit and quantity and a reject reason."""
    split = _split(
        lines,
        DETAIL_FIELDS,
        {
            "_amount": decimal_core(F.get(F.col("_f"), 1)),
            "_profit": decimal_core(F.get(F.col("_f"), 2)),
            "_quantity": integer_core(F.get(F.col("_f"), 3)),
        },
        keep,
    )
    amount = decimal_value(F.col("_amount"))
    profit = decimal_value(F.col("_profit"))
    quantity = F.col("_quantity").try_cast("bigint")
    reason = _reason(
        ("blank_line", F.col("_blank")),
        ("short_row", F.col("_n") < len(DETAIL_FIELDS)),
        ("bad_number", amount.isNull() | profit.isNull() | quantity.isNull()),
        ("empty_field", _any_empty([F.col("order_id"), F.col("category"), F.col("sub_category")])),
    )
    return _settle(
        split,
        [
            *[F.col(k) for k in KEY],
            F.col("line"),
            F.col("order_id"),
            amount.alias("amount"),
            profit.alias("profit"),
            quantity.alias("quantity"),
            F.col("category"),
            F.col("sub_category"),
            reason.alias("reason"),
            *[F.col(c) for c in keep],
        ],
    )


def classify_targets(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Target lines with a typed target, the month's period and a reject reason."""
    split = _split(lines, TARGET_FIELDS, {"_target": decimal_core(F.get(F.col("_f"), 2))}, keep)
    split = split.withColumn("_period", month_label_period(F.col("month_of_order_date")))
    target = decimal_value(F.col("_target"))
    reason = _reason(
        ("blank_line", F.col("_blank")),
        ("short_row", F.col("_n") < len(TARGET_FIELDS)),
        ("bad_number", target.isNull()),
        ("empty_field", _any_empty([F.col("month_of_order_date"), F.col("category")])),
        ("bad_date", F.col("_period").isNull()),
    )
    return _settle(
        split,
        [
            *[F.col(k) for k in KEY],
            F.col("line"),
            F.col("month_of_order_date"),
            F.col("category"),
            target.alias("target"),
            F.col("_period").alias("sales_target_period"),
            reason.alias("reason"),
            *[F.col(c) for c in keep],
        ],
    )


CLASSIFIERS = {ORDERS: classify_orders, DETAILS: classify_details, TARGETS: classify_targets}


def classify(lines: DataFrame, dataset: str) -> DataFrame:
    if dataset not in CLASSIFIERS:
        raise ValueError(f"unknown dataset {dataset!r}")
    return CLASSIFIERS[dataset](lines)


def valid_orders(classified: DataFrame) -> DataFrame:
    """Valid header lines: raw text fields, the parsed date, its calendar month and its raw text."""
    return classified.where(F.col("reason").isNull()).select(
        *KEY,
        "order_id",
        "order_date",
        "customer_name",
        "state",
        "city",
        order_period(F.col("order_date")).alias("order_period"),
        "order_date_text",
    )


def valid_details(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        *KEY, "order_id", "amount", "profit", "quantity", "category", "sub_category"
    )


def valid_targets(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        *KEY, "month_of_order_date", "category", "target", "sales_target_period"
    )


def rejects(classified: DataFrame, dataset: str) -> DataFrame:
    """Rejected lines of one dataset as (dataset, file_name, line_no, reason, raw_line)."""
    return classified.where(F.col("reason").isNotNull()).select(
        F.lit(dataset).alias("dataset"), *KEY, "reason", F.col("line").alias("raw_line")
    ).select(*REJECT_COLUMNS)


# ---- reference SQL (DuckDB) ------------------------------------------------
#
# The same classification written as DuckDB SQL over the line tables, used to test
# the DataFrame version. It ends in the CTEs hdr_r, det_r and tgt_r (every input
# line with its fields and reason) and inp (all input lines). RE2 has no Unicode
# white space class, so the code points Java counts as white space are listed.

_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_DEC = _WS + r"*([+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity)))" + _WS + "*"
_INT = _WS + r"*([+-]?[0-9]+)" + _WS + "*"


def _sql_number(text: str) -> str:
    core = f"regexp_extract({text}, '^{_DEC}$', 1)"
    return (
        f"CASE WHEN NOT coalesce(regexp_full_match({text}, '{_DEC}'), false) THEN NULL "
        f"WHEN regexp_full_match({core}, '(?i)[+-]?nan') THEN 'nan'::DOUBLE "
        f"WHEN regexp_full_match({core}, '(?i)-inf(inity)?') THEN '-inf'::DOUBLE "
        f"WHEN regexp_full_match({core}, '(?i)[+]?inf(inity)?') THEN 'inf'::DOUBLE "
        f"ELSE TRY_CAST({core} AS DOUBLE) END"
    )


def _sql_integer(text: str) -> str:
    return (
        f"CASE WHEN coalesce(regexp_full_match({text}, '{_INT}'), false) "
        f"THEN TRY_CAST(regexp_extract({text}, '^{_INT}$', 1) AS BIGINT) END"
    )


def _sql_empty(*cols: str) -> str:
    return " OR ".join(f"coalesce({c} = '', true)" for c in cols)


_BLANK = f"regexp_full_match(line, '{_WS}*')"
_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"

VALID_ROWS_SQL = f"""
inp AS (
  SELECT 'list_of_orders' AS dataset, file_name, line_no, line FROM header_lines WHERE line_no > 1
  UNION ALL SELECT 'order_details', file_name, line_no, line FROM detail_lines WHERE line_no > 1
  UNION ALL SELECT 'sales_target', file_name, line_no, line FROM target_lines WHERE line_no > 1
),
hdr AS (
  SELECT file_name, line_no, line, f, f[1] AS order_id, f[2] AS order_date_text,
         f[3] AS customer_name, f[4] AS state, f[5] AS city,
         CASE WHEN regexp_full_match(f[2], '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')
              THEN TRY_CAST(printf('%04d-%02d-%02d', split_part(f[2], '-', 3)::INT,
                                   split_part(f[2], '-', 2)::INT, split_part(f[2], '-', 1)::INT) AS DATE)
         END AS order_date
  FROM (SELECT *, string_split(line, ',') AS f FROM inp WHERE dataset = 'list_of_orders')
),
hdr_r AS (
  SELECT *, CASE WHEN {_BLANK} THEN 'blank_line' WHEN len(f) < 5 THEN 'short_row'
                 WHEN {_sql_empty('order_id', 'order_date_text', 'customer_name', 'state', 'city')} THEN 'empty_field'
                 WHEN order_date IS NULL THEN 'bad_date' END AS reason
  FROM hdr
),
det AS (
  SELECT file_name, line_no, line, f, f[1] AS order_id,
         {_sql_number('f[2]')} AS amount, {_sql_number('f[3]')} AS profit, {_sql_integer('f[4]')} AS quantity,
         f[5] AS category, f[6] AS sub_category
  FROM (SELECT *, string_split(line, ',') AS f FROM inp WHERE dataset = 'order_details')
),
det_r AS (
  SELECT *, CASE WHEN {_BLANK} THEN 'blank_line' WHEN len(f) < 6 THEN 'short_row'
                 WHEN amount IS NULL OR profit IS NULL OR quantity IS NULL THEN 'bad_number'
                 WHEN {_sql_empty('order_id', 'category', 'sub_category')} THEN 'empty_field' END AS reason
  FROM det
),
tgt AS (
  SELECT file_name, line_no, line, f, f[1] AS month_of_order_date, f[2] AS category,
         {_sql_number('f[3]')} AS target,
         CASE WHEN regexp_full_match(f[1], '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{{2}}')
              THEN printf('%04d-%02d',
                          CASE WHEN right(f[1], 2)::INT >= 69 THEN 1900 ELSE 2000 END + right(f[1], 2)::INT,
                          list_position({_MONTHS}, lower(left(f[1], 3))))
         END AS sales_target_period
  FROM (SELECT *, string_split(line, ',') AS f FROM inp WHERE dataset = 'sales_target')
),
tgt_r AS (
  SELECT *, CASE WHEN {_BLANK} THEN 'blank_line' WHEN len(f) < 3 THEN 'short_row'
                 WHEN target IS NULL THEN 'bad_number'
                 WHEN {_sql_empty('month_of_order_date', 'category')} THEN 'empty_field'
                 WHEN sales_target_period IS NULL THEN 'bad_date' END AS reason
  FROM tgt
),
hdr_v AS (SELECT * FROM hdr_r WHERE reason IS NULL),
det_v AS (SELECT * FROM det_r WHERE reason IS NULL),
tgt_v AS (SELECT * FROM tgt_r WHERE reason IS NULL),
rej AS (
  SELECT 'list_of_orders' AS dataset, file_name, line_no, reason, line AS raw_line FROM hdr_r WHERE reason IS NOT NULL
  UNION ALL SELECT 'order_details', file_name, line_no, reason, line FROM det_r WHERE reason IS NOT NULL
  UNION ALL SELECT 'sales_target', file_name, line_no, reason, line FROM tgt_r WHERE reason IS NOT NULL
)"""

VALID_ORDER_HEADERS_SQL = f"""WITH {VALID_ROWS_SQL}
SELECT file_name, line_no, order_id, order_date, customer_name, state, city,
       strftime(order_date, '%Y-%m') AS order_period
FROM hdr_v"""

VALID_ORDER_LINES_SQL = f"""WITH {VALID_ROWS_SQL}
SELECT file_name, line_no, order_id, amount, profit, quantity, category, sub_category FROM det_v"""

VALID_SALES_TARGETS_SQL = f"""WITH {VALID_ROWS_SQL}
SELECT file_name, line_no, month_of_order_date, category, target, sales_target_period FROM tgt_v"""

REJECTED_ROWS_SQL = f"""WITH {VALID_ROWS_SQL}
SELECT dataset, file_name, line_no, reason, raw_line FROM rej"""

INPUT_LINES_SQL = f"""WITH {VALID_ROWS_SQL}
SELECT dataset, file_name, line_no, line FROM inp"""

# The streaming load's reject output: order-line rejects except blank lines, which it drops.
STREAM_REJECTED_ROWS_SQL = f"""WITH {VALID_ROWS_SQL}
SELECT dataset, file_name, line_no, reason, raw_line FROM rej
WHERE dataset = 'order_details' AND reason <> 'blank_line'"""
