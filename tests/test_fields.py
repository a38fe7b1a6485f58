"""Field-level parsing against plain-Python definitions, on made-up odd values."""

import math
import re

from pyspark.sql import functions as F

from salesmart.functions import fields, periods

# Made up for the test: the number spellings seen in delivered files, good and bad.
NUMBER_TEXTS = [
    "1", "-4.09", "241", " 12.50 ", "\t3", "1e3", "1E-2", "+5", ".5", "5.", "nan", "NaN", "-nan", "inf",
    "-Infinity", "+INF", "n/a", "NULL", "1,299.00", "12.5.0", "$40.00", "", " ", "1_000", "1.5d", "0x1p3",
    "3.0", "-0", "00012", "1e", "e3", "--1", " 12 ",
]


def python_decimal(text):
    """Decimal syntax of delivered files: Python float() minus underscores and hex forms."""
    if text is None or "_" in text:
        return None
    core = text.strip()
    if not re.fullmatch(r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))", core):
        return None
    return float(core)


def python_integer(text):
    if text is None:
        return None
    core = text.strip()
    return int(core) if re.fullmatch(r"[+-]?[0-9]+", core) else None


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def test_decimal_and_integer_parsing(spark):
    df = spark.createDataFrame([(t,) for t in NUMBER_TEXTS], "t string")
    rows = df.select("t", fields.parse_decimal(F.col("t")).alias("d"), fields.parse_integer(F.col("t")).alias("i")).collect()
    for row in rows:
        assert _same(row["d"], python_decimal(row["t"])), row
        assert row["i"] == python_integer(row["t"]), row


def test_split_keeps_empty_fields(spark):
    df = spark.createDataFrame([(",,,,",), ("",), ("a,",), ('"Last, First",x',)], "line string")
    got = [r[0] for r in df.select(fields.split_fields(F.col("line"))).collect()]
    assert got == [["", "", "", "", ""], [""], ["a", ""], ['"Last', ' First"', "x"]]


def test_blank_lines(spark):
    # Made up for the test: blank and nearly blank lines.
    texts = ["", " ", "\t \t", "　", " ,", "a"]
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    got = [r[0] for r in df.select(fields.is_blank(F.col("line"))).collect()]
    assert got == [True, True, True, True, False, False]


def test_order_dates(spark):
    texts = ["01-04-2018", "1-4-2018", "31-02-2018", "2018-04-01", "01/04/2018", "29-02-2020", "1-4-18", " 1-4-2018"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.date_format(periods.parse_order_date(F.col("t")), "yyyy-MM-dd")).collect()]
    assert got == ["2018-04-01", "2018-04-01", None, None, None, "2020-02-29", None, None]


def test_month_labels(spark):
    texts = ["Apr-18", "APR-18", "apr-18", "Dec-99", "Jan-69", "Jan-68", "September-21", "2021-10", "Apr-2018", "Apr 18"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(periods.month_label_period(F.col("t"))).collect()]
    assert got == ["2018-04", "2018-04", "2018-04", "1999-12", "1969-01", "2068-01", None, None, None, None]
