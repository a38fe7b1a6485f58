"""Dates and calendar months.

Order dates are written day first (`1-4-2018` or `01-04-2018`); a target month is a
three-letter English month abbreviation in any case, '-', and a two-digit year,
where 69-99 mean 19yy and 00-68 mean 20yy. Both become a 'yyyy-MM' period.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_DATE_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
MONTH_LABEL_PATTERN = r"^(?i:(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec))-([0-9]{2})$"

# English month abbreviations, January first.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Two-digit years from this value up belong to the 1900s, below it to the 2000s.
CENTURY_PIVOT = 69


def parse_order_date(text: Column) -> Column:
    """DateType value of a day-month-year text, NULL for any other form or an impossible date."""
    return F.when(text.rlike(ORDER_DATE_PATTERN), F.try_to_date(text, "d-M-yyyy"))


def order_period(date: Column) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(date, "yyyy-MM")


def _month_number(abbreviation: Column) -> Column:
    pairs = []
    for number, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        pairs += [F.lit(name), F.lit(number)]
    return F.create_map(*pairs)[F.lower(abbreviation)]


def month_label_period(label: Column) -> Column:
    """'yyyy-MM' denoted by a month label such as 'Apr-18' or 'APR-18'; NULL otherwise."""
    matched = F.coalesce(label.rlike(MONTH_LABEL_PATTERN), F.lit(False))
    month = _month_number(F.regexp_extract(label, MONTH_LABEL_PATTERN, 1))
    yy = F.regexp_extract(label, MONTH_LABEL_PATTERN, 2).try_cast("int")
    year = F.when(yy >= CENTURY_PIVOT, yy + 1900).otherwise(yy + 2000)
    return F.when(matched, F.format_string("%04d-%02d", year, month))
