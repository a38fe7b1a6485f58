"""Column expressions: field splitting, number and date parsing, periods, exact sums."""

from salesmart.functions.fields import (
    field,
    is_blank,
    is_decimal_text,
    is_integer_text,
    parse_decimal,
    parse_integer,
    split_fields,
)
from salesmart.functions.money import exact_sum, ratio
from salesmart.functions.periods import month_label_period, order_period, parse_order_date

__all__ = [
    "exact_sum",
    "field",
    "is_blank",
    "is_decimal_text",
    "is_integer_text",
    "month_label_period",
    "order_period",
    "parse_decimal",
    "parse_integer",
    "parse_order_date",
    "ratio",
    "split_fields",
]
