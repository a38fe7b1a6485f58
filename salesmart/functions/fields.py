"""Field-level expressions over raw comma-separated lines.

Lines are split at every comma with no quoting convention: a quote is an ordinary
character, so a quoted comma shifts the later fields, and empty fields are kept.
Values are never trimmed or case-folded. Numbers follow the decimal syntax of the
delivered files: optional surrounding white space, an optional sign, digits with an
optional point and fraction, an optional exponent, or nan / inf in any case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex; (?U) makes \s match Unicode white space as well as ASCII. Group 1 of
# the number patterns is the number without its surrounding white space.
BLANK_PATTERN = r"(?U)^\s*$"
DECIMAL_PATTERN = (
    r"(?U)^\s*([+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|(?i:nan|inf|infinity)))\s*$"
)
INTEGER_PATTERN = r"(?U)^\s*([+-]?[0-9]+)\s*$"


def is_blank(line: Column) -> Column:
    """True for an empty or white-space-only line."""
    return line.rlike(BLANK_PATTERN)


def split_fields(line: Column) -> Column:
    """Every comma is a separator; empty fields, leading and trailing, are kept."""
    return F.split(line, ",", -1)


def field(fields: Column, position: int) -> Column:
    """The field at a 0-based position, NULL past the end (never an error)."""
    return F.get(fields, position)


def is_decimal_text(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def is_integer_text(text: Column) -> Column:
    return F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False))


# Spellings of the special values accepted in delivered files, in lower case.
NAN_SPELLINGS = ("nan", "+nan", "-nan")
POSITIVE_INFINITY_SPELLINGS = ("inf", "+inf", "infinity", "+infinity")
NEGATIVE_INFINITY_SPELLINGS = ("-inf", "-infinity")


def decimal_core(text: Column) -> Column:
    """The number in a decimal text without surrounding white space; '' when it is not one.

    The pattern cannot match an empty number, so '' always means "not a number".
    """
    return F.coalesce(F.regexp_extract(text, DECIMAL_PATTERN, 1), F.lit(""))


def decimal_value(core: Column) -> Column:
    """Double value of a `decimal_core`; NULL for ''.

    `core` should be a column computed beforehand: it is referenced in every branch.
    """
    lowered = F.lower(core)
    return (
        F.when(core == "", F.lit(None).cast("double"))
        .when(lowered.isin(*NAN_SPELLINGS), F.lit(float("nan")))
        .when(lowered.isin(*POSITIVE_INFINITY_SPELLINGS), F.lit(float("inf")))
        .when(lowered.isin(*NEGATIVE_INFINITY_SPELLINGS), F.lit(float("-inf")))
        .otherwise(core.try_cast("double"))
    )


def parse_decimal(text: Column) -> Column:
    """Double value of a decimal text; NULL unless the text has decimal syntax."""
    return decimal_value(decimal_core(text))


def integer_core(text: Column) -> Column:
    """The digits (with sign) of an integer text; '' when it is not one."""
    return F.coalesce(F.regexp_extract(text, INTEGER_PATTERN, 1), F.lit(""))


def parse_integer(text: Column) -> Column:
    """bigint value of an integer text ('3.0' is not one); NULL when it does not fit."""
    return integer_core(text).try_cast("bigint")
