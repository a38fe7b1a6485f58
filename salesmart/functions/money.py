"""Order-independent sums and safe ratios.

Money is stored as double, but summed as an exact decimal so that a total does not
depend on how rows were partitioned or in which order partial sums were combined.
That holds for groups whose values all have at most six decimals. Any other value in a
group (a finer or huge one, NaN, an infinity) makes the plain double sum the answer, so
no part of an amount is lost and NaN propagates as it would in any double sum.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_EXACT = "decimal(24,6)"


def exact_sum(value: Column, window: WindowSpec | None = None) -> Column:
    """Sum of a double column, computed exactly if every value in the group fits the decimal.

    With `window`, the same sum over each row's window frame (a running total, say).
    """

    def agg(c: Column) -> Column:
        return c if window is None else c.over(window)

    exact = value.try_cast(_EXACT)
    fits = F.coalesce(exact.cast("double") == value, F.lit(False))
    has_other = agg(F.max(value.isNotNull() & ~fits))
    return F.when(has_other, agg(F.sum(value))).otherwise(agg(F.sum(exact)).cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator; NULL when the denominator is NULL or 0."""
    return F.when(denominator != 0, numerator / denominator)


def sql_exact_sum(expr: str, over: str = "") -> str:
    """DuckDB text of `exact_sum`, for reference SQL; `over` is a window clause such as `OVER w`."""
    exact = f"TRY_CAST({expr} AS DECIMAL(38,6))"
    return (
        f"CASE WHEN bool_or(coalesce({exact}::DOUBLE <> {expr}, ({expr}) IS NOT NULL)) {over} THEN sum({expr}) {over} "
        f"ELSE (sum({exact}) {over})::DOUBLE END"
    )


def sql_ratio(numerator: str, denominator: str) -> str:
    """DuckDB text of `ratio`."""
    return f"CASE WHEN {denominator} <> 0 THEN {numerator} / {denominator} END"
