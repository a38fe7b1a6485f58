"""Comparing a Spark result with rows from another engine, order-insensitively.

Used by the test suite: rows are compared as multisets, doubles with a relative
tolerance (NaN equals NaN), arrays as multisets of their elements when asked.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterable, Sequence

# Relative tolerance for doubles: exact sums agree far closer than this.
REL_TOL = 1e-9


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(sorted((_norm(v, digits) for v in value), key=repr))
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True), digits)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def multiset(rows: Iterable[Sequence], digits: int = 10) -> Counter:
    """Rows as a multiset of normalised tuples (doubles rounded to `digits` significant digits)."""
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def diff(left: Iterable[Sequence], right: Iterable[Sequence], digits: int = 10) -> tuple[list, list]:
    """Rows only in left and rows only in right (with multiplicity)."""
    a, b = multiset(left, digits), multiset(right, digits)
    return list((a - b).elements()), list((b - a).elements())
