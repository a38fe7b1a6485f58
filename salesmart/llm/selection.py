"""Choosing and numbering the first rows of a large table without sorting it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.workspace import checkpointed

Key = tuple[int, int]

_SIDES = "n_before long, before_first long, before_second long, n_equal long, n_after long, after_first long, after_second long"


def _up_to(first: str | Column, second: str | Column, key: Key) -> Column:
    return (F.col(first) < key[0]) | ((F.col(first) == key[0]) & (F.col(second) <= key[1]))


def weighted_median(medians: list[tuple[Key, int]]) -> Key:
    """The first key at which half of the weight is reached."""
    ordered, reached = sorted(medians), 0
    half = sum(weight for _, weight in ordered) / 2
    for key, weight in ordered:
        reached += weight
        if reached >= half:
            return key
    raise ValueError("no keys")


def kth_smallest(keys: DataFrame, k: int) -> Key:
    """The k-th smallest row (from 1) of a stored table of two long columns without nulls.

    In each round every partition counts its keys before and after a pivot, and gives the
    median of each side. The side that holds the k-th key stays, and its medians, weighted by
    their numbers of keys, give the next pivot, which leaves out at least a quarter of them.
    The driver gets one row from each partition.
    """
    first, second = keys.columns

    def sides(pivot: Key | None):
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
            if not parts:
                return
            a, b = (np.concatenate(column) for column in zip(*parts))
            before = (a < pivot[0]) | ((a == pivot[0]) & (b < pivot[1])) if pivot else np.zeros(len(a), dtype=bool)
            equal = (a == pivot[0]) & (b == pivot[1]) if pivot else before
            row = []
            for side in (before, ~before & ~equal):
                x, y = a[side], b[side]
                middle = np.lexsort((y, x))[(len(x) - 1) // 2] if len(x) else None
                row.append([len(x), *((None, None) if middle is None else (int(x[middle]), int(y[middle])))])
            values = [*row[0], int(equal.sum()), *row[1]]
            yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in values], names=[f.split()[0] for f in _SIDES.split(", ")])

        return counted

    left, pivot = keys, None
    while True:
        rows = left.mapInArrow(sides(pivot), _SIDES).collect()
        n_before, n_equal = sum(r["n_before"] for r in rows), sum(r["n_equal"] for r in rows)
        if n_before < k <= n_before + n_equal:
            return pivot
        if k <= n_before:
            left, side = left.where(_up_to(first, second, pivot)), "before"
        else:
            if pivot:
                left = left.where(~_up_to(first, second, pivot))
            k, side = k - n_before - n_equal, "after"
        pivot = weighted_median([((r[f"{side}_first"], r[f"{side}_second"]), r[f"n_{side}"]) for r in rows if r[f"n_{side}"]])


def numbered(rows: DataFrame, *order: Column, name: str) -> DataFrame:
    """`rows` with their place (from 1) in the given order; each part of the sorted rows is numbered on its own."""
    placed = rows.orderBy(*order).withColumns({"__part": F.spark_partition_id(), "__at": F.monotonically_increasing_id()})
    placed = checkpointed(placed)
    parts = placed.groupBy("__part").agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))  # one row for each task
    parts = parts.select("__part", (F.coalesce(before, F.lit(0)) - F.col("__first") + 1).alias("__shift"))
    place = (F.col("__at") + F.col("__shift")).alias(name)
    return placed.join(F.broadcast(parts), "__part").select(*[F.col(f"`{c}`") for c in rows.columns], place)
