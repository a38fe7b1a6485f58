"""Broadcast only what is proven small.

A broadcast hint is added after counting at most `limit + 1` rows of the side; a
larger side is left to the planner (shuffle join). The count is a cheap job on a
side that is small by construction, such as the de-duplicated targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold; de-duplicated targets stay far below it.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(side: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    if side.isStreaming:
        return side
    rows = side.limit(limit + 1).count()
    return F.broadcast(side) if rows <= limit else side
