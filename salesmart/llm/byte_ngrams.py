"""Runs of bytes in a corpus: the contexts and symbols of byte-level language models.

A run is packed into one integer, its last byte lowest, so shortening a run at the front
is a bit mask and at the back a shift. Texts are lower-cased (A-Z). The byte 255, which
UTF-8 never uses, ends each text and stands before its start.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.counting import count_keys, group_starts
from salesmart.llm.words import blocks

ALPHABET = 256

# Runs that make up at least this share of a corpus are sent to every task: at most 2**20 of them.
KEPT_SHARE = 2.0**-20


def tail_mask(size: int) -> int:
    """Keeps the last `size` bytes of a packed run."""
    return (1 << 8 * size) - 1


def runs(texts: Sequence[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The packed run of `size` bytes that ends at each byte and at the end of each text, and where each text's runs start."""
    gap = b"\xff" * (size - 1)
    data = np.frombuffer(gap + gap.join(t.lower() for t in texts) + gap, dtype=np.uint8).astype(np.uint64)
    packed = np.zeros(len(data) - size + 1, dtype=np.uint64)
    for i in range(size):
        packed = (packed << np.uint64(8)) | data[i : i + len(packed)]
    lengths = np.array([len(t) + size - 1 for t in texts])
    ends = np.cumsum(lengths)
    ends_here = np.ones(len(packed), dtype=bool)  # false past the first end byte of a text
    for i in range(size - 2):
        ends_here[ends - 1 - i] = False
    return packed[ends_here], np.cumsum([0, *(lengths[:-1] - (size - 2))])


def count_runs(docs: DataFrame, longest: int, column: str = "text") -> DataFrame:
    """Every distinct run of one to `longest` bytes: (size, run, n), n its places in all texts."""
    counts = count_keys(docs, column, lambda texts: runs(texts, longest)[0])
    sizes = [F.struct(F.lit(s).alias("size"), F.col("key").bitwiseAND(F.lit(tail_mask(s))).alias("run")) for s in range(1, longest + 1)]
    each = counts.select(F.explode(F.array(*sizes)).alias("part"), "n")
    return each.groupBy("part.size", "part.run").agg(F.sum("n").alias("n"))


def text_sums(
    texts: Sequence[bytes], size: int, value_of: Callable[[np.ndarray], np.ndarray], is_far: Callable[[np.ndarray], np.ndarray] | None = None
) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each text the sum of `value_of` over its runs of `size` bytes, and those of its runs for which `is_far` holds.

    The functions get each distinct run of a block once.
    """
    out, far = [np.zeros(0)], []
    for start, end in blocks(texts):
        packed, starts = runs(texts[start:end], size)
        order = np.argsort(packed)
        ordered = packed[order]
        first = group_starts(ordered)
        times = np.diff(np.append(first, len(packed)))
        values = np.empty(len(packed))
        values[order] = np.repeat(value_of(ordered[first]), times)
        out.append(np.add.reduceat(values, starts))
        if is_far:
            places = np.sort(order[np.repeat(is_far(ordered[first]), times)])
            far += np.split(packed[places], np.searchsorted(places, starts[1:]))
    return np.concatenate(out), far
