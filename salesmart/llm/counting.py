"""Counting 64-bit keys drawn from the texts of a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.rows import in_slices, texts_of
from salesmart.llm.words import blocks

# Distinct keys that a task holds before it passes their counts on; bounds its memory.
_MAX_KEYS = 1_500_000

Counts = tuple[np.ndarray, np.ndarray]


def merged(parts: Sequence[Counts]) -> Counts:
    """Sorted distinct keys and the sums of their counts."""
    keys = np.concatenate([k for k, _ in parts])
    counts = np.concatenate([n for _, n in parts])
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = group_starts(keys)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def group_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins in a sorted array."""
    if not len(ordered):
        return np.zeros(0, dtype=np.int64)
    return np.append(0, np.flatnonzero(ordered[1:] != ordered[:-1]) + 1)


def added_up(parts: Iterator[Counts]) -> Iterator[Counts]:
    """Sums of the counts of equal keys, passed on whenever very many keys are held."""
    held: Counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    waiting: list[Counts] = []
    for part in parts:
        waiting.append(part)
        if sum(len(k) for k, _ in waiting) > len(held[0]) // 2:
            held, waiting = merged([held, *waiting]), []
        if len(held[0]) > _MAX_KEYS:
            yield held
            held = held[0][:0], held[1][:0]
    yield merged([held, *waiting])


def counts_in(batches: Iterator[pa.RecordBatch], keys_of: Callable[[Sequence[bytes]], np.ndarray]) -> Iterator[Counts]:
    """How often `keys_of` gives each key over the texts of a task."""

    def counted() -> Iterator[Counts]:
        for batch in in_slices(batches):
            texts = texts_of(batch)
            for a, b in blocks(texts):
                yield np.unique(keys_of(texts[a:b]), return_counts=True)

    return added_up(counted())


def count_keys(docs: DataFrame, column: str, keys_of: Callable[[Sequence[bytes]], np.ndarray]) -> DataFrame:
    """(key, n): how often `keys_of` gives each key over all texts; keys are unsigned, stored as signed longs.

    Each task adds up its own texts first, so a frequent key is one row from each task.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in counts_in(batches, keys_of):
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    texts = docs.select(F.col(f"`{column}`").cast("binary").alias("text"))
    return texts.mapInArrow(counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted key in a sorted array; -1 where it is absent."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)
