"""Fingerprints of documents: the smallest hashes of their word runs (a bottom-k sketch).

A fingerprint is a sorted array of at most SIZE hashes. Those of two parts of a document
or collection merge into that of the whole. Two of them estimate how much the texts
resemble each other, how much of one the other contains, and how many distinct runs there
are; a text with fewer runs than SIZE is compared exactly. Everything is column
expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 128
SHINGLE_WORDS = 5


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def fingerprint(text: Column, size: int = SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text's runs of five words. A shorter text is one run; an empty or null one has none."""

    def of_words(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1)))
        runs = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, shingle_words)))
        return F.when(F.size(words) == 0, F.array().cast("array<bigint>")).otherwise(smallest(runs, size))

    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return _with(F.transform(words, lambda w: F.xxhash64(w)), of_words)


def smallest(hashes: Column, size: int = SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two texts' runs together."""
    return smallest(F.concat(a, b), size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """The estimated share of common runs among all runs of two texts, 0 to 1; 1 for two without any."""
    both = lambda union: F.size(F.array_intersect(F.array_intersect(union, a), b)) / F.size(union)
    return F.when(F.size(a) + F.size(b) == 0, F.lit(1.0)).otherwise(_with(merged(a, b, size), both))


def distinct_runs(a: Column, size: int = SIZE) -> Column:
    """The estimated number of distinct runs; exact below `size`."""
    share = (F.element_at(a, size).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """The estimated share of a's runs that b has too; 1 for a text without any."""
    together = distinct_runs(merged(a, b, size), size)
    shared = resemblance(a, b, size) * together
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(shared / distinct_runs(a, size), F.lit(1.0)))


def merge_by(prints: DataFrame, keys: Sequence[str], column: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """One fingerprint for each group of rows with equal `keys`, of all their runs; groups without runs have no row.

    Each task passes on at most `size` hashes of a group, however many rows it has.
    """
    hashes = prints.select(*keys, F.explode(F.col(f"`{column}`")).alias("__hash"))
    first = F.dense_rank().over(Window.partitionBy(*keys).orderBy("__hash"))
    kept = hashes.withColumn("__rank", first).where(F.col("__rank") <= size)
    return kept.groupBy(*keys).agg(F.sort_array(F.collect_set("__hash")).alias(column))
