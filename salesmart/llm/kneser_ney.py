"""A modified Kneser-Ney model over bytes: how usual a text is among the texts of a corpus.

Spark counts the runs of one to four bytes. Runs and contexts then stand in sorted arrays
of 64-bit keys with their probabilities. Every task holds all runs of up to three bytes, of
which UTF-8 has less than five million, and the frequent ones of four. The others stay in a
table that grows with the corpus, and texts are joined to it. A shorter run counts by the
number of different bytes before it, not by its places.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.byte_ngrams import ALPHABET, KEPT_SHARE, count_runs, tail_mask, text_sums
from salesmart.llm.counting import find
from salesmart.workspace import checkpointed

# Bytes of the longest run. Longer ones would learn whole texts by heart where a corpus has copies of them.
SIZE = 4


def discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """What runs with value 1, 2 and 3 or more give up, from how many runs have the values 1, 2, 3 and 4."""
    n = np.maximum(np.array(counts_of_counts, dtype=float), 1)
    share = n[0] / (n[0] + 2 * n[1])
    steps = np.arange(1, 4)
    return np.clip(steps - (steps + 1) * share * n[1:] / n[:-1], 0.1, steps - 0.1)


class KneserNey:
    """Log-probabilities from the runs and contexts of each size.

    `runs[k]`: sorted runs of k + 1 bytes and their values, of the longest only frequent ones;
    `contexts[k]`: sorted contexts of k bytes, the sums of all values after them, and how many
    runs after them have the values 1, 2, and 3 or more; `given_up[k]`: the discounts for that size.
    """

    def __init__(self, runs: list, contexts: list, given_up: list):
        self.runs, self.contexts = [], []
        for k, ((run, value), (context, total, *having)) in enumerate(zip(runs, contexts)):
            rest = np.maximum(sum(d * n for d, n in zip(given_up[k], having)) / total, 1e-9)
            at = find(context, run >> np.uint64(8))
            share = (value - given_up[k][np.clip(value, 1, 3) - 1]) / total[at]
            shorter = self.runs[k - 1][1][find(self.runs[k - 1][0], run & np.uint64(tail_mask(k)))] if k else 1 / ALPHABET
            self.runs.append((run, share + rest[at] * shorter))
            self.contexts.append((context, np.log10(rest)))

    def log10_prob(self, packed: np.ndarray) -> np.ndarray:
        """For each packed run, that of its last byte after the others; for a run that isn't held, as if the corpus had none."""
        out = np.zeros(len(packed))
        todo = np.arange(len(packed))
        for k in reversed(range(len(self.runs))):
            run = packed[todo]
            at = find(self.runs[k][0], run & np.uint64(tail_mask(k + 1)))
            hit = at >= 0
            out[todo[hit]] += np.log10(self.runs[k][1][at[hit]])
            todo, run = todo[~hit], run[~hit]
            context = find(self.contexts[k][0], (run >> np.uint64(8)) & np.uint64(tail_mask(k)))
            out[todo] += np.where(context >= 0, self.contexts[k][1][context], 0) if len(self.contexts[k][1]) else 0
        out[todo] -= np.log10(ALPHABET)
        return out

    def is_far(self, packed: np.ndarray) -> np.ndarray:
        """Whether each packed run may be among those that aren't held."""
        if len(self.runs) < SIZE:
            return np.zeros(len(packed), dtype=bool)
        return (find(self.runs[-1][0], packed) < 0) & (find(self.contexts[-1][0], packed >> np.uint64(8)) >= 0)

    def log10_sums(self, texts: Sequence[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Of each text and its end: the sum of `log10_prob`, and the runs whose gains, if they have any, are to be added."""
        return text_sums(texts, SIZE, self.log10_prob, self.is_far)


def train(docs: DataFrame, column: str = "text", held_share: float = KEPT_SHARE) -> tuple[KneserNey, DataFrame]:
    """A model of the texts in `docs`, and (run, gain) for each run of four bytes that it doesn't hold.

    A run's gain is what its log10 probability has over the model's. The model holds runs that
    make up `held_share` of the corpus or more; where the limit lies changes no probability.
    """
    counts = count_runs(docs, SIZE, column)
    shorter = (
        counts.where("size > 1")
        .groupBy((F.col("size") - 1).alias("size"), F.expr("run & (shiftleft(1L, 8 * (size - 1)) - 1)").alias("run"))
        .agg(F.count("*").alias("value"), F.sum("n").alias("n"))
    )
    longest = counts.where(F.col("size") == SIZE).select("size", "run", F.col("n").alias("value"), "n")
    values = checkpointed(shorter.unionByName(longest))
    sizes = {
        row["size"]: row
        for row in values.groupBy("size").agg(F.sum("n").alias("n"), *(F.count_if(F.col("value") == v).alias(f"n{v}") for v in range(1, 5))).collect()
    }
    least = max((row["n"] for row in sizes.values()), default=0) * held_share
    held = (F.col("size") < SIZE) | (F.col("n") >= least)

    def arrays(frame: DataFrame, *columns: str) -> list[tuple[np.ndarray, ...]]:
        """By size, sorted by run."""
        rows = frame.select("size", "run", *columns).toArrow()
        size, run, *others = (rows.column(c).to_numpy() for c in ("size", "run", *columns))
        out = []
        for k in sorted(sizes):
            of_size = np.flatnonzero(size == k)
            order = of_size[np.argsort(run[of_size])]
            out.append((run[order].astype(np.uint64), *(o[order] for o in others)))
        return out

    value = F.col("value")
    before = values.groupBy("size", F.shiftright("run", 8).alias("run")).agg(
        F.sum(value).alias("total"), F.count_if(value == 1).alias("ones"), F.count_if(value == 2).alias("twos"), F.count_if(value > 2).alias("more")
    )
    given_up = [discounts([sizes[k][f"n{v}"] for v in range(1, 5)]) for k in sorted(sizes)]
    contexts = arrays(before, "total", "ones", "twos", "more")
    model = KneserNey(arrays(values.where(held), "value"), contexts, given_up)
    shared = docs.sparkSession.sparkContext.broadcast((model, contexts[-1][:2] if contexts else None, given_up))

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, (context, total), given_up = shared.value
        for batch in batches:
            run, value = batch.column("run").to_numpy().astype(np.uint64), batch.column("value").to_numpy()
            share = (value - given_up[-1][np.clip(value, 1, 3) - 1]) / total[find(context, run >> np.uint64(8))]
            gain = np.log10(1 + share / 10 ** model.log10_prob(run))
            yield pa.RecordBatch.from_arrays([batch.column("run"), pa.array(gain)], names=["run", "gain"])

    return model, values.where(~held).select("run", "value").mapInArrow(gains, "run long, gain double")
