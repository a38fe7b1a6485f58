"""Prediction by partial matching over bytes, pretrained on a corpus.

The model is a trie of byte contexts up to six bytes long, kept as one sorted array for
each depth. A byte is coded in the longest context that the corpus has. If that context
never had the byte, an escape is coded, and the next shorter context codes the byte
without those that the longer one had (symbol exclusion). An escape takes half a count from each
distinct byte of the context.

The trie grows with the corpus and stays distributed: runs of seven bytes are dealt into
buckets by the three bytes before the last, so a bucket has all that follows its contexts of
three bytes or more. Every task has the shorter contexts, of which UTF-8 has few, and the
probabilities of frequent runs. Only the other runs of a text travel to their buckets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.byte_ngrams import ALPHABET, runs, tail_mask
from salesmart.llm.counting import Counts, added_up, counts_in, find, group_starts, merged
from salesmart.llm.rows import in_slices, texts_of
from salesmart.llm.words import blocks, mix
from salesmart.workspace import checkpointed

# Bytes of the longest context and the one after it.
SIZE = 7

# Part of a count that each distinct byte of a context leaves to escapes.
TAKEN = 0.5

# Every task has all runs of up to this many bytes.
SHORT = 3

# The probability of a run with at least this share of all places is sent to every task: at most 2**22 of them.
HELD_SHARE = 2.0**-22

BUCKETS = 1024

# Tasks that buckets are dealt to. Each gives a text at most one sum, so a fixed number keeps these in proportion to the texts.
BUCKET_TASKS = 64

# Places of texts that a task gathers before it deals them into buckets.
_PLACES = 2_000_000

# Rows of packed runs that are unpacked at once.
_PACKS = 64

# What a row holds: the runs of a bucket and their counts, runs and the rows of their texts, or rows and sums for them.
_MODEL, _TEXTS, _SUMS = range(3)
_PACKED = "bucket int, kind int, n long, keys binary, data binary"


@dataclass
class Depth:
    """Contexts of one length. `total` counts the bytes after a context and `novel` is the part of an escape; `less_`
    the same for the context one byte shorter, without the bytes that this one has."""

    runs: np.ndarray  # each context followed by a byte it had
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    novel: np.ndarray
    less_total: np.ndarray
    less_novel: np.ndarray


class ByteModel:
    """Log-probabilities of packed runs, from the counts of runs of each size (sorted by run), after the depths of `shorter` ones."""

    def __init__(self, sizes: Iterable[Counts], shorter: Sequence[Depth] = ()):
        self.depths = list(shorter)
        for runs, counts in sizes:
            if not len(runs):
                break
            k = len(self.depths)
            first = group_starts(runs >> np.uint64(8))
            contexts = runs[first] >> np.uint64(8)
            novel = TAKEN * np.diff(np.append(first, len(runs)))
            total = np.add.reduceat(counts, first).astype(float)
            less_total = less_novel = np.zeros(len(first))
            if k:
                above = self.depths[k - 1]
                parent = find(above.contexts, contexts & np.uint64(tail_mask(k - 1)))
                same = above.counts[find(above.runs, runs & np.uint64(tail_mask(k)))]
                less_total = above.total[parent] - np.add.reduceat(same, first)
                less_novel = above.novel[parent] - novel
            self.depths.append(Depth(runs, counts, contexts, total, novel, less_total, less_novel))

    def log10_prob(self, packed: np.ndarray) -> np.ndarray:
        """For each run, that of its last byte after the others."""
        out = np.zeros(len(packed))
        todo = np.arange(len(packed))
        longer = np.full(len(packed), -1)  # place of the context that escaped, one depth below
        for k in reversed(range(len(self.depths))):
            depth, run = self.depths[k], packed[todo]
            context = find(depth.contexts, (run >> np.uint64(8)) & np.uint64(tail_mask(k)))
            total, novel = depth.total[context], depth.novel[context]
            if k + 1 < len(self.depths):
                below = self.depths[k + 1]
                total = np.where(longer >= 0, below.less_total[longer], total)
                novel = np.where(longer >= 0, below.less_novel[longer], novel)
            at = find(depth.runs, run & np.uint64(tail_mask(k + 1)))
            hit = at >= 0
            escapes = (context >= 0) & ~hit & (novel > 0)
            out[todo[hit]] += np.log10((depth.counts[at[hit]] - TAKEN) / total[hit])
            out[todo[escapes]] += np.log10(novel[escapes] / total[escapes])
            todo, longer = todo[~hit], context[~hit]
        known = len(self.depths[0].runs) if self.depths else 0
        out[todo] -= np.log10(max(ALPHABET - known, 1))
        return out


def shortened(longest: Counts, sizes: Iterable[int]) -> list[Counts]:
    """The counts of the last bytes of runs, for each number of bytes."""
    return [merged([(longest[0] & np.uint64(tail_mask(size)), longest[1])]) for size in sizes]


def _pack(values: np.ndarray) -> bytes:
    # First the lowest bytes of all values, then the next: the high ones of sorted values hardly change.
    return pa.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, n: int, dtype: type) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * n, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(dtype).ravel()


def _rows(parts: Iterable[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """A row for each (bucket, kind, keys, data)."""
    made = [(bucket, kind, len(keys), _pack(keys), _pack(data)) for bucket, kind, keys, data in parts]
    types = (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary())
    columns = zip(*made) if made else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types)], names=["bucket", "kind", "n", "keys", "data"])


def _dealt(kind: int, keys: np.ndarray, data: np.ndarray) -> pa.RecordBatch:
    """Sorted runs and what belongs to them, a row for each bucket."""
    bucket = (mix((keys >> np.uint64(8)) & np.uint64(tail_mask(SHORT))) % np.uint64(BUCKETS)).astype(np.uint16)
    order = np.argsort(bucket, kind="stable")
    bucket, keys, data = bucket[order], keys[order], data[order]
    first = group_starts(bucket)
    return _rows((int(bucket[a]), kind, keys[a:b], data[a:b]) for a, b in zip(first, np.append(first[1:], len(keys))))


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(bucket, kind, keys, data) of sorted rows, some rows of one bucket and kind at once."""
    for batch in in_slices(batches, _PACKS):
        bucket, kind, n, keys, data = (batch.column(c).to_pylist() for c in ("bucket", "kind", "n", "keys", "data"))
        first = group_starts(np.array(bucket) * 3 + np.array(kind))
        for a, b in zip(first, np.append(first[1:], len(n))):
            value = np.float64 if kind[a] == _SUMS else np.int64
            yield (
                bucket[a], kind[a], np.concatenate([_unpack(keys[i], n[i], np.uint64) for i in range(a, b)]),
                np.concatenate([_unpack(data[i], n[i], value) for i in range(a, b)]),
            )


def _together(rows: DataFrame) -> DataFrame:
    """Each bucket in one task, its model first."""
    return rows.repartition(BUCKET_TASKS, "bucket").sortWithinPartitions("bucket", "kind")


def _count_runs(docs: DataFrame, column: str) -> DataFrame:
    """One row for each bucket: all its runs and how often each occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in counts_in(batches, lambda texts: runs(texts, SIZE)[0]):
            yield _dealt(_MODEL, keys, n)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts = None, []
        for bucket, _, keys, n in _by_bucket(batches):
            if bucket != now and parts:
                yield _rows([(now, _MODEL, *merged(parts))])
                parts = []
            now = bucket
            parts.append((keys, n))
            if len(parts) > 1 and sum(len(k) for k, _ in parts[1:]) > len(parts[0][0]):
                parts = [merged(parts)]
        if parts:
            yield _rows([(now, _MODEL, *merged(parts))])

    texts = docs.select(F.col(f"`{column}`").cast("binary").alias("text"))
    return _together(texts.mapInArrow(counted, _PACKED)).mapInArrow(joined, _PACKED)


@dataclass
class Model:
    """A trained model: `buckets` has the runs of seven bytes, `short` the contexts of up to two bytes, and `held` the
    frequent runs with their log-probabilities."""

    spark: SparkSession
    buckets: DataFrame
    short: ByteModel
    held: tuple[np.ndarray, np.ndarray]

    def text_scores(self, texts: DataFrame) -> DataFrame:
        """(row, score) for (row, text) rows, text in bytes: parts of the log10 probability of each whole text,
        lower-cased, and its end. The parts of a row are to be added up."""
        held = self.spark.sparkContext.broadcast(self.held)

        def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, log10 = held.value
            far: list[Counts] = []

            def dealt() -> pa.RecordBatch:
                keys, rows = (np.concatenate(part) for part in zip(*far))
                order = np.argsort(keys, kind="stable")
                return _dealt(_TEXTS, keys[order], rows[order])

            for i, batch in enumerate(in_slices(batches)):
                rows, texts, sums = batch.column("row").to_numpy(), texts_of(batch), []
                for a, b in blocks(texts):
                    packed, starts = runs(texts[a:b], SIZE)
                    order = np.argsort(packed)
                    ordered = packed[order]
                    first = group_starts(ordered)
                    at = np.repeat(find(known, ordered[first]), np.diff(np.append(first, len(packed))))
                    values = np.zeros(len(packed))
                    values[order[at >= 0]] = log10[at[at >= 0]]
                    sums.append(np.add.reduceat(values, starts))
                    owner = np.searchsorted(starts, order[at < 0], side="right") - 1
                    far.append((ordered[at < 0], rows[a:b][owner]))
                if sums:
                    yield _rows([(i % BUCKETS, _SUMS, rows, np.concatenate(sums))])
                if sum(len(keys) for keys, _ in far) > _PLACES:
                    yield dealt()
                    far = []
            if far:
                yield dealt()

        return self._added(texts.select("row", "text").mapInArrow(looked_up, _PACKED))

    def _added(self, packed: DataFrame) -> DataFrame:
        short = self.spark.sparkContext.broadcast(self.short)

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Counts]:
            now, model = None, short.value
            for bucket, kind, keys, data in _by_bucket(batches):
                if bucket != now:
                    now, model = bucket, short.value
                if kind == _MODEL:
                    model = ByteModel(shortened((keys, data), range(SHORT + 1, SIZE + 1)), short.value.depths)
                elif kind == _TEXTS:
                    distinct, which = np.unique(keys, return_inverse=True)
                    yield merged([(data.view(np.uint64), model.log10_prob(distinct)[which])])
                else:
                    yield keys, data

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, score in added_up(sums(batches)):
                yield pa.RecordBatch.from_arrays([pa.array(rows.view(np.int64)), pa.array(score.astype(float))], names=["row", "score"])

        return _together(self.buckets.unionByName(packed)).mapInArrow(scored, "row long, score double")

    def _collected(self, parts: DataFrame) -> np.ndarray:
        return np.array([r["score"] for r in parts.groupBy("row").agg(F.sum("score").alias("score")).orderBy("row").collect()])

    def log10_prob(self, packed: np.ndarray) -> np.ndarray:
        """For each of a few runs, that of its last byte after the others."""
        order = np.argsort(packed)
        rows = pa.Table.from_batches([_dealt(_TEXTS, packed[order], order)])
        return self._collected(self._added(self.spark.createDataFrame(rows)))

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        """The log10 probability of each of a few whole texts, lower-cased, and its end."""
        return self._collected(self.text_scores(self.spark.createDataFrame(list(enumerate(texts)), "row long, text binary")))


def train(docs: DataFrame, column: str = "text", held_share: float = HELD_SHARE) -> Model:
    """A model of the texts in `docs`. An empty table gives one in which all bytes are alike.

    Runs that make up `held_share` of the corpus or more are looked up where a text is; where the
    limit lies changes no probability.
    """
    buckets = checkpointed(_count_runs(docs, column))

    def short_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, n in added_up(shortened((keys, n), [SHORT])[0] for _, _, keys, n in _by_bucket(batches)):
            yield pa.RecordBatch.from_arrays([pa.array(run.view(np.int64)), pa.array(n)], names=["run", "n"])

    # UTF-8 has less than five million runs of three bytes.
    found = buckets.mapInArrow(short_runs, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).orderBy("run").toArrow()
    longest = found.column("run").to_numpy().astype(np.uint64), found.column("n").to_numpy()
    least = longest[1].sum() * held_share

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, keys, n in _by_bucket(batches):
            # A bucket's row has all runs that share a context.
            first = group_starts(keys >> np.uint64(8))
            total = np.repeat(np.add.reduceat(n, first), np.diff(np.append(first, len(keys))))
            often = n >= least
            log10 = np.log10((n[often] - TAKEN) / total[often])
            yield pa.RecordBatch.from_arrays([pa.array(keys[often].view(np.int64)), pa.array(log10)], names=["run", "log10"])

    often = buckets.mapInArrow(frequent, "run long, log10 double").toArrow()
    run = often.column("run").to_numpy().astype(np.uint64)
    order = np.argsort(run)
    short = ByteModel(shortened(longest, range(1, SHORT + 1)))
    return Model(docs.sparkSession, buckets, short, (run[order], often.column("log10").to_numpy()[order]))
