"""Packing documents into fixed-length token sequences with every source evenly present.

Sources are queues that are served in turn (deficit round-robin). In each round a source
earns its share of a window's tokens and sends documents as long as its credit lasts; what
is left over counts in the next round. Shares are given as weights, or else those of the whole
corpus. All documents are sent, so a document's round follows from the tokens queued before it, and windows
fill side by side, and credit carries over from one partition to the next. A window's
documents are then cut into sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.rows import in_slices, texts_of
from salesmart.llm.tokens import word_tokenizer
from salesmart.workspace import new_folder

SEQUENCE_TOKENS = 1024
WINDOW_TOKENS = 1 << 20
# Ends each document.
END_ID = 0

# A window's number times this, plus a sequence's place in it, is the sequence's id.
_WINDOW_STEP = 1 << 24


def tokenized(docs: DataFrame, tokenizer: str, id_column: str, column: str, source: str) -> DataFrame:
    """(row, id, source, n, ids) for each document, stored once; ids are little-endian unsigned 32-bit integers."""
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(f"`{id_column}`").alias("id"),
        F.col(f"`{source}`").cast("string").alias("source"), F.col(f"`{column}`").cast("string").alias("text"),
    )
    end = np.array([END_ID], dtype="<u4")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            ids = [np.append(i, end) for i in word_tokenizer(tokenizer).encode(texts_of(batch))]
            lengths, packed = pa.array(map(len, ids), type=pa.int64()), pa.array((i.tobytes() for i in ids), type=pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], lengths, packed], names=["row", "id", "source", "n", "ids"])

    made = texts.mapInArrow(rows, f"row long, id {texts.schema['id'].dataType.simpleString()}, source string, n long, ids binary")
    folder = new_folder(docs.sparkSession, "token-ids")
    made.write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(made.schema).parquet(folder)


def rounds(queued: DataFrame, window_tokens: int, weights: Mapping[str, float] | None = None) -> DataFrame:
    """(row, window, offset): the window that each document falls in and its first token's place there.

    From (row, source, n) rows, queued in the order of `row`. Rows whose numbers differ only
    in the low 33 bits come from one partition; partitions are summed up first, so a source
    with most of the rows is still served by many tasks.
    """
    parts = queued.withColumn("part", F.shiftright("row", 33))
    sums = parts.groupBy("source", "part").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sums.select("source", "part", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy("source")).alias("of_source"))
    weight, total = F.col("of_source"), sums.agg(F.sum("n").alias("total"))
    if weights:
        if min(weights.values()) <= 0:
            raise ValueError("weights of sources must be positive")
        named = F.create_map(*[F.lit(part) for name, value in weights.items() for part in (name, float(value))])
        weight = F.coalesce(F.try_element_at(named, F.col("source")), F.lit(1.0))
        total = sums.select("source").distinct().agg(F.sum(weight).alias("total"))
    starts = starts.join(F.broadcast(total)).select(F.col("source").alias("of"), F.col("part").alias("in"), "before", (window_tokens * weight / F.col("total")).alias("quantum"))
    placed = parts.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
    end = F.col("before") + F.sum("n").over(Window.partitionBy("source", "part").orderBy("row").rowsBetween(Window.unboundedPreceding, 0))
    sent = placed.select("row", "source", "n", (F.ceil(end / F.col("quantum")) - 1).alias("window"))
    earlier = F.sum("n").over(Window.partitionBy("window").orderBy("source", "row").rowsBetween(Window.unboundedPreceding, -1))
    return sent.select("row", "window", F.coalesce(earlier, F.lit(0)).alias("place"))


def pack(
    docs: DataFrame, tokenizer: str, id_column: str = "doc_id", column: str = "text", source: str = "source",
    sequence_tokens: int = SEQUENCE_TOKENS, window_tokens: int = WINDOW_TOKENS, weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """The pieces of documents that fill sequences of at most 1024 tokens: its id, source, start, length, ids,
    ids_crc32, doc_tokens, window, sequence_id, offset.

    `ids` holds a piece's tokens as little-endian unsigned 32-bit integers, `start` counts
    the document's tokens before it and `offset` the sequence's. Each document ends with id
    0, which is all there is of an empty or null text. Only the last sequence of a window is
    shorter than the others. Rows without a source form one of their own; equal rows are
    packed each.

    With `weights`, each window holds the sources in these proportions; a source that isn't named
    weighs 1. Once a source has run out, its part of later windows stays empty: they are shorter,
    and hold the others in proportion.
    """
    stored = tokenized(docs, tokenizer, id_column, column, source)
    placed = stored.join(rounds(stored.select("row", "source", "n"), window_tokens, weights), "row").select("id", "source", "n", "ids", "window", "place")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            n, window, place = (batch.column(c).to_numpy() for c in ("n", "window", "place"))
            first = place // sequence_tokens
            count = (place + n - 1) // sequence_tokens - first + 1
            row = np.repeat(np.arange(len(n)), count)
            sequence = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + first[row]
            start = np.maximum(sequence * sequence_tokens - place[row], 0)
            end = np.minimum((sequence + 1) * sequence_tokens - place[row], n[row])
            ids = batch.column("ids").to_pylist()
            cut = [ids[r][4 * a : 4 * b] for r, a, b in zip(row, start, end)]
            columns = {
                id_column: batch.column("id").take(pa.array(row)), "source": batch.column("source").take(pa.array(row)), "start": start,
                "length": end - start, "ids": cut, "ids_crc32": [zlib.crc32(c) for c in cut], "doc_tokens": n[row], "window": window[row],
                "sequence_id": window[row] * _WINDOW_STEP + sequence, "offset": place[row] + start - sequence * sequence_tokens,
            }
            yield pa.RecordBatch.from_arrays([pa.array(c) if not isinstance(c, pa.Array) else c for c in columns.values()], names=list(columns))

    kind = placed.schema["id"].dataType.simpleString()
    return placed.mapInArrow(
        pieces,
        f"`{id_column}` {kind}, source string, start long, length long, ids binary, ids_crc32 long, doc_tokens long, "
        "window long, sequence_id long, offset long",
    )
