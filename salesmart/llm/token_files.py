"""Token ids of documents in compressed files, in the order of the documents' ids.

A file has one row for each segment (see `salesmart.llm.rans`) with the ids and lengths of
its documents. `shard` and `segment` number them in that order, and every row can be read
by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm import rans
from salesmart.llm.rows import in_slices, texts_of
from salesmart.llm.tokens import word_tokenizer

# A segment is closed once it has so many ids; a document is never divided between two.
SEGMENT_IDS = 1 << 21
# Ends each document.
END_ID = 0


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, id_column: str = "doc_id", column: str = "text") -> None:
    """Encode every text of `docs` with the tokenizer file at `tokenizer` and write its ids, then id 0, below `path`.

    Documents are in ascending order of their ids, null first, equal ones in any order. A
    null text is empty. `path` must not exist.
    """
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{column}`").cast("string").alias("text"))
    end = np.array([END_ID], dtype=np.uint32)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, segment = TaskContext.get().partitionId(), 0
        names: list[pa.Array] = []
        held: list[np.ndarray] = []

        def row() -> pa.RecordBatch:
            ids = np.concatenate(held)
            columns = [[shard], [segment], [pa.chunked_array(names).to_pylist()], [[len(i) for i in held]], [len(ids)], [rans.encode(ids)]]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, type=t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.list_(names[0].type), pa.list_(pa.int64()), pa.int64(), pa.binary()))],
                names=["shard", "segment", "ids", "lengths", "n_tokens", "tokens"],
            )

        for batch in in_slices(batches):
            held += [np.append(i, end) for i in word_tokenizer(tokenizer).encode(texts_of(batch))]
            names.append(batch.column("id"))
            if sum(map(len, held)) >= SEGMENT_IDS:
                yield row()
                names, held, segment = [], [], segment + 1
        if held:
            yield row()

    kind = texts.schema["id"].dataType.simpleString()
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id")
    made = ordered.mapInArrow(segments, f"shard int, segment int, ids array<{kind}>, lengths array<long>, n_tokens long, tokens binary")
    made.write.option("compression", "none").parquet(path)


def read_token_ids(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """For each document of the files at `path`: its id, start, n_tokens, tokens.

    `tokens` holds its ids as little-endian unsigned 32-bit integers, and `start` counts
    those of all documents before it. Damaged files raise an error.
    """
    stored = spark.read.parquet(path)
    sizes = stored.select("shard", "segment", "n_tokens")
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    earlier = lambda column, window: F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    before_shard = shards.select("shard", earlier("n", Window.orderBy("shard")).alias("before"))  # one row for each file
    starts = sizes.join(before_shard, "shard").select(
        "shard", "segment", (F.col("before") + earlier("n_tokens", Window.partitionBy("shard").orderBy("segment"))).alias("start")
    )
    kind = stored.schema["ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1):
            lengths = batch.column("lengths")[0].values.to_numpy()
            data = rans.decode(batch.column("tokens")[0].as_py()).astype("<u4").tobytes()
            ends = np.cumsum(lengths)
            tokens = pa.array([data[4 * (e - n) : 4 * e] for e, n in zip(ends, lengths)], type=pa.binary())
            start = pa.array(batch.column("start")[0].as_py() + ends - lengths)
            yield pa.RecordBatch.from_arrays([batch.column("ids")[0].values, start, pa.array(lengths), tokens], names=[id_column, "start", "n_tokens", "tokens"])

    rows = stored.join(starts, ["shard", "segment"]).select("ids", "lengths", "start", "tokens")
    return rows.mapInArrow(documents, f"`{id_column}` {kind}, start long, n_tokens long, tokens binary")
