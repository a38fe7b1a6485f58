"""Drawing the documents that most resemble a target collection.

Runs of one to three words are counted in a fixed number of buckets, over all documents and
over the target texts. A bucket that is more frequent in the target has a positive gain, and
the gains of a document's runs add up to its weight. Seeded noise (Gumbel) on the weights
makes the highest scores a draw without replacement in proportion to exp(weight / 1000).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.rows import in_slices, texts_of, with_columns
from salesmart.llm.selection import kth_smallest, numbered
from salesmart.llm.word_runs import run_sums
from salesmart.llm.words import blocks
from salesmart.workspace import checkpointed

BUCKETS = 10_000
# Documents with fewer words aren't drawn.
MIN_WORDS = 20
PERCENT_DRAWN = 5
SEED = 42


def bucket_counts(texts: DataFrame, column: str = "text") -> np.ndarray:
    """How many word runs of all texts fall in each bucket. Each task adds up its own texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in in_slices(batches):
            whole = texts_of(batch)
            for a, b in blocks(whole):
                counts += np.bincount(run_sums(whole[a:b])[0] % BUCKETS, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], names=["bucket", "n"])

    rows = texts.select(F.col(f"`{column}`").cast("binary").alias("text")).mapInArrow(counted, "bucket long, n long")
    out = np.zeros(BUCKETS, dtype=np.int64)
    for r in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row for each bucket
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log-ratio of each bucket's share in the target and in the corpus, one added to each count."""
    every, wanted = float(corpus.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1.0) * every / ((s + 1.0) * wanted))) for s, t in zip(corpus.tolist(), target.tolist())])


def _noise(identity: Column) -> Column:
    """Gumbel noise in thousandths, the same for equal ids."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(identity.cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def draw_like_target(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", column: str = "text") -> DataFrame:
    """For each row of `docs`: its id, n_features, weight, score, and its rank if it is drawn.

    PERCENT_DRAWN percent (rounded down) of the documents with MIN_WORDS words or more are
    drawn: the highest scores, ties to the smaller id, null ids last. Ids are integers. A null
    text has no words; equal rows each count, and get places of their own.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(docs, column), bucket_counts(target, column)))

    def weighed(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
        parts = []
        for a, b in blocks(texts):
            sums, text, n_words = run_sums(texts[a:b])
            of_text = lambda values: np.bincount(text, values, minlength=b - a).astype(np.int64)
            parts.append((n_words, of_text(None), of_text(gains.value[sums % BUCKETS])))
        return dict(zip(("__words", "n_features", "weight"), map(np.concatenate, zip(*parts))))

    weights = with_columns(docs, column, "__words long, n_features long, weight long", weighed, [id_column])
    identity = F.col(f"`{id_column}`")
    scored = checkpointed(weights.withColumn("score", F.col("weight") + _noise(identity)))
    able = F.col("__words") >= MIN_WORDS
    n_drawn = scored.where(able).count() * PERCENT_DRAWN // 100
    out = [identity, "n_features", "weight", "score"]
    if not n_drawn:
        return scored.select(*out, F.lit(None).cast("long").alias("rank"))
    down, last = -F.col("score"), F.coalesce(identity.cast("long"), F.lit(2**63 - 1))
    cutoff = kth_smallest(scored.where(able).select(down.alias("down"), last.alias("id")), n_drawn)
    drawn = able & ((down < cutoff[0]) | ((down == cutoff[0]) & (last <= cutoff[1])))
    winners = numbered(scored.where(drawn).select(*out), down, last, name="rank")
    # Equal rows at the cutoff can be more than there is room for.
    winners = winners.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    return winners.unionByName(scored.where(~drawn).select(*out, F.lit(None).cast("long").alias("rank")))
