"""The log-probability of each text under two models of a training corpus.

The base model knows how often each word occurs; the other predicts byte after byte
(`salesmart.llm.ppm`). Word counts grow with the corpus and stay distributed. The few
words that make up most of a text are looked up where the text is; only the others
travel to their counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import ppm
from salesmart.llm.counting import count_keys, find
from salesmart.llm.rows import in_slices, texts_of
from salesmart.llm.words import blocks, mix, word_hashes
from salesmart.workspace import checkpointed

# A word with at least this share of all training tokens is sent to every task: at most 2**17 of them.
FREQUENT_SHARE = 2.0**-17

# The token that ends each text.
_END = np.uint64(1)


def _tokens(texts: Sequence[bytes]) -> np.ndarray:
    words, _ = word_hashes([t.lower() for t in texts])
    return np.concatenate([words, np.full(len(texts), _END)])


def score_texts(
    docs: DataFrame, training: DataFrame, id_column: str = "doc_id", column: str = "text", held_share: float = ppm.HELD_SHARE
) -> DataFrame:
    """For each row of `docs`: its id, n_tokens, n_known, train_tokens, base_score, score.

    Words are runs of characters other than ASCII white space, A-Z lower-cased; a null text
    has none. Each text has one more token, its end. With c a token's count among the N
    training tokens, V of them distinct, base_score is the sum of log10((c + 1) / (N + V + 1))
    and n_known counts the tokens with c > 0. score is the log10 probability that the byte
    model gives the whole lower-cased text and its end. Equal rows each get a row. `docs` is read
    twice and should be a stored table. `held_share` moves work between tasks and changes no
    result (see `ppm.train`).
    """
    counts = checkpointed(count_keys(training, column, _tokens))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    frequent = counts.where(F.col("n") >= max(total * FREQUENT_SHARE, 1)).toArrow()
    order = np.argsort(keys := frequent.column("key").to_numpy().view(np.uint64))
    context = docs.sparkSession.sparkContext
    known = context.broadcast((keys[order], frequent.column("n").to_numpy()[order]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, n_common = known.value
        for batch in in_slices(batches):
            texts, row = texts_of(batch), batch.column("row").to_numpy()
            for a, b in blocks(texts):
                words, first = word_hashes([t.lower() for t in texts[a:b]])
                text = np.repeat(np.arange(b - a), np.diff(first))
                words, text = np.append(words, np.full(b - a, _END)), np.append(text, np.arange(b - a))
                at = find(common, words)
                here, far = at >= 0, at < 0
                # Without any words, bincount gives integers.
                of_text = lambda weights: np.bincount(text[here], weights, minlength=b - a).astype(float)
                # One row for each text, under a key of its own, then one for each of its other words.
                order = np.lexsort((words[far], text[far]))
                word, owner = words[far][order], text[far][order]
                new = np.ones(len(word), dtype=bool)
                new[1:] = (word[1:] != word[:-1]) | (owner[1:] != owner[:-1])
                starts = np.flatnonzero(new)
                rows, more = row[a:b], len(starts)
                pad = lambda values: pa.array(np.append(values, np.zeros(more, dtype=values.dtype)))
                ids = batch.column("id").slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.append(rows, rows[owner[starts]])),
                        pa.concat_arrays([ids, pa.nulls(more, ids.type)]),
                        pa.array(np.append(mix(rows.astype(np.uint64)), word[starts]).view(np.int64)),
                        pa.array(np.append(np.zeros(b - a, dtype=np.int64), np.diff(np.append(starts, len(word))))),
                        pad(np.bincount(text, minlength=b - a)),
                        pad(np.bincount(text[here], minlength=b - a)),
                        pad(of_text(np.log10(n_common[at[here]] + 1.0))),
                    ],
                    names=["row", "id", "key", "far", "n_tokens", "near_known", "near_sum"],
                )

    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(f"`{id_column}`").alias("id"), F.col(f"`{column}`").cast("binary").alias("text")
    )
    kind = texts.schema["id"].dataType.simpleString()
    parts = texts.mapInArrow(
        scored,
        f"row long, id {kind}, key long, far long, n_tokens long, near_known long, near_sum double",
    )
    likelihood = ppm.train(training, column, held_share).text_scores(texts)
    seen = F.coalesce("n", F.lit(0))
    return (
        parts.join(counts, "key", "left")
        .unionByName(likelihood, allowMissingColumns=True)
        .groupBy("row")
        .agg(
            F.max("id").alias(id_column),
            F.sum("n_tokens").alias("n_tokens"),
            (F.sum("near_known") + F.sum(F.when(seen > 0, F.col("far")).otherwise(0))).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.sum("near_sum") + F.sum(F.col("far") * F.log10(seen + 1.0))).alias("known_sum"),
            F.sum("score").alias("score"),
        )
        .select(
            id_column, "n_tokens", "n_known", "train_tokens",
            (F.col("known_sum") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
            "score",
        )
    )
