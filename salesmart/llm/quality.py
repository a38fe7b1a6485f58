"""Quality rules: counts over a text's words and lines, and perplexity bands for each language.

A text is rejected when it has too few words or repeats itself, or when a model of the
corpus finds it far more or far less usual than other texts of its language. The model
learns from every text that is nearly free of symbols, so it finds symbol junk unusual.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import kneser_ney
from salesmart.llm.byte_ngrams import KEPT_SHARE
from salesmart.llm.rows import with_columns, without_rows
from salesmart.llm.words import ASCII_SPACE, blocks, shingle_hashes, word_hashes
from salesmart.workspace import checkpointed

MIN_WORDS = 20
REPEAT_WORDS = 8
MAX_REPEAT_PERCENT = 30

# A band reaches this many times the distance between a language's middle perplexity and its quartiles, on a log scale.
BAND_REACH = 8.0
# And at least this far (log10 per byte), so texts much alike do not reject each other.
BAND_LEAST = 0.33

# Texts with a larger share of symbols than this teach the model nothing.
MAX_SYMBOL_SHARE = 0.01

_CONTINUATION = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a run of 8 words found twice or more in the text."""
    if len(words) <= REPEAT_WORDS:
        return 0
    runs = shingle_hashes(words, REPEAT_WORDS)
    _, which, n = np.unique(runs, return_inverse=True, return_counts=True)
    again = np.flatnonzero(n[which] > 1)
    if not len(again):
        return 0
    return int(REPEAT_WORDS + np.minimum(np.diff(again), REPEAT_WORDS).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def text_counts(texts: Sequence[bytes]) -> dict[str, Sequence]:
    n_words, n_repeat = [], []
    for start, end in blocks(texts):
        words, first = word_hashes(texts[start:end])
        n_words += np.diff(first).tolist()
        n_repeat += [repeated_words(words[a:b]) for a, b in zip(first[:-1], first[1:])]
    return {
        "n_words": n_words,
        "word_chars": [len(t.translate(None, ASCII_SPACE + _CONTINUATION)) for t in texts],
        "n_symbols": [len(t) - len(t.translate(None, _SYMBOLS)) for t in texts],
        "n_dup_lines": [repeated_lines(t) for t in texts],
        "n_repeat_words": n_repeat,
    }


def assess(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), column: str = "text", language: str = "lang",
    held_share: float = KEPT_SHARE,
) -> DataFrame:
    """The columns `keep` of `docs`, then n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, perplexity, kept.

    Words are runs of characters other than ASCII white space. base_failed: fewer than 20
    words, or over 30% of them in repeated runs. perplexity is for each byte. kept: not
    base_failed, and within the band of the row's language; rows without a language have a
    band of their own. A null text is empty and fails; a new column replaces a kept one of
    its name. An empty table gives an empty one. `held_share` moves work between tasks and a
    join, and changes no result (see `kneser_ney.train`).
    """
    context = docs.sparkSession.sparkContext
    text = F.col(f"`{column}`")
    plain = F.length(F.translate(text, _SYMBOLS.decode(), "")) >= (1 - MAX_SYMBOL_SHARE) * F.length(text)
    trained, gains = kneser_ney.train(docs.where(plain), column, held_share)
    model = context.broadcast(trained)

    def compute(texts: Sequence[bytes]) -> dict[str, Sequence]:
        sums, far = model.value.log10_sums(texts)
        return text_counts(texts) | {"__sum": sums, "__places": [len(t) + 1 for t in texts], "__far": [runs.astype(np.int64) for runs in far]}

    marked = docs.withColumn("__language", F.col(f"`{language}`").cast("string")).withColumn("__row", F.monotonically_increasing_id())
    made = COUNTS + ", __sum double, __places long, __far array<long>"
    near = checkpointed(with_columns(marked, column, made, compute, [*keep, "__language", "__row"]))
    added = near.select("__row", F.explode("__far").alias("run")).join(gains, "run").groupBy("__row").agg(F.sum("gain").alias("__gain"))
    usual = (F.col("__sum") + F.coalesce("__gain", F.lit(0.0))) / F.col("__places")
    scored = checkpointed(near.drop("__far").join(added, "__row", "left").withColumn("__usual", usual))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    bands = (
        scored.where(~failed)
        .groupBy(F.col("__language").alias("__of"))
        .agg(F.percentile_approx("__usual", [0.25, 0.5, 0.75], 1000).alias("__quartiles"))
    )
    low, middle, high = (F.col("__quartiles")[i] for i in range(3))
    usual = F.col("__usual")
    inside = usual.between(
        middle - F.greatest(BAND_REACH * (middle - low), F.lit(BAND_LEAST)), middle + F.greatest(BAND_REACH * (high - middle), F.lit(BAND_LEAST))
    )
    judged = scored.join(bands, F.col("__language").eqNullSafe(F.col("__of")), "left")
    new = {"base_failed": failed, "perplexity": F.pow(F.lit(10.0), -usual), "kept": ~failed & F.coalesce(inside, F.lit(False))}
    old = [c for c in scored.columns if c not in new and not c.startswith("__")]
    return judged.select(*[F.col(f"`{c}`") for c in old], *[value.alias(name) for name, value in new.items()])


def passing(docs: DataFrame, column: str = "text", language: str = "lang") -> DataFrame:
    """The rows of `docs` that `assess` keeps."""
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{column}`"), F.col(f"`{language}`"))
    return without_rows(docs, assess(numbered, ["row"], column, language).where("not kept"))
