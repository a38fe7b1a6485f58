"""Grouping rare spellings of words under the frequent word one edit away."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.near_words import near_words
from salesmart.llm.rows import in_slices, texts_of
from salesmart.workspace import checkpointed

# The letters of a word.
LETTERS = r"A-Za-zÀ-ÿ"
MIN_LETTERS = 6
MIN_COUNT = 5
# A word is a variant of a near word that is this many times as frequent.
TIMES_AS_FREQUENT = 5

# Distinct words that a task holds before it passes their counts on; bounds its memory.
_MAX_WORDS = 500_000


def count_words(docs: DataFrame, column: str = "text", letters: str = LETTERS, min_letters: int = MIN_LETTERS) -> DataFrame:
    """(word, n) for the words of at least `min_letters` letters in all texts, A-Z lower-cased."""
    find = re.compile(f"[{letters}]{{{min_letters},}}").findall

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])
        for batch in in_slices(batches):
            for text in texts_of(batch):
                held.update(find(text.lower().decode()))  # of bytes, so only A-Z change
            if len(held) > _MAX_WORDS:
                yield rows()
                held.clear()
        yield rows()

    texts = docs.select(F.col(f"`{column}`").cast("binary").alias("text"))
    return texts.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _with_roots(forms: DataFrame) -> DataFrame:
    """Add `root`: where the forms lead from each word. Each round doubles the steps taken."""
    linked = checkpointed(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = linked.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = checkpointed(linked.join(further, "root", "left"))
        if longer.where("further IS NOT NULL").isEmpty():
            break
        linked = longer.select("word", F.coalesce("further", "root").alias("root"))
    return forms.join(linked, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_spellings(docs: DataFrame, column: str = "text") -> DataFrame:
    """word, form, root, n, n_near, form_n for each word of at least MIN_LETTERS letters that occurs MIN_COUNT times.

    Words are runs of LETTERS; only A-Z are lower-cased. A word's form is the most frequent
    word one edit away (of equals the first in code-point order), if it is TIMES_AS_FREQUENT
    as frequent as the word; root is the last word that the forms lead to, or the word itself.
    n_near counts the words one edit away, frequent or not. A null text has no words, and
    equal rows each count.
    """
    words = checkpointed(count_words(docs, column).where(F.col("n") >= MIN_COUNT))
    best = F.min(F.struct((-F.col("near_n")).alias("down"), "near"))
    near = near_words(words, MIN_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.down") >= TIMES_AS_FREQUENT * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.down")).alias("form_n"),
    )
    return _with_roots(checkpointed(forms)).select("word", "form", "root", "n", "n_near", "form_n")
