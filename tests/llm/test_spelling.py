"""Spelling groups and words one edit apart, against comparing all pairs. All words are made up for the test."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart.llm import near_words as module
from salesmart.llm.near_words import near_words
from salesmart.llm.spelling import count_words, group_spellings
from tests.llm.conftest import documents


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :]


def _vocabulary(rng, n, letters, longest):
    return sorted({"".join(rng.choices(letters, k=rng.randrange(2, longest))) for _ in range(n)})


@pytest.mark.parametrize("letters, longest, rows, queries", [("ab", 8, 50, 7), ("abcé😀", 7, 200_000, 20_000), ("aab", 12, 100, 1000)])
def test_near_words_are_all_pairs(spark, monkeypatch, letters, longest, rows, queries):
    monkeypatch.setattr(module, "_ROWS_AT_ONCE", rows)
    monkeypatch.setattr(module, "_QUERIES_AT_ONCE", queries)
    words = _vocabulary(random.Random(longest), 400, letters, longest)
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    found = sorted(tuple(r) for r in near_words(table, 2).collect())
    assert found == sorted((a, b, words.index(b)) for a in words for b in words if _one_edit(a, b))


def _plain(texts):
    """{word: (form, root, n, n_near, form_n)}"""
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    form, near = {}, {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return out


def test_same_as_plain_version(spark):
    rng = random.Random(8)
    texts = []
    # Chains of words one edit apart, each about six times as frequent as the one before.
    for chain in (["planets", "planet", "planed", "plañed"], ["Éclairs", "Éclair", "éclair"], ["xxxxxxx", "xxxxxx", "xxxxxxxx"]):
        texts += [w.upper() if rng.random() < 0.2 and w.isascii() else w for i, w in enumerate(chain) for _ in range(5 * 6**i)]
    texts += rng.choices(["".join(rng.choices("abc", k=rng.randrange(5, 9))) for _ in range(150)], k=3000)
    rng.shuffle(texts)
    texts = [", ".join(texts[i : i + 9]) for i in range(0, len(texts), 9)] + [None, "", " 123 ", "word1word2"]
    rows = group_spellings(documents(spark, texts).repartition(6)).collect()
    expected = _plain(texts)
    assert {r["word"]: tuple(r)[1:] for r in rows} == expected and len(rows) == len(expected)
    assert any(form and root != form for form, root, *_ in expected.values())


def test_odd_rows(spark, odd_documents):
    counts = {r["word"]: r["n"] for r in count_words(odd_documents).collect()}
    assert counts["x" * 50_000] == 1 and counts["characters"] == 1 and "one" not in counts
    assert group_spellings(odd_documents).where(F.length("word") < 6).isEmpty()
    assert group_spellings(odd_documents.limit(0)).count() == 0
    # Very long words, each of which occurs often enough.
    long = documents(spark, [" ".join(["x" * 3000] * 5 + ["x" * 3001] * 25)])
    assert {r["n"]: (len(r["root"]), r["n_near"]) for r in group_spellings(long).collect()} == {5: (3001, 1), 25: (3001, 1)}
