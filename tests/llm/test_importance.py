"""Documents drawn by resemblance to a target, against a plain version of the same rules."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart.llm import selection
from salesmart.llm.importance import draw_like_target
from salesmart.llm.word_runs import run_sums
from tests.llm.conftest import documents, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text):
    found = WORD.findall((text or "").encode().lower().decode())
    return len(found), [" ".join(found[i : i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)]


def _plain(docs, target):
    """{doc_id: (n_features, weight, score, rank)}"""
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    s = Counter(bucket(f) for _, text in docs for f in _features(text)[1])
    t = Counter(bucket(f) for text in target for f in _features(text)[1])
    every, wanted = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * every / ((s[b] + 1) * wanted)))
    out, able = {}, []
    for i, text in docs:
        n_words, features = _features(text)
        weight = sum(gain(bucket(f)) for f in features)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(features), weight, score, None]
        if n_words >= 20:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[: 5 * len(able) // 100], 1):
        out[i][3] = rank
    return {i: tuple(v) for i, v in out.items()}


def test_same_as_plain_version(spark):
    rng = random.Random(3)
    texts = [words(rng, rng.randrange(0, 60)).replace("w1", "Größe-É w") for _ in range(400)]
    texts += [None, "", " .,- ", "A" * 70, "b" * 200 + " Cc " + "d" * 64, words(rng, 30_000)]
    target = [words(rng, 50, 40) for _ in range(30)] + [None, ""]
    docs = documents(spark, texts)
    rows = draw_like_target(docs.repartition(5), documents(spark, target)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == _plain(list(enumerate(texts)), target)


def test_sums_of_word_runs():
    texts = [b"One two", b"", b"three", b"x" * 300 + b" y z " + b"q" * 129]
    sums, text, n_words = run_sums(texts)
    expected = sorted((i, zlib.crc32(f.encode())) for i, t in enumerate(texts) for f in _features(t.decode())[1])
    assert sorted(zip(text.tolist(), sums.tolist())) == expected
    assert n_words.tolist() == [2, 0, 1, 4]
    assert [len(x) for x in run_sums([b"", b" "])] == [0, 0, 2]


@pytest.mark.parametrize("distinct", [1, 3, 1000])
def test_kth_smallest(spark, distinct):
    rng = random.Random(distinct)
    keys = [(rng.randrange(-distinct, distinct), rng.randrange(distinct)) for _ in range(500)]
    rows = spark.createDataFrame(keys, "a long, b long").repartition(7)
    for k in (1, 2, 250, 499, 500):
        assert selection.kth_smallest(rows, k) == sorted(keys)[k - 1]


def test_numbered_in_order(spark):
    rows = selection.numbered(spark.range(1000).repartition(5), F.desc("id"), name="place").collect()
    assert {r["id"]: r["place"] for r in rows} == {i: 1000 - i for i in range(1000)}


def test_odd_rows(spark, odd_documents):
    target = documents(spark, ["one two three"])
    rows = draw_like_target(odd_documents, target).collect()
    assert len(rows) == 11 and all(r["rank"] is None for r in rows)
    assert all(r["n_features"] == r["weight"] == 0 for r in rows if r["doc_id"] in (1, 2, 3))
    assert draw_like_target(odd_documents.limit(0), target).count() == 0
    assert draw_like_target(odd_documents, target.limit(0)).count() == 11
    # Copies of one row, more than there is room for: each place is given once.
    prose = words(random.Random(1), 30)
    copies = documents(spark, [prose] * 100, ids=[7] * 60 + [None] * 40)
    ranks = [r["rank"] for r in draw_like_target(copies, target).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3, 4, 5] and len(ranks) == 100
