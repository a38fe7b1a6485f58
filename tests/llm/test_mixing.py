"""Source mixing: targets against sharing step by step, and what is taken of each source."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart.llm.mixing import mix_sources, mixed
from tests.llm.conftest import documents, words


def _targets(sizes):
    """Shares by weight; a full source leaves, and the rest share what is left."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, going, out = 1.5 * sum(sizes.values()), set(sizes), {}
    while True:
        share = {s: left * weight[s] / sum(weight[g] for g in going) for s in going}
        full = [s for s in going if share[s] > 2 * sizes[s]]
        if not full:
            return out | share
        for s in full:
            out[s] = 2 * sizes[s]
            left -= out[s]
            going.remove(s)


@pytest.mark.parametrize("seed", range(3))
def test_targets_and_what_is_taken(spark, seed):
    rng = random.Random(seed)
    names = ["a", "b", "c", "d", None]
    sources = rng.choices(names, weights=[rng.randrange(1, 20) for _ in names], k=1500)
    docs = documents(spark, [words(rng, rng.randrange(1, 60)) for _ in sources], sources)
    rows = mix_sources(docs, keep=["source"]).collect()
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    wanted = _targets(sizes)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(wanted[r["source"]])
    for source, target in wanted.items():
        assert abs(taken[source] - target) < 60 + 0.05 * target


def test_order_of_rows_does_not_matter(spark):
    rng = random.Random(9)
    docs = documents(spark, [words(rng, rng.randrange(1, 900)) for _ in range(200)], rng.choices("ab", k=200))
    first = sorted(map(tuple, mix_sources(docs).collect()))
    assert first == sorted(map(tuple, mix_sources(docs.repartition(7, "text")).collect()))


def test_documents_of_the_mix(spark):
    rng = random.Random(4)
    docs = documents(spark, [words(rng, n) for n in (5, 80, 1200, 3000) * 20], ["a", "b"] * 40)
    taken = {r["doc_id"]: r["taken"] for r in mix_sources(docs).collect()}
    out = mixed(docs)
    assert out.columns == docs.columns
    whole = {r["doc_id"]: r["text"] for r in docs.collect()}
    got = Counter()
    for r in out.collect():
        got[r["doc_id"]] += len(r["text"].split())
        assert whole[r["doc_id"]].startswith(r["text"]) and r["n_chars"] == len(r["text"])
    assert got == Counter({k: v for k, v in taken.items() if v})


def test_long_documents_are_taken_whole(spark):
    rng = random.Random(6)
    docs = documents(spark, [words(rng, rng.randrange(500, 4000)) for _ in range(300)], rng.choices("abc", k=300))
    whole = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all(r["text"] == whole[r["doc_id"]] for r in mixed(docs).collect())
    taken, target = Counter(), {}
    for r in mix_sources(docs, keep=["source"]).collect():
        assert r["taken"] % r["size"] == 0
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) < 4000 + 0.02 * target[s] for s in target)


def test_odd_rows(spark, odd_documents):
    rows = mix_sources(odd_documents, keep=["source", "window"]).collect()
    assert len(rows) == 11
    assert all(r["size"] == r["taken"] == 0 for r in rows if r["doc_id"] in (1, 2, 3))
    assert mixed(odd_documents).columns == odd_documents.columns
    assert mixed(odd_documents).where(F.col("text").isNull()).count() == 0
    assert mix_sources(odd_documents.limit(0)).count() == mixed(odd_documents.limit(0)).count() == 0
    empty = documents(spark, ["", None], ["a", "b"])
    assert [r["taken"] for r in mix_sources(empty).collect()] == [0, 0]
