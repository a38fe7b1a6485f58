"""Near-duplicate classes against comparing all pairs."""

import random
from collections import Counter

import numpy as np

from salesmart.llm import near_duplicates as module
from salesmart.llm.near_duplicates import classes_of, most_typical, near_duplicates, prob_min_hash, without_near_duplicates
from tests.llm.conftest import documents, words


def _runs(text):
    parts = (text or "").lower().split()
    return {tuple(parts[i : i + 5]) for i in range(max(1, len(parts) - 4))} if parts else set()


def _classes(texts):
    """The smallest linked document of each, all pairs compared."""
    runs, root = [_runs(t) for t in texts], list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(runs):
        for j in range(i):
            union = len(a | runs[j])
            if not union or len(a & runs[j]) >= 0.8 * union:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(texts))]


def _edited(rng, text, edits):
    parts = text.split()
    for _ in range(edits):
        parts[rng.randrange(len(parts))] = f"edit{rng.randrange(10**6)}"
    return " ".join(parts)


def _texts(rng):
    texts = []
    for _ in range(25):
        base = words(rng, rng.choice([4, 30, 150, 600]), 3000)
        texts += [base, base.upper().replace(" ", "\n"), *(_edited(rng, base, e) for e in (0, 1, 2, 5, 9, 40))]
    chain = [words(rng, 400, 3000)]
    for _ in range(12):  # each is like the one before, the ends are not alike
        chain.append(_edited(rng, chain[-1], 6))
    texts += chain
    rng.shuffle(texts)
    return texts


def test_classes_equal_those_of_all_pairs(spark):
    texts = _texts(random.Random(1))
    docs = documents(spark, texts).coalesce(1)
    rows = near_duplicates(docs).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == dict(enumerate(_classes(texts)))
    assert all(r["kept"] == (r["doc_id"] == r["class_id"]) for r in rows)
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(set(_classes(texts)))


def test_few_pairs_among_many_texts_of_a_template(spark):
    """The template and its texts are made up: all are alike at about 0.7, ten pairs above 0.8."""
    rng = random.Random(3)
    template = words(rng, 330, 10**6)
    texts = [f"{template} {words(rng, 65, 10**6)}" for _ in range(1500)]
    pairs = {1000 + i: 400 + i for i in range(10)}
    for one, other in pairs.items():
        texts[one] = " ".join([*texts[other].split()[:-36], words(rng, 36, 10**6)])
    rows = near_duplicates(documents(spark, texts).coalesce(1)).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == {i: pairs.get(i, i) for i in range(1500)}


def test_a_crowded_bucket_is_searched_to_the_end(spark):
    """One alike pair among 400 made-up texts under one key; drawn partners hardly ever meet it."""
    rng = np.random.default_rng(1)
    runs = [np.unique(rng.integers(0, 2**32, 100, dtype=np.uint32)) for _ in range(400)]
    runs[250] = np.unique(np.append(runs[120][:-5], runs[7][:5]))
    nodes = spark.createDataFrame([(i, [7]) for i in range(400)], "node long, keys array<long>")
    texts = spark.createDataFrame([(i, r.tobytes()) for i, r in enumerate(runs)], "row long, runs binary")
    assert {(r["node"], r["root"]) for r in classes_of(nodes, texts).collect()} == {(250, 120)}


def test_texts_of_a_large_group_are_compared_about_once(spark, monkeypatch):
    """Made-up edited copies of one text, which share most of their keys."""
    rng, compared, links = random.Random(7), [], module.links

    def counted(pairs, runs):
        compared.append(pairs.count())
        return links(pairs, runs)

    monkeypatch.setattr(module, "links", counted)
    base = words(rng, 400, 10**6)
    rows = near_duplicates(documents(spark, [_edited(rng, base, 4) for _ in range(400)]).coalesce(1)).collect()
    assert {r["class_id"] for r in rows} == {0}
    assert sum(compared) < 2 * 400


def test_the_most_typical_text_has_few_runs_of_its_own(spark):
    firsts = spark.createDataFrame([(1, 10, 4, 100), (1, 11, 2, 100), (1, 12, 2, 40), (2, 20, 9, 10)], "root long, node long, own long, size long")
    assert sorted(r["node"] for r in most_typical(firsts).collect()) == [11, 20]


def test_repeated_lines_do_not_hide_a_pair(spark):
    """Made-up pairs of texts with a resemblance of about 0.97, one of which repeats a line 200 times."""
    rng = random.Random(5)
    texts = []
    for _ in range(100):
        body, line = words(rng, 400, 10**6), words(rng, 8, 10**6)
        texts += [f"{body} {line}", f"{body} " + f"{line} " * 200]
    rows = near_duplicates(documents(spark, texts).coalesce(1)).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == {i: i - i % 2 for i in range(200)}


def test_registers_agree_with_the_probability_jaccard():
    rng = np.random.default_rng(1)
    elements = rng.integers(0, 2**63, 300).astype(np.uint64)
    one, other = rng.integers(1, 9, 200).astype(float), rng.integers(1, 9, 200).astype(float)
    a, b = prob_min_hash(elements[:200], one, 4000), prob_min_hash(elements[100:], other, 4000)
    shared = sum(
        1 / sum(max(p / x, q / y) for p, q in zip(np.append(one, np.zeros(100)), np.append(np.zeros(100), other)))
        for x, y in zip(one[100:], other[:100])
    )
    assert abs((a == b).mean() - shared) < 0.03


def test_odd_rows(spark, odd_documents):
    rows = near_duplicates(odd_documents).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(r["doc_id"] for r in odd_documents.collect())
    assert sum(r["kept"] for r in rows) == 11 - 2 - 2  # three empty texts and three equal ones
    assert without_near_duplicates(odd_documents).columns == odd_documents.columns
    assert near_duplicates(odd_documents.limit(0)).count() == 0
