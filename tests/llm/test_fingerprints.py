"""Bottom-k fingerprints against exact sets of word runs."""

import random

from pyspark.sql import functions as F

from salesmart.llm import fingerprints as fp
from tests.llm.conftest import words


def _runs(text):
    parts = (text or "").split()
    return {tuple(parts[i : i + 5]) for i in range(max(1, len(parts) - 4))} if parts else set()


def _compared(spark, pairs):
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", fp.fingerprint(F.col("a")).alias("fa"), fp.fingerprint(F.col("b")).alias("fb")
    )
    a, b = F.col("fa"), F.col("fb")
    return rows.select(
        "a", "b", "fa", "fb", fp.resemblance(a, b).alias("resemblance"), fp.containment(a, b).alias("containment"), fp.distinct_runs(a).alias("runs")
    ).collect()


def test_short_texts_are_compared_exactly(spark):
    rng = random.Random(1)
    pairs = []
    for n in (1, 3, 5, 6, 40, 60):
        text = words(rng, n)
        pairs += [(text, text), (text, f"{text} {words(rng, 9)}"), (text, words(rng, n)), (text, ""), ("", None)]
    for row in _compared(spark, pairs):
        a, b = _runs(row["a"]), _runs(row["b"])
        assert row["resemblance"] == (len(a & b) / len(a | b) if a | b else 1)
        assert row["runs"] == len(a)
        assert abs(row["containment"] - (len(a & b) / len(a) if a else 1)) < 1e-9


def test_long_texts_are_estimated(spark):
    rng = random.Random(2)
    base = words(rng, 6000, 5000)
    pairs = [(base, f"{base[: len(base) * share // 10]} {words(rng, 600 * (10 - share), 5000)}") for share in (2, 5, 8, 10)]
    for row in _compared(spark, pairs):
        a, b = _runs(row["a"]), _runs(row["b"])
        assert len(row["fa"]) == fp.SIZE
        assert abs(row["resemblance"] - len(a & b) / len(a | b)) < 0.15
        assert abs(row["containment"] - len(a & b) / len(a)) < 0.25
        assert abs(row["runs"] / len(a) - 1) < 0.3


def test_parts_merge_into_the_whole(spark):
    rng = random.Random(3)
    parts = [words(rng, 300, 5000) for _ in range(20)]
    rows = spark.createDataFrame([(i % 2, t) for i, t in enumerate(parts)] + [(2, None)], "part int, text string")
    merged = fp.merge_by(rows.select("part", fp.fingerprint(F.col("text")).alias("fingerprint")), ["part"])
    got = {r["part"]: r["fingerprint"] for r in merged.collect()}
    runs = {i: set().union(*(_runs(t) for t in parts[i::2])) for i in (0, 1)}
    hashed = spark.createDataFrame([(i, " ".join(r)) for i in runs for r in runs[i]], "part int, run string")
    each = hashed.select("part", fp.fingerprint(F.col("run"))[0].alias("hash"))
    want = {i: sorted(r["hash"] for r in each.where(F.col("part") == i).collect())[: fp.SIZE] for i in runs}
    assert got == want


def test_odd_rows(spark, odd_documents):
    prints = odd_documents.select("doc_id", fp.fingerprint(F.col("text")).alias("f")).collect()
    assert len(prints) == 11
    assert [r["f"] for r in prints if r["doc_id"] in (1, 2, 3)] == [[], [], []]
    same = [r["f"] for r in prints if r["doc_id"] in (None, 5)]
    assert same[0] == same[1] == same[2] and same[0]
