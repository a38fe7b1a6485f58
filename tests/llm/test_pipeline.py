"""All stages of the corpus pipeline in a row, on documents made for the test."""

import random

import corpus_pipeline
from tests.llm.conftest import documents, words


def _through(spark, docs, scratch):
    """The rows after each stage, each written and read as the next one's input."""
    out = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = out[name] = spark.read.parquet(f"{scratch}/{name}")
    return out


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(1)
    texts = [words(rng, 200, 3000) for _ in range(60)]
    texts += [texts[0], texts[1] + " end", "too short", "write to someone@made-up.example " + words(rng, 100, 3000)]
    docs = documents(spark, texts, ["a", "b"] * 32).coalesce(1)
    after = _through(spark, docs, scratch)
    ids = {name: {r["doc_id"] for r in rows.select("doc_id").collect()} for name, rows in after.items()}
    assert ids["quality rules"] == set(range(64)) - {62}
    assert len(ids["near duplicates"] & {0, 60}) == len(ids["near duplicates"] & {1, 61}) == 1
    assert ids["near duplicates"] >= {*range(2, 60), 63}
    assert ids["personal data"] == ids["near duplicates"]
    assert "made-up" not in after["personal data"].where("doc_id = 63").first()["text"]
    for name in list(after)[:-1]:
        assert after[name].columns == docs.columns
    assert ids["packing"] == ids["source mix"] <= ids["near duplicates"]


def test_odd_and_empty_tables(spark, scratch, odd_documents):
    after = _through(spark, odd_documents, f"{scratch}/odd")
    assert after["source mix"].columns == odd_documents.columns
    assert _through(spark, odd_documents.limit(0), f"{scratch}/none")["packing"].count() == 0
