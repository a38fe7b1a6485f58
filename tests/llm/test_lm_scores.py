"""Word scores against plain counts; the byte model's probabilities and its scores of unseen texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from salesmart.llm import ppm
from salesmart.llm.byte_ngrams import runs
from salesmart.llm.lm_scores import score_texts
from tests.llm.conftest import documents, words


def _tokens(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


@pytest.mark.parametrize("vocabulary", [50, 1_000_000])
def test_base_scores_against_plain_counts(spark, vocabulary):
    rng = random.Random(1)
    texts = [words(rng, rng.randrange(80), vocabulary).replace("w1", "W1") for _ in range(150)] + [None, "", "W3 É unseen word"]
    docs = documents(spark, texts)
    counts = Counter(t for text in texts[:100] for t in _tokens(text))
    total, distinct = counts.total(), len(counts)
    for row in score_texts(docs, docs.where("doc_id < 100")).collect():
        tokens = _tokens(texts[row["doc_id"]])
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(t in counts for t in tokens), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens))
        assert row["score"] < 0


def test_probabilities_of_all_next_bytes_add_up_to_one(spark):
    rng = random.Random(2)
    model = ppm.train(documents(spark, [words(rng, 200) for _ in range(50)]))
    for context in (b"\xff" * 6, b"w1 w12", b"w399 w", b"zzzzzz", b"\xff\xff\xffw20"):
        packed = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], dtype=np.uint64)
        assert (10 ** model.log10_prob(packed)).sum() == pytest.approx(1, abs=0.02)


def test_rare_contexts_count_however_large_the_corpus_is(spark):
    rng = random.Random(4)
    # Made up for the test. Most words occur once among more than 2**20 bytes.
    texts = [" ".join(f"{rng.randrange(10**9):x}" for _ in range(3000)) for _ in range(60)] + ["", "Größe"]
    unseen = [texts[7][:2000], "a new text, GRÖSSE", texts[9][5:400] + "zz", ""]
    counts = np.unique(runs([t.encode() for t in texts], ppm.SIZE)[0], return_counts=True)
    assert counts[1].sum() > 2**20
    plain = ppm.ByteModel(ppm.shortened(counts, range(1, ppm.SIZE + 1)))
    expected = [plain.log10_prob(runs([t.encode()], ppm.SIZE)[0]).sum() for t in unseen]
    training = documents(spark, texts)
    for held_share in (ppm.HELD_SHARE, 1e-5, 1):
        rows = score_texts(documents(spark, unseen), training, held_share=held_share).orderBy("doc_id").collect()
        assert [r["score"] for r in rows] == pytest.approx(expected)


def test_unseen_prose_is_more_probable_than_noise(spark):
    rng = random.Random(3)
    model = ppm.train(documents(spark, [words(rng, 200) for _ in range(50)]))
    prose = words(rng, 100).encode()
    noise = "".join(rng.sample(prose.decode(), len(prose))).encode()
    scores = model.score([prose, noise, b""]) / [len(prose), len(noise), 1]
    assert scores[0] > 1.5 * scores[1] and scores[0] > -0.8


def test_odd_rows(spark, odd_documents):
    rows = score_texts(odd_documents, odd_documents.where("doc_id > 3")).collect()
    assert len(rows) == 11
    assert all(math.isfinite(r["score"]) and math.isfinite(r["base_score"]) for r in rows)
    assert all(r["n_tokens"] == 1 for r in rows if r["doc_id"] in (1, 2, 3))
    assert score_texts(odd_documents.limit(0), odd_documents).count() == 0
    untrained = score_texts(odd_documents, odd_documents.limit(0)).collect()
    assert {(r["n_known"], r["train_tokens"]) for r in untrained} == {(0, 0)}
