"""Quality counts against plain Python, the byte model's probabilities, and what is rejected."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from salesmart.llm import kneser_ney
from salesmart.llm.quality import assess, passing, text_counts
from tests.llm.conftest import documents, words

WORD = r"[^\x20\x09-\x0D]+"


def _plain_counts(text):
    found = re.findall(WORD, text)
    runs = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    times = Counter(runs)
    repeated = {i + j for i, run in enumerate(runs) if times[run] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_against_plain_python():
    rng = random.Random(1)
    texts = ["", "\n\n", "a", "a\na\n \na", "é ü 😀 #*"]
    for _ in range(300):
        texts.append("".join(rng.choice(["a", "b", "é", "<x>"]) + rng.choice([" ", " ", "\n", "\t\r"]) for _ in range(rng.randrange(60))))
    got = text_counts([t.encode() for t in texts])
    assert list(zip(*got.values())) == [_plain_counts(t) for t in texts]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    return kneser_ney.train(documents(spark, [words(rng, 200) for _ in range(50)]), held_share=0)[0]


def test_probabilities_of_all_next_bytes_add_up_to_one(model):
    for context in (b"\xff\xff\xff", b" w1", b"w12", b"qqq", b"\xff\xffw"):
        packed = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], dtype=np.uint64)
        assert (10 ** model.log10_prob(packed)).sum() == pytest.approx(1, abs=0.02)


def test_held_out_text_is_more_usual_than_noise(model):
    rng = random.Random(3)
    noise = "".join(chr(rng.randrange(33, 127)) for _ in range(500))
    texts = [words(rng, 100).encode(), noise.encode()]
    usual = model.log10_sums(texts)[0] / [len(t) + 1 for t in texts]
    assert usual[0] > -0.6 and usual[1] < usual[0] - 1


def test_junk_and_short_texts_go_and_prose_stays(spark):
    rng = random.Random(4)
    prose = [words(rng, rng.randrange(30, 300)) for _ in range(200)]
    junk = [" ".join("".join(chr(rng.randrange(33, 127)) for _ in range(6)) for _ in range(60)) for _ in range(3)]
    again = [" ".join(["the same eight words stand here once more"] * 9)]
    rows = assess(documents(spark, prose + junk + again + ["too short"])).orderBy("doc_id").collect()
    assert all(r["kept"] for r in rows[:200])
    assert [(r["base_failed"], r["kept"]) for r in rows[200:]] == [(False, False)] * 3 + [(True, False)] * 2


def test_rare_runs_count_as_if_all_were_held(spark):
    rng = random.Random(6)
    docs = documents(spark, [words(rng, rng.randrange(30, 200), 5000) for _ in range(60)] + ["Seldom qxz " * 9, "", None])
    held, joined = ({r["doc_id"]: r["perplexity"] for r in assess(docs, held_share=share).collect()} for share in (0, 0.001))
    assert joined == pytest.approx(held)


def test_odd_rows(spark, odd_documents):
    rows = assess(odd_documents, ["doc_id", "window"]).collect()
    assert len(rows) == 11
    assert all(r["n_words"] == 0 and r["base_failed"] and not r["kept"] for r in rows if r["doc_id"] in (1, 2, 3))
    kept = passing(odd_documents)
    assert kept.columns == odd_documents.columns and kept.count() == sum(r["kept"] for r in rows)
    assert assess(odd_documents.limit(0)).count() == passing(odd_documents.limit(0)).count() == 0
