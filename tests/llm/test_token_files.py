"""Compressed token files read back exactly."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salesmart.llm import rans, token_files
from tests.llm.conftest import documents, words

TOKENIZER = "byte_bpe_50k.json"


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1), max_size=300), st.integers(1, 400))
def test_segment_round_trip(ids, times):
    ids = np.array(ids * times, dtype=np.uint32)
    assert np.array_equal(rans.decode(rans.encode(ids)), ids)


@pytest.mark.parametrize("highest", [50_000, 2**32 - 1])
def test_ids_of_any_size_round_trip(highest):
    ids = np.random.default_rng(1).integers(0, highest, 200_000, dtype=np.uint32, endpoint=True)
    ids[-1] = highest
    assert np.array_equal(rans.decode(rans.encode(ids)), ids)


def test_segment_is_near_the_entropy():
    rng = np.random.default_rng(1)
    ids = rng.geometric(0.01, 500_000).astype(np.uint32)
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    entropy = -(share * np.log2(share)).sum() * len(ids) / 8
    assert len(rans.encode(ids)) < 1.02 * entropy + 10_000


def test_damage_is_noticed():
    segment = bytearray(rans.encode(np.arange(100_000, dtype=np.uint32) % 999))
    segment[-1000] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        rans.decode(bytes(segment))
    with pytest.raises(ValueError):
        rans.decode(b"something else entirely")


def _tokenized(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_files_hold_all_ids_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 2000)
    rng = random.Random(1)
    texts = [words(rng, rng.choice([0, 5, 300])) + rng.choice(["", "  ", "\n\nNew  line, it's 12:30."]) for _ in range(80)]
    order = rng.sample(range(-40, 40), 80)
    token_files.write_token_ids(documents(spark, texts, ids=order).repartition(3), f"{scratch}/ids", TOKENIZER)
    got = token_files.read_token_ids(spark, f"{scratch}/ids").orderBy("doc_id").collect()
    start = 0
    for row, (doc, text) in zip(got, sorted(zip(order, texts)), strict=True):
        ids = _tokenized(text)
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (doc, start, len(ids))
        assert np.frombuffer(row["tokens"], dtype="<u4").tolist() == ids
        start += len(ids)


def test_odd_rows(spark, scratch, odd_documents):
    token_files.write_token_ids(odd_documents, f"{scratch}/ids", TOKENIZER)
    got = token_files.read_token_ids(spark, f"{scratch}/ids").collect()
    expected = [(r["doc_id"], _tokenized(r["text"])) for r in odd_documents.collect()]
    assert sorted(((r["doc_id"], np.frombuffer(r["tokens"], dtype="<u4").tolist()) for r in got), key=repr) == sorted(expected, key=repr)
    token_files.write_token_ids(odd_documents.limit(0), f"{scratch}/none", TOKENIZER)
    assert token_files.read_token_ids(spark, f"{scratch}/none").count() == 0
