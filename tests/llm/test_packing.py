"""Packed sequences against the tokenizer's ids, and the share of each source in them."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from salesmart.llm.packing import pack
from tests.llm.conftest import documents, words

TOKENIZER = "byte_bpe_50k.json"


@cache
def _tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    tokenizer.encode_special_tokens = True
    return tokenizer


def _ids(text):
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def _check(pieces, texts):
    """Every id in exactly one piece, and no gap in a sequence."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["ids"], dtype="<u4").tolist()
        assert len(ids) == p["length"] > 0 and zlib.crc32(p["ids"]) == p["ids_crc32"]
        by_doc[p["doc_id"]].append((p["start"], ids, p["doc_tokens"]))
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    assert set(by_doc) == set(texts)
    for doc, text in texts.items():
        ids = [i for _, part, _ in sorted(by_doc[doc]) for i in part]
        assert ids == _ids(text)
        assert {n for _, _, n in by_doc[doc]} == {len(ids)}
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    return by_sequence


def test_every_id_is_packed_once(spark):
    rng = random.Random(1)
    texts = {i: words(rng, rng.choice([0, 3, 50, 400, 5000])) for i in range(60)}
    docs = documents(spark, list(texts.values()), [rng.choice(["a", "b", None]) for _ in texts]).repartition(3)
    sequences = _check(pack(docs, TOKENIZER).collect(), texts)
    assert sum(sum(n for _, n in parts) < 1024 for parts in sequences.values()) <= 1


def test_windows_hold_every_source_in_its_share(spark):
    rng = random.Random(2)
    sources = ["big"] * 600 + ["small"] * 200
    docs = documents(spark, [words(rng, 100) for _ in sources], sources).repartition(4)
    pieces = pack(docs, TOKENIZER, window_tokens=20_000).collect()
    total, windows = Counter(), defaultdict(Counter)
    for p in pieces:
        total[p["source"]] += p["length"]
        windows[p["window"]][p["source"]] += p["length"]
    share = total["big"] / total.total()
    assert len(windows) > 5
    for window in windows.values():
        assert abs(window["big"] / window.total() - share) < 0.05


def test_windows_hold_sources_in_given_proportions(spark):
    rng = random.Random(3)
    sources = ["big"] * 300 + ["small"] * 300 + [None] * 200
    texts = {i: words(rng, 60) for i in range(len(sources))}
    docs = documents(spark, list(texts.values()), sources).repartition(4)
    pieces = pack(docs, TOKENIZER, window_tokens=20_000, weights={"big": 1, "small": 2}).collect()
    _check(pieces, texts)
    windows = defaultdict(Counter)
    for p in pieces:
        windows[p["window"]][p["source"]] += p["length"]
    last = max(w for w, n in windows.items() if n["small"])
    assert last >= 2
    for window in range(last):
        assert abs(windows[window]["small"] / windows[window].total() - 0.5) < 0.05
        assert abs(windows[window]["big"] / windows[window].total() - 0.25) < 0.05
    assert all(set(n) <= {"big", None} for w, n in windows.items() if w > last)


def test_odd_rows(spark, odd_documents):
    pieces = pack(odd_documents, TOKENIZER).collect()
    whole = Counter((p["doc_id"], p["doc_tokens"]) for p in pieces if p["start"] == 0)
    expected = Counter((r["doc_id"], len(_ids(r["text"]))) for r in odd_documents.collect())
    assert whole == expected
    assert sum(p["length"] for p in pieces) == sum(n * k for (_, n), k in expected.items())
    assert pack(odd_documents.limit(0), TOKENIZER).count() == 0
