"""Personal-data spans against the plain patterns. All names, numbers and keys here are made up for the test."""

import random
import re

import pytest

from salesmart.llm.personal_data import BASE_KINDS, find_spans, luhn, mod_97, personal_data, redact, redacted
from tests.llm.conftest import documents


def _digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(_digits(m)) <= 19 and luhn(_digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(_digits(m)) <= 15),
}


def test_spans_equal_those_of_the_plain_patterns():
    rng = random.Random(1)
    pieces = ["a.b", "@", "x-1.org", ".", "..", "10.0.0.1", "1.2.3.4.5", "256.1.1.1", "0000255.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 1234-567", "+", "7", " ", "-", "é", "😀", "\n"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 14)))
        got = [(s.kind, s.start, s.end) for s in find_spans(text) if s.kind in BASE_KINDS]
        assert got == [(kind, *m.span()) for kind, (pattern, holds) in PLAIN.items() for m in re.finditer(pattern, text) if holds(m[0])], text


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod_97("GB82 WEST 1234 5698 7654 32") and not mod_97("GB82 WEST 1234 5698 7654 33")


def test_words_nearby_decide_on_weak_patterns():
    kinds = lambda text: {s.kind for s in find_spans(text)}
    assert "ssn" in kinds("her social security number is 123-45-6789")
    assert "ssn" not in kinds("part 123-45-6789 of the catalogue")
    assert "secret" in kinds("api_key = q9Zr4TnX71bLw05sKdE2")
    assert "iban" in kinds("pay to GB82 WEST 1234 5698 7654 32")


@pytest.mark.parametrize("text, clean", [
    ("mail a@b.org, or call +49 30 1234567.", "mail <email>, or call <phone>."), ("nothing here", "nothing here"), ("", ""),
])
def test_redaction(text, clean):
    assert redact(text) == clean


def test_rows(spark, odd_documents):
    docs = documents(spark, ["é a@b.org", None, "", "1" * 200_000, "a." * 100_000 + "@"])
    rows = {r["doc_id"]: [tuple(s)[:3] for s in r["spans"]] for r in personal_data(docs).collect()}
    assert rows == {0: [("email", 2, 9)], 1: [], 2: [], 3: [], 4: []}
    clean = redacted(docs)
    assert clean.schema == docs.schema
    assert [tuple(r)[1:] for r in clean.where("doc_id < 2").orderBy("doc_id").collect()] == [("é <email>", "en", "web", 9), (None, "en", "web", None)]
    assert personal_data(odd_documents).count() == redacted(odd_documents).count() == 11
    assert personal_data(odd_documents.limit(0)).count() == 0


def test_bank_account_before_an_upper_case_word():
    """The account is a published example, not a real one."""
    account = "ES91 2100 0418 4502 0005 1332"
    for text in (f"{account} BIC", f"{account} {account}", f"AB12 CDEF 3456 {account} 2024"):
        found = [text[s.start : s.end] for s in find_spans(text) if s.kind == "iban"]
        assert found == [account] * text.count(account)
