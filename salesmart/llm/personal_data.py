"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

E-mail addresses, IP addresses, card numbers and phone numbers are reported wherever they
are well formed. Bank accounts, social security numbers and secrets look much like other
text; they are reported from a score of 0.5, which a checksum or a telling word nearby
brings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.rows import in_slices, texts_of

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "access_key", "secret")

MIN_SCORE = 0.5
# Characters before a span in which a telling word counts.
NEARBY = 40

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A run of digits can only match from its start, so places within a run are not tried.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_ACCESS_KEY = re.compile(r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b")
# At least 16 characters, a digit and a letter among them.
_SECRET = re.compile(r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{16,}+={0,2}")

# Words that speak for a kind when they stand shortly before the span.
CONTEXT = {
    "email": ("mail", "contact"),
    "ip": ("address", "host", "server"),
    "card": ("card", "visa", "credit"),
    "phone": ("phone", "call", "tel", "fax"),
    "iban": ("iban", "account", "bank"),
    "ssn": ("ssn", "social security"),
    "access_key": ("key", "aws"),
    "secret": ("token", "secret", "password", "passwd", "api_key", "apikey", "api key", "access_key", "private key"),
}
_START_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "ssn": 0.3, "access_key": 0.9, "secret": 0.2}
_CONTEXT_SCORE = 0.4


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """The check sum of card numbers: every second digit from the right doubled, the digits of all added up."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod_97(account: str) -> bool:
    """The check of bank account numbers: letters as numbers from 10, the first four characters last."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Found from each @, so long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts; the words after one can look like a part of it, so shorter ends are tried too."""
    m = _IBAN.search(text)
    while m:
        start, end = m.span()
        while end > start and not (15 <= len(text[start:end].replace(" ", "")) <= 34 and mod_97(text[start:end])):
            end = text.rfind(" ", start, end)
        if end > start:
            yield start, end
        else:
            space = text.find(" ", start, m.end())
            end = space if space > 0 else m.end()
        m = _IBAN.search(text, end)


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if 16 <= len(number := _digits(m[0])) <= 19 and luhn(number):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    for start, end in _accounts(text):
        yield "iban", start, end
    for m in _SSN.finditer(text):
        yield "ssn", *m.span()
    for m in _ACCESS_KEY.finditer(text):
        yield "access_key", *m.span()
    for m in _SECRET.finditer(text):
        yield "secret", *m.span()


def find_spans(text: str) -> list[Span]:
    """The spans in a text in code points, end exclusive, by kind and start."""
    found = []
    for kind, start, end in _proposed(text):
        before = text[max(0, start - NEARBY) : start].lower()
        score = _START_SCORE[kind] + _CONTEXT_SCORE * any(word in before for word in CONTEXT[kind])
        if kind in BASE_KINDS or score >= MIN_SCORE:
            found.append(Span(kind, start, end, min(score, 1.0)))
    return sorted(found, key=lambda s: (KINDS.index(s.kind), s.start))


def redact(text: str) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one, named for the first."""
    out, free = [], 0
    for span in sorted(find_spans(text), key=lambda s: (s.start, -s.end)):
        if span.start >= free:
            out += [text[free : span.start], f"<{span.kind}>"]
        free = max(free, span.end)
    return "".join([*out, text[free:]])


SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def personal_data(docs: DataFrame, id_column: str = "doc_id", column: str = "text") -> DataFrame:
    """For each row of `docs`: its id and `spans`, the personal data in its text. None in a null or empty one."""
    texts = docs.select(F.col(f"`{id_column}`"), F.col(f"`{column}`").cast("string").alias("__text"))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            spans = [[s._asdict() for s in find_spans(t)] for t in texts_of(batch, "__text")]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, type=kind)], names=[id_column, "spans"])

    return texts.mapInArrow(rows, f"`{id_column}` {texts.schema.fields[0].dataType.simpleString()}, spans {SPANS}")


def redacted(docs: DataFrame, column: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """`docs` with personal data in the text replaced by its kind, and n_chars (where there is one) set to the new length.

    A null text stays null.
    """
    at = docs.columns.index(column)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts: Sequence = [t if t is None else redact(t) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, type=batch.schema.field(at).type))

    clean = docs.mapInArrow(rows, docs.schema)
    return clean.withColumn(n_chars, F.length(F.col(f"`{column}`")).cast("long")) if n_chars in docs.columns else clean
