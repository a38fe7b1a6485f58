"""CRC-32 sums of the runs of one to three words of many texts at once, as numpy arrays.

The sum of a run follows from the sums of its words: each word's own part is found once, and
tables say how a sum moves on over the letters of the next word.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np

from salesmart.llm.words import word_bounds

LONGEST_RUN = 3

# Letters and digits in lower case, and all bytes of other characters; a blank for anything else.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

# CRC-32 of each byte after a zero state.
_OF_BYTE = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], dtype=np.uint32)

# Letters that one table lookup moves on over; a longer word takes several.
_MOST = 64


def _step(state: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
    return _OF_BYTE[(state ^ byte) & 255] ^ (state >> 8)


def _tables() -> np.ndarray:
    """[n, i, b]: the state after n zero bytes from a state whose i-th byte is b and whose others are zero."""
    one_byte = np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32)[:, None])
    tables = [one_byte]
    for _ in range(_MOST):
        tables.append(_step(tables[-1], 0))
    return np.stack(tables)


_MOVED = _tables()


def _after(state: np.ndarray, own: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The states once words with these own parts and lengths have followed."""
    state, left = state.copy(), lengths.copy()

    def moved(at: np.ndarray | slice, n: np.ndarray | int) -> np.ndarray:
        s = state[at]
        return _MOVED[n, 0, s & 255] ^ _MOVED[n, 1, (s >> 8) & 255] ^ _MOVED[n, 2, (s >> 16) & 255] ^ _MOVED[n, 3, s >> 24]

    while len(far := np.flatnonzero(left > _MOST)):
        state[far] = moved(far, _MOST)
        left[far] -= _MOST
    return moved(slice(None), left) ^ own


def _own_parts(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each word after a zero state."""
    order = np.argsort(-np.minimum(lengths, _MOST), kind="stable")
    first, state = starts[order], np.zeros(len(order), dtype=np.uint32)
    longer = len(order) - np.cumsum(np.bincount(np.minimum(lengths, _MOST), minlength=_MOST + 1))  # words of more than j letters
    for j in range(_MOST):
        n = longer[j]
        state[:n] = _step(state[:n], data[first[:n] + j])
    own = np.empty_like(state)
    own[order] = state
    for i in np.flatnonzero(lengths > _MOST):
        rest = data[starts[i] + _MOST : starts[i] + lengths[i]].tobytes()
        own[i] = zlib.crc32(rest, int(own[i]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    return own


def run_sums(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The CRC-32 of every run of one to three words, the number of its text, and each text's number of words.

    Words are runs of letters, digits and characters outside ASCII, A-Z lower-cased; in a run,
    one blank stands between them.
    """
    data = np.frombuffer(b" ".join(t.translate(_WORD_BYTES) for t in texts), dtype=np.uint8)
    starts, ends = word_bounds(data)
    lengths = ends - starts
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    text = np.searchsorted(begins, starts, side="right") - 1
    own = _own_parts(data, starts, lengths)
    state = np.full(len(starts), 0xFFFFFFFF, dtype=np.uint32)
    sums, texts_of_runs = [], []
    for n in range(LONGEST_RUN):
        # state[i] is that of the n words before word i + n of the same text.
        state = _after(state if n == 0 else _step(state, 32), own[n:], lengths[n:])
        inside = text[n:] == text[: len(text) - n]
        sums.append(~state[inside])
        texts_of_runs.append(text[n:][inside])
        state = state[:-1]
        if len(text) <= n + 1:
            break
    return np.concatenate(sums), np.concatenate(texts_of_runs), np.bincount(text, minlength=len(texts))
