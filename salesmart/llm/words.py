"""Words of many texts at once: their bounds and 64-bit hashes, as numpy arrays.

Texts are handled as UTF-8 bytes. A hash depends on the word's bytes alone, so every
process on every machine gives a word the same one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Texts are joined into blocks of about this many bytes, which bounds the arrays made from them.
BLOCK_BYTES = 1 << 20

ASCII_SPACE = b" \t\n\v\f\r"

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit integers whose result bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_OF_BYTE = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)
_BASE = 0xD1342543DE82EF95
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """_BASE**i and its inverse modulo 2**64, for i below n."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES)
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        _powers = made[0], made[1]
    return _powers


def blocks(texts: Sequence[bytes], limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together hold about `limit` bytes; a longer text is alone in its range."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that are not ASCII white space."""
    outside = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(outside, prepend=True, append=True))
    return edges[::2], edges[1::2]


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts in order, and for each text the index of its first word (and the total)."""
    data = np.frombuffer(b"\n".join(texts), dtype=np.uint8)
    starts, ends = word_bounds(data)
    power, inverse = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_OF_BYTE[data] * power[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(starts, begins)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of `size` words of one text; of all its words together when it has fewer. None for no words."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        out = mix(out + words[i : i + len(out)] + _STEP)
    return out
