"""A compressed binary format for token ids: interleaved range asymmetric numeral systems (rANS).

A segment holds the ids of some whole documents. All its blocks share one frequency table.
Each block is coded on its own by 64 interleaved coders, and begins with a checkpoint: its
length, a checksum of its ids and the coders' states. So blocks decode in any order and
side by side; here all blocks of a segment take each step together.

Layout, little-endian: magic, number of symbols, number of blocks (32 bits each); symbols,
then their frequencies (32 bits each); ids, words and checksum of each block (32 bits each);
64 states of 64 bits for each block; the 32-bit words of all blocks.
"""

from __future__ import annotations

import zlib

import numpy as np

MAGIC = 0x31534E52
LANES = 64
BLOCK_IDS = 1 << 16
# Frequencies add up to 2**20, so each of up to a million symbols can have one.
TABLE_BITS = 20

# Ids below it are counted in an array with a place for each.
_DENSE_IDS = 1 << 22

_LOW = np.uint64(1 << 31)  # states stay at or above it
_WORD = np.uint64(32)
_BITS = np.uint64(TABLE_BITS)


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Positive integers close to the shares of `counts` that add up to 2**20."""
    total = 1 << TABLE_BITS
    if len(counts) > total:
        raise ValueError("more symbols than the frequency table can hold")
    spare = total - len(counts)
    scaled = 1 + (counts.astype(float) * spare / counts.sum()).astype(np.int64)
    scaled[np.argmax(counts)] += total - scaled.sum()
    return scaled


def _distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids in order, the place of each id among them, and how often each occurs."""
    if ids.max() >= _DENSE_IDS:
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)
    present = counts > 0
    return np.flatnonzero(present), (np.cumsum(present) - 1)[ids], counts[present]


def _grid(lengths: np.ndarray) -> np.ndarray:
    """Which lanes of which blocks have an id at each step: (step, block, lane)."""
    steps = -(-int(lengths.max()) // LANES)
    at = np.arange(steps * LANES).reshape(steps, 1, LANES)
    return at < lengths[None, :, None]


def encode(ids: np.ndarray) -> bytes:
    """One segment with the given ids."""
    if not len(ids):
        return np.array([MAGIC, 0, 0], dtype="<u4").tobytes()
    symbols, which, counts = _distinct(ids)
    freq = frequencies(counts)
    first = (np.cumsum(freq) - freq).astype(np.uint64)
    freq = freq.astype(np.uint64)
    blocks = -(-len(ids) // BLOCK_IDS)
    lengths = np.minimum(BLOCK_IDS, len(ids) - BLOCK_IDS * np.arange(blocks))
    real = _grid(lengths)
    padded = np.zeros(blocks * real.shape[0] * LANES, dtype=np.int64)
    padded[: len(ids)] = which
    steps = padded.reshape(blocks, real.shape[0], LANES).transpose(1, 0, 2)
    state = np.full((blocks, LANES), _LOW, dtype=np.uint64)
    words = np.zeros(steps.shape, dtype="<u4")
    written = np.zeros(steps.shape, dtype=bool)
    for t in reversed(range(len(steps))):
        f = freq[steps[t]]
        full = real[t] & (state >= f << np.uint64(63 - TABLE_BITS))
        words[t], written[t] = state, full
        state = np.where(full, state >> _WORD, state)
        quotient = state // f
        coded = (quotient << _BITS) + (state - quotient * f) + first[steps[t]]
        state = np.where(real[t], coded, state)
    sums = [zlib.crc32(ids[b * BLOCK_IDS : (b + 1) * BLOCK_IDS].astype("<u4").tobytes()) for b in range(blocks)]
    in_blocks = words.transpose(1, 0, 2)[written.transpose(1, 0, 2)]
    head = np.concatenate([[MAGIC, len(symbols), blocks], symbols, freq, lengths, written.sum(axis=(0, 2)), sums]).astype("<u4")
    return head.tobytes() + state.astype("<u8").tobytes() + in_blocks.tobytes()


def decode(segment: bytes) -> np.ndarray:
    """The ids of a segment. Raises ValueError if it is damaged."""
    magic, n_symbols, blocks = np.frombuffer(segment, dtype="<u4", count=3).tolist()
    if magic != MAGIC:
        raise ValueError("not a segment of token ids")
    if not blocks:
        return np.zeros(0, dtype=np.uint32)
    head = np.frombuffer(segment, dtype="<u4", count=2 * n_symbols + 3 * blocks, offset=12).astype(np.int64)
    symbols, freq, lengths, n_words, sums = np.split(head, np.cumsum([n_symbols, n_symbols, blocks, blocks]))
    at = 12 + 4 * len(head)
    state = np.frombuffer(segment, dtype="<u8", count=blocks * LANES, offset=at).reshape(blocks, LANES)
    words = np.append(np.frombuffer(segment, dtype="<u4", offset=at + 8 * blocks * LANES), 0).astype(np.uint64)
    owner = np.repeat(np.arange(n_symbols), freq)  # of each of the 2**20 slots
    first = (np.cumsum(freq) - freq).astype(np.uint64)
    freq = freq.astype(np.uint64)
    real = _grid(lengths)
    out = np.zeros(real.shape, dtype=np.int64)
    following = np.cumsum(n_words) - n_words  # each block's next word
    for t in range(len(real)):
        slot = state & np.uint64((1 << TABLE_BITS) - 1)
        symbol = out[t] = owner[slot.astype(np.int64)]
        state = np.where(real[t], freq[symbol] * (state >> _BITS) + slot - first[symbol], state)
        empty = real[t] & (state < _LOW)
        place = following[:, None] + np.cumsum(empty, axis=1) - 1
        state = np.where(empty, (state << _WORD) | words[np.where(empty, place, -1)], state)
        following = following + empty.sum(axis=1)
    ids = symbols.astype(np.uint32)[out.transpose(1, 0, 2)[real.transpose(1, 0, 2)]]
    for b, start in enumerate(np.cumsum(lengths) - lengths):
        if zlib.crc32(ids[start : start + lengths[b]].astype("<u4").tobytes()) != sums[b]:
            raise ValueError(f"block {b} does not match its checksum")
    return ids
