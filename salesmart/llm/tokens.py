"""Token ids of whole texts, each distinct word encoded once.

A byte-level BPE tokenizer of this kind starts a new token at every single space between
two words, so the ids of a text are those of its pieces ` word` in a row. Most words recur,
and looking one up costs a fraction of encoding it again. A text in which a space touches
other white space is encoded whole, because there the pieces could merge.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
from tokenizers import Tokenizer

# Distinct words remembered by a worker before it starts afresh; bounds its memory.
MAX_WORDS = 1_000_000


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


class WordTokenizer:
    """Encodes texts with the tokenizer file at `path`, without special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        size = self.tokenizer.get_vocab_size()
        self._begins_word = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self._forget()

    def _forget(self) -> None:
        self._numbers = _Numbers()
        self._ids = np.zeros(0, dtype=np.uint32)
        self._ends = np.zeros(1, dtype=np.int64)  # ids of word i: _ids[_ends[i]:_ends[i + 1]]
        self._whole = np.zeros(0, dtype=bool)  # words that touch other white space

    def encode_whole(self, text: str) -> np.ndarray:
        # The fast call leaves out the places of tokens in the text.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)

    def _learn(self) -> None:
        """Encode the words numbered since the last call, in one text."""
        known = len(self._whole)
        newest = reversed(self._numbers)
        words = [next(newest) for _ in range(len(self._numbers) - known)][::-1]
        if not words:
            return
        odd = np.array([not w or w[0].isspace() or w[-1].isspace() for w in words])
        plain = [w for w, o in zip(words, odd) if not o]
        ids = self.encode_whole(" " + " ".join(plain)) if plain else np.zeros(0, dtype=np.uint32)
        starts = np.flatnonzero(self._begins_word[ids])
        if len(starts) != len(plain):
            raise ValueError("this tokenizer does not start a token at each single space")
        lengths = np.zeros(len(words), dtype=np.int64)
        lengths[~odd] = np.diff(np.append(starts, len(ids)))
        self._ids = np.concatenate([self._ids, ids])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(lengths)])
        self._whole = np.concatenate([self._whole, odd])

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers."""
        if len(self._numbers) > MAX_WORDS:
            self._forget()
        number = self._numbers.__getitem__
        split = [t.split(" ") for t in texts]
        found = [np.fromiter(map(number, words[1:]), dtype=np.int64, count=len(words) - 1) for words in split]
        self._learn()
        out = []
        for text, words, numbers in zip(texts, split, found):
            if self._whole[numbers].any() or words[0][-1:].isspace():
                out.append(self.encode_whole(text))
                continue
            starts = self._ends[numbers]
            lengths = self._ends[numbers + 1] - starts
            at = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
            out.append(np.concatenate([self.encode_whole(words[0]), self._ids[at]]) if words[0] else self._ids[at])
        return out


_loaded: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer at `path`, loaded once in each process. A relative path starts at this machine's TOKENIZER_DIR."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(os.path.join(os.environ.get("TOKENIZER_DIR", ""), path))
    return _loaded[path]
