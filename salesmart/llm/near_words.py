"""Words one edit apart, found in a sorted vocabulary.

Two words that differ by one inserted, deleted or replaced letter share the first half of
their letters or the last. So the vocabulary is sorted twice, forwards and backwards, and each
word is compared only with those that share a half with it. The other halves are scanned as a
sorted list. The edit-distance row of a prefix is worked out once for all words that begin
with it, which the lengths of common prefixes of neighbours tell, and the whole range is
skipped once its row has no entry below two. Only the three entries next to the diagonal
can be that low.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of sorted words handled at once, and words looked up at once among them; they bound a task's memory.
_ROWS_AT_ONCE = 200_000
_QUERIES_AT_ONCE = 20_000

_FAR = 2  # stands for any distance above one


def _common_prefixes(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """How many letters each word shares with the one before it; -1 at the start of a group."""
    shared = np.full(len(starts), -1)
    at = np.flatnonzero(groups[1:] == groups[:-1]) + 1
    depth = 0
    while len(at):
        shared[at] = depth
        at = at[np.minimum(lengths[at], lengths[at - 1]) > depth]
        at = at[letters[starts[at] + depth] == letters[starts[at - 1] + depth]]
        depth += 1
    return shared


def one_edit_apart(groups: np.ndarray, words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i, j) of words of the same group that are one edit apart, each pair both ways.

    Rows are sorted by group, then by word in code-point order; the words of a group are distinct.
    """
    letters = np.frombuffer(("".join(words) + "\0").encode("utf-32-le"), dtype=np.uint32)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    starts = np.cumsum(lengths) - lengths
    shared = _common_prefixes(letters, starts, lengths, groups)
    # Places at which a new prefix of depth + 1 letters begins, by depth.
    order = np.argsort(shared, kind="stable")
    first_of_depth = np.searchsorted(shared[order], np.arange(shared.max(initial=0) + 2))
    opens = np.flatnonzero(shared < 0)
    closes = np.append(opens[1:], len(words))
    group = np.searchsorted(opens, np.arange(len(words)), side="right") - 1

    for begin in range(0, len(words), _QUERIES_AT_ONCE):
        query = np.arange(begin, min(begin + _QUERIES_AT_ONCE, len(words)))
        low, high = opens[group[query]], closes[group[query]]  # the range of words with the prefix
        # Distances of the prefix to the query's first depth - 1, depth and depth + 1 letters.
        row = np.stack([np.full(len(query), _FAR), np.zeros(len(query), dtype=np.int64), np.ones(len(query), dtype=np.int64)])
        depth = 0
        while len(query):
            # Ranges of the prefixes one letter longer: the first begins at `low`, unless that word ends here.
            branches = order[first_of_depth[depth] : first_of_depth[depth + 1]] if depth + 1 < len(first_of_depth) else order[:0]
            from_, to = np.searchsorted(branches, low + 1), np.searchsorted(branches, high)
            goes_on = (lengths[low] > depth).astype(np.int64)
            n = to - from_ + goes_on
            parent = np.repeat(np.arange(len(query)), n)
            nth = np.arange(len(parent)) - np.repeat(np.cumsum(n) - n, n) - goes_on[parent]
            place = from_[parent] + nth
            padded = np.append(branches, 0)
            start = np.where(nth < 0, low[parent], padded[np.minimum(place, len(branches))])
            end = np.where(place + 1 < to[parent], padded[np.minimum(place + 1, len(branches))], high[parent])
            query, row = query[parent], row[:, parent]
            letter, size = letters[starts[start] + depth], lengths[query]

            def differs(i: int) -> np.ndarray:
                inside = (i >= 0) & (i < size)
                return np.where(inside, letters[np.where(inside, starts[query] + i, 0)] != letter, _FAR)

            depth += 1
            before = np.minimum(row[0] + differs(depth - 2), row[1] + 1)
            on = np.minimum(np.minimum(row[1] + differs(depth - 1), row[2] + 1), before + 1)
            after = np.minimum(row[2] + differs(depth), on + 1)
            row = np.stack([before, np.where(size >= depth, on, _FAR), np.where(size > depth, after, _FAR)])
            near = np.flatnonzero(row.min(axis=0) < _FAR)
            query, low, high, row, size = query[near], start[near], end[near], row[:, near], size[near]
            away = size - depth + 1
            ends = np.flatnonzero((lengths[low] == depth) & (away >= 0) & (away <= 2))
            found = ends[row[away[ends], ends] == 1]
            yield query[found], low[found]


def _halves(word: Column, min_letters: int) -> Column:
    """The lists that a word belongs to, for each length that the shorter word of a pair can have."""

    def half(backwards: bool, shorter: Column) -> Column:
        letters = F.reverse(word) if backwards else word
        n = shorter - F.floor(shorter / 2) if backwards else F.floor(shorter / 2)
        return F.struct(
            F.lit(backwards).alias("backwards"), shorter.cast("long").alias("shorter"),
            F.substr(letters, F.lit(1), n.cast("int")).alias("shared"), F.substr(letters, (n + 1).cast("int")).alias("rest"),
        )

    size = F.length(word)
    every = F.array(*[half(backwards, shorter) for backwards in (False, True) for shorter in (size, size - 1)])
    return F.filter(every, lambda h: h["shorter"] >= min_letters)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """Sorted rows in portions that end where a group does."""
    held: list[pa.RecordBatch] = []

    def key(batch: pa.RecordBatch, i: int) -> tuple:
        return tuple(batch.column(name)[i].as_py() for name in ("backwards", "shorter", "shared"))

    for batch in batches:
        if held and batch.num_rows and sum(b.num_rows for b in held) >= _ROWS_AT_ONCE:
            last = key(held[-1], held[-1].num_rows - 1)
            same = 0
            while same < batch.num_rows and key(batch, same) == last:
                same += 1
            if same < batch.num_rows:
                yield pa.Table.from_batches([*held, batch.slice(0, same)]).to_pydict()
                held, batch = [], batch.slice(same)
        if batch.num_rows:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held).to_pydict()


def near_words(words: DataFrame, min_letters: int) -> DataFrame:
    """(word, near, near_n) for all pairs of words that are one edit apart, each both ways.

    `words` has distinct words of at least `min_letters` letters (two or more) and their numbers `n`.
    """
    if min_letters < 2:
        raise ValueError("words need two letters or more")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches):
            backwards, shorter, half, rest = rows["backwards"], rows["shorter"], rows["shared"], rows["rest"]
            keys = list(zip(backwards, shorter, half))
            groups = np.cumsum([0, *(a != b for a, b in zip(keys, keys[1:]))])
            whole = [(h + r)[::-1] if b else h + r for b, h, r in zip(backwards, half, rest)]
            for left, right in one_edit_apart(groups, rest):
                out = []
                for i, j in zip(left.tolist(), right.tolist()):
                    a, b, s = whole[i], whole[j], shorter[i]
                    # Two longer words meet under their own length too; words that share both halves, in the forward list.
                    if min(len(a), len(b)) == s and not (backwards[i] and a[: s // 2] == b[: s // 2]):
                        out.append((a, b, rows["n"][j]))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["word", "near", "near_n"])

    key = ("backwards", "shorter", "shared")
    lists = words.select(F.explode(_halves(F.col("word"), min_letters)).alias("half"), "n").select("half.*", "n")
    lists = lists.repartition(*key).sortWithinPartitions(*key, "rest")
    return lists.mapInArrow(pairs, "word string, near string, near_n long")
