"""Near duplicates: ProbMinHash signatures, banding, and an exact check of each candidate pair.

Texts are compared by their runs of five words. A run weighs more the more often a text
has it, and a ProbMinHash signature register agrees with the probability that two weighted
texts share (their probability Jaccard). Candidates share all registers of a band; the
exact resemblance of their distinct runs decides. So a text that repeats runs has a second
signature, in which all weigh the same: lines repeated in one text only don't hide a pair.
Linked texts form classes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.counting import find
from salesmart.llm.rows import in_slices, with_columns, without_rows
from salesmart.llm.words import blocks, mix, shingle_hashes, word_hashes
from salesmart.operators.broadcast import BROADCAST_ROW_LIMIT
from salesmart.workspace import checkpointed

SHINGLE_WORDS = 5
MIN_RESEMBLANCE = 0.8

# Two texts with resemblance 0.8 miss all 24 bands of 5 registers once in 14,000 times.
BANDS = 24
BAND_REGISTERS = 5
# The same bands lengthened by 3 registers split crowded buckets of less similar texts.
LONG_BAND_REGISTERS = 8

# Runs with at least this share of all places of shared runs are known as common to every task: at most 2**20 of them.
COMMON_SHARE = 2.0**-20

_STEP = np.uint64(0x9E3779B97F4A7C15)


def prob_min_hash(elements: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """For each register the element that arrives there first.

    Every element arrives again and again, at random times as frequent as its weight, each
    time at a random register; times and registers depend on the element alone. It stops
    once its time is later than the first arrival in every register.
    """
    first = np.full(registers, np.inf)
    winner = np.zeros(registers, dtype=np.uint64)
    time, step = np.zeros(len(elements)), 0
    while len(elements):
        n = max(1, 2 * registers // len(elements))
        steps = np.arange(step, step + n, dtype=np.uint64) + np.uint64(1)
        draws = mix(elements[:, None] + steps * _STEP)
        waits = -np.log((((draws >> np.uint64(11)) + np.uint64(1)) * 2.0**-53)) / weights[:, None]
        times = time[:, None] + np.cumsum(waits, axis=1)
        place = (mix(draws ^ _STEP) % np.uint64(registers)).astype(np.int64).ravel()
        order = np.argsort(-times.ravel())  # the earliest is written last and stays
        newest = np.full(registers, np.inf)
        newest[place[order]] = times.ravel()[order]
        element = np.zeros(registers, dtype=np.uint64)
        element[place[order]] = np.repeat(elements, n)[order]
        earlier = newest < first
        first[earlier], winner[earlier] = newest[earlier], element[earlier]
        going = times[:, -1] < first.max()
        elements, weights, time, step = elements[going], weights[going], times[going, -1], step + n
    return winner


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key for each band and each lengthened band."""
    start = np.arange(BANDS) * BAND_REGISTERS
    keys, out = mix(np.arange(BANDS, dtype=np.uint64) + _STEP), []
    for i in range(LONG_BAND_REGISTERS):
        keys = mix(keys + signature[(start + i) % len(signature)])
        if i + 1 in (BAND_REGISTERS, LONG_BAND_REGISTERS):
            out.append(keys)
    return np.concatenate(out)


def sketches(texts: Sequence[bytes]) -> dict[str, Sequence]:
    """`runs`: a text's distinct word runs, as sorted 32-bit hashes; `content`: their digest; `keys`: its band keys."""
    runs, content, keys = [], [], []
    for start, end in blocks(texts):
        words, first = word_hashes([t.lower() for t in texts[start:end]])
        for a, b in zip(first[:-1], first[1:]):
            shingles, n = np.unique(shingle_hashes(words[a:b], SHINGLE_WORDS), return_counts=True)
            runs.append(np.unique((shingles >> np.uint64(32)).astype(np.uint32)).tobytes())
            content.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            weights = [np.log2(1.0 + n)] + [np.ones(len(n))] * bool((n > 1).any())
            signatures = [prob_min_hash(shingles, w, BANDS * BAND_REGISTERS) for w in weights]
            keys.append(np.unique(np.concatenate([band_keys(s) for s in signatures])).view(np.int64) if len(shingles) else [])
    return {"runs": runs, "content": content, "keys": keys}


def resembles(a: bytes, b: bytes) -> bool:
    one, other = np.frombuffer(a, dtype=np.uint32), np.frombuffer(b, dtype=np.uint32)
    if min(len(one), len(other)) < MIN_RESEMBLANCE * max(len(one), len(other)):
        return False
    both = np.sort(np.concatenate([one, other]))
    shared = int((both[1:] == both[:-1]).sum())
    return shared >= MIN_RESEMBLANCE * (len(both) - shared)


def shared_keys(keyed: DataFrame) -> DataFrame:
    """The (node, key) rows whose key several nodes have, with their number n and the first and the last of them (low, high)."""
    ends = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    return keyed.join(ends, "key")


def closest_heads(shared: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b: each node with the one head that it shares most keys with.

    The head under a key is the node that meets most others under all of its own. In a large
    group that is a text which most others were made from, or nearly so, and are most like.
    """
    met = shared.groupBy("node").agg(F.sum("n").alias("met"))
    heads = shared.join(met, "node").groupBy("key").agg(F.max_by("node", F.struct("met", -F.col("node"))).alias("head"))
    headed = shared.join(heads, "key").where("node != head").groupBy("node", "head").agg(F.count("*").alias("keys"))
    closest = headed.groupBy("node").agg(F.max_by("head", F.struct("keys", -F.col("head"))).alias("head"))
    return closest.select(F.least("node", "head").alias("a"), F.greatest("node", "head").alias("b")).distinct()


def candidates(shared: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of nodes: each node with the first and the last node under each of its keys.

    Under a key of two or three nodes, these are all pairs.
    """
    pairs = F.array(F.struct(F.col("low").alias("a"), F.col("node").alias("b")), F.struct(F.col("node").alias("a"), F.col("high").alias("b")))
    return shared.select(F.explode(pairs).alias("pair")).select("pair.*").where("a < b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b): root is the smallest node that it is connected with.

    Each step ties every node's neighbours to the smallest one around; the steps needed
    grow with the logarithm of the number of nodes.
    """
    now = checkpointed(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    state = None
    while True:
        new = now.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if new == state:
            return now
        state = new
        both = now.unionByName(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        wide = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = wide.groupBy("node").agg(F.min("root").alias("least"))
        ties = F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))
        tied = wide.join(least, "node").select(F.explode(ties).alias("tie")).select("tie.*").where("node > root")
        now = checkpointed(tied.distinct())


def links(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """Those of the stored pairs (a, b) whose texts resemble each other, from (row, runs) rows.

    If the pairs hold few texts, only the runs of these are shuffled.
    """
    texts = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    if texts.limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT:
        runs = runs.join(F.broadcast(texts), "row", "left_semi")
    wide = (
        pairs.join(runs.select(F.col("row").alias("a"), F.col("runs").alias("runs_a")), "a")
        .join(runs.select(F.col("row").alias("b"), F.col("runs").alias("runs_b")), "b")
        .select("a", "b", "runs_a", "runs_b")
    )

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            same = [resembles(a, b) for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(same, type=pa.bool_()))

    return wide.mapInArrow(alike, "a long, b long")


def common_runs(runs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Word runs that many texts of (node, root, runs) rows have, sorted, and about how many do."""

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            run, n = np.unique(np.frombuffer(b"".join(batch.column("runs").to_pylist()), dtype=np.uint32), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(run[n > 1].astype(np.int64)), pa.array(n[n > 1])], names=["run", "n"])

    counts = checkpointed(runs.mapInArrow(shared, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = counts.where(F.col("n") >= total * COMMON_SHARE).orderBy("run").toArrow()
    return common.column("run").to_numpy().astype(np.uint32), common.column("n").to_numpy()


def first_runs(runs: DataFrame) -> DataFrame:
    """(run, place, node, size, early, own) for the first word runs of each text, from (node, runs) rows.

    With the runs of each text in one order, the same for all, two texts with a resemblance of
    0.8 share one of the first 0.2 of the larger and of the first 0.11 of the smaller (early), of
    which at least 0.89 must be shared. The rarest come first, so texts of one template don't meet
    unless they are alike. `size` counts all runs of the text and `own` those that few others have.
    """
    common = runs.sparkSession.sparkContext.broadcast(common_runs(runs))

    def firsts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n_texts = common.value
        for batch in in_slices(batches):
            firsts, sizes, rare = [], [], []
            for text in batch.column("runs").to_pylist():
                own = np.frombuffer(text, dtype=np.uint32)
                at = find(known, own)
                n = np.zeros(len(own), dtype=np.int64)
                n[at >= 0] = n_texts[at[at >= 0]]
                firsts.append(own[np.lexsort((own, n))][: len(own) - int(MIN_RESEMBLANCE * len(own)) + 1])
                sizes.append(len(own))
                rare.append(int((at < 0).sum()))
            lengths = [len(f) for f in firsts]
            # How many of them count where the text is the smaller one.
            fewer = [n - int(np.ceil(2 * MIN_RESEMBLANCE / (1 + MIN_RESEMBLANCE) * n - 1e-6)) + 1 for n in sizes]
            place = np.concatenate([np.arange(n) for n in lengths])
            node, size, own = (np.repeat(values, lengths) for values in (batch.column("node").to_numpy(), np.array(sizes), np.array(rare)))
            columns = [np.concatenate(firsts).astype(np.int64), place, node, size, place < np.repeat(fewer, lengths), own]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["run", "place", "node", "size", "early", "own"])

    return runs.mapInArrow(firsts_of, "run long, place long, node long, size long, early boolean, own long")


def remaining_candidates(firsts: DataFrame) -> DataFrame:
    """All pairs (a, b) of different classes that can resemble each other, from the first runs of texts and their roots."""
    several = firsts.groupBy("run").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    firsts = checkpointed(firsts.join(several, "run", "left_semi"))
    a, b = firsts.where("early").alias("a"), firsts.alias("b")
    smaller = F.struct("a.size", "a.node") < F.struct("b.size", "b.node")
    # If this is the first run that the two share, they share at most the rest of the shorter one.
    most = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    enough = most >= MIN_RESEMBLANCE * (F.col("a.size") + F.col("b.size") - most) - 1e-6
    met = a.join(b, (F.col("a.run") == F.col("b.run")) & smaller & (F.col("a.root") != F.col("b.root")) & enough)
    return met.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()


def most_typical(firsts: DataFrame) -> DataFrame:
    """(node): of each class the text with the smallest part of runs of its own, which is most like the others and their kin."""
    return firsts.groupBy("root").agg(F.min_by("node", F.struct(F.col("own") / F.col("size"), "node")).alias("node")).select("node")


def classes_of(nodes: DataFrame, runs: DataFrame) -> DataFrame:
    """(node, root) for the linked ones of the nodes (node, keys).

    First, each text is compared with one head of its buckets, which joins most of a large
    group by one comparison for each text. Only texts of different classes are compared from then on:
    all pairs in buckets of two or three, and in larger ones all that can still be linked. These
    are searched first among the most typical text of each class, which joins most stragglers
    to a large class, then among all texts.
    """
    shared = checkpointed(shared_keys(nodes.select("node", F.explode("keys").alias("key"))))
    classes = components(links(checkpointed(closest_heads(shared)), runs))
    rooted = lambda rows: rows.join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    keyed = rooted(shared)
    several = keyed.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    open_keys = checkpointed(keyed.join(several, "key", "left_semi").drop("root"))
    left = open_keys.where("n > 3").select("node").distinct()
    firsts = checkpointed(first_runs(checkpointed(left.join(runs.withColumnRenamed("row", "node"), "node"))))
    for typical_only in (True, False):
        searched = rooted(firsts)
        if typical_only:
            searched = searched.join(most_typical(searched), "node", "left_semi")
        pairs = remaining_candidates(searched)
        if typical_only:
            pairs = pairs.unionByName(candidates(open_keys.where("n <= 3"))).distinct()
        found = checkpointed(links(checkpointed(pairs), runs))
        if not found.isEmpty():
            classes = components(classes.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(found))
    return classes


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", column: str = "text") -> DataFrame:
    """For each row of `docs`: row, its id, class_id, kept.

    Rows whose runs of five words (A-Z lower-cased) have a resemblance of 0.8 or more are
    linked, and linked rows form a class; class_id is the id of its first row, the only one
    with kept = true. Texts of fewer than five words are alike if all their words are; null
    and empty texts are copies of each other. `row` is the row's monotonically_increasing_id
    in `docs`, which should be a stored table. An empty table gives an empty one.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id_column}`").alias("id"), F.col(f"`{column}`").alias("text"))
    sketched = checkpointed(with_columns(rows, "text", "runs binary, content binary, keys array<long>", sketches, ["row", "id"]))
    # Copies meet once: the first row of each content stands for all.
    contents = checkpointed(sketched.groupBy("content").agg(F.min("row").alias("node"), F.min_by("id", "row").alias("id")))
    nodes = sketched.select(F.col("row").alias("node"), "keys").join(contents.select("node"), "node", "left_semi")
    classes = classes_of(nodes, sketched.select("row", "runs"))
    roots = classes.join(contents.select(F.col("node").alias("root"), F.col("id").alias("class_id")), "root")
    named = contents.join(roots, "node", "left").select(
        "content", F.coalesce("root", "node").alias("first"), F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id")
    )
    return sketched.select("row", "id", "content").join(named, "content").select(
        "row", F.col("id").alias(id_column), "class_id", (F.col("row") == F.col("first")).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", column: str = "text") -> DataFrame:
    """The rows of `docs` that `near_duplicates` keeps: the first of each class."""
    return without_rows(docs, near_duplicates(docs, id_column, column).where("not kept"))
