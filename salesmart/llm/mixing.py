"""Mixing sources to target weights by systematic sampling.

Each document is due a number of copies, its source's target over its source's size. Summed
up in a fixed order within the source and started at one random offset, these numbers cross
a whole number now and then; each crossing takes the whole document once. Documents are summed up
by size, so what a source gives differs from its target by little more than its longest document.
For a source of few documents that can be much, so each source uses the one of several offsets
whose documents come closest to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2.0

# A source is summed up in slices, side by side; documents go to a slice by the hash of their id.
SLICES = 64

# Offsets tried for each source, evenly spaced from a random one on.
OFFSETS = 32


def n_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, most_copies: float) -> DataFrame:
    """(source, source_size) rows with target: shares of total_share times all sizes, by weight.

    Weights go round the sources in code-point order, null last. No target is above
    most_copies times its source's size; what is cut off is shared out again by weight,
    until none is above. Sources fill up in the order of their limit for each unit of
    weight. With the first k of them full, the rest share what is left at one level; it
    rises as long as the next source is full too, so the highest one is right.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sizes.withColumn("weight", F.array(*map(F.lit, map(float, weights)))[place % len(weights)])
    ranked = ranked.withColumn("most", most_copies * F.col("source_size"))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(total_share) * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", left / open_weight)
    return levels.select("source", "source_size", F.least("most", F.max("level").over(every) * F.col("weight")).alias("target"))


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    column: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_copies: float = MOST_COPIES,
    seed: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """For each row of `docs`: its id, the columns `keep`, size, source_size, target, taken (all in words).

    taken is a whole number of copies. Rows without a source form one of their own.
    Empty texts take nothing. The same rows give the same result in any order; equal rows
    share what they are due. A new column replaces a kept one of its name.
    """
    made = ("size", "source_size", "target", "taken")
    carried = F.struct(*[F.col(f"`{c}`") for c in dict.fromkeys([id_column, *keep]) if c not in made])
    size = n_words(F.col(f"`{column}`"))
    key = F.xxhash64(F.col(f"`{id_column}`"), F.lit(seed))
    sized = docs.select(carried.alias("row"), F.col(f"`{source}`").alias("source"), size.alias("size"), key.alias("key"))
    # Documents of like size stand together, so what is taken of each size is even too.
    sized = sized.withColumn("filled", (F.col("size") > 0).cast("long")).withColumn(
        "cell", F.struct(F.floor(2 * F.log2(F.col("size") + 1.0)).alias("size"), F.pmod("key", F.lit(SLICES)).alias("slice"))
    )
    cells = sized.groupBy("source", "cell").agg(F.sum("filled").alias("filled"), F.sum("size").alias("size"))
    in_source = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select("source", "cell", F.coalesce(F.sum("filled").over(in_source), F.lit(0)).alias("before"))
    sizes = cells.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, total_share, most_copies)
    known = starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
    known = known.select(F.col("s.source").alias("of"), F.col("cell").alias("in"), "before", "source_size", "target")
    in_cell = Window.partitionBy("source", "cell").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, 0)
    copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))

    def placed(rows: DataFrame, cells: DataFrame) -> DataFrame:
        """Rows with the copies due before each and with it, in the order of their source."""
        at = rows.join(cells, F.col("source").eqNullSafe(F.col("of")) & (F.col("cell") == F.col("in")))
        at = at.withColumn("end", F.col("before") + F.sum("filled").over(in_cell))
        return at.withColumns({"due": F.col("end") * copies, "due_before": (F.col("end") - F.col("filled")) * copies})

    def taken(offset: Column | float) -> Column:
        return (F.floor(F.col("due") + offset) - F.floor(F.col("due_before") + offset)) * F.col("size")

    first = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    tried = placed(sized.drop("row"), known).withColumn("first", first)
    sums = F.array(*[F.sum(taken(F.col("first") + i / OFFSETS)) for i in range(OFFSETS)])
    tried = tried.groupBy("source").agg(sums.alias("sums"), F.first("target").alias("goal"))
    misses = F.transform("sums", lambda total: F.abs(total - F.col("goal")))
    chosen = tried.select(F.col("source").alias("by"), ((F.array_position(misses, F.array_min(misses)) - 1) / OFFSETS).alias("step"))
    rows = placed(sized, known.join(chosen, F.col("of").eqNullSafe(F.col("by"))))
    return rows.select("row.*", "size", "source_size", "target", taken(first + F.col("step")).cast("long").alias("taken"))


def mixed(docs: DataFrame, id_column: str = "doc_id", column: str = "text", source: str = "source", n_chars: str = "n_chars") -> DataFrame:
    """The documents of the mix: a row for each copy taken.

    The columns are those of `docs`, with n_chars set to the length of the text.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *[F.col(f"`{c}`").alias(n) for c, n in ((id_column, "id"), (column, "body"), (source, "of"))])
    rows = mix_sources(packed, "id", "body", "of", keep=["doc", "body"]).where("taken > 0")
    copies = F.array_repeat(F.lit(0), (F.col("taken") / F.col("size")).cast("int"))
    one = rows.select("doc", "body", F.explode(copies))
    new = {n_chars: F.length("body").cast("long")}
    return one.select(*[(new[c] if c in new else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
