"""Moving rows between a DataFrame and functions over batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows handed to a function at once: enough to share work among them, few enough to bound memory.
ROWS_AT_ONCE = 500


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list:
    """The values of a text column in a batch; a null text is an empty one."""
    values = batch.column(column)
    empty = b"" if pa.types.is_binary(values.type) or pa.types.is_large_binary(values.type) else ""
    return [empty if v is None else v for v in values.to_pylist()]


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `rows`."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def with_columns(
    docs: DataFrame, column: str, schema: str, compute: Callable[[Sequence[bytes]], dict[str, Sequence]], keep: Sequence[str]
) -> DataFrame:
    """The columns `keep` of `docs`, then the columns of `schema` that `compute` makes from the texts in `column`.

    `compute` gets UTF-8 bytes. A kept column whose name a new one has is left out.
    """
    made = [part.strip().split()[0] for part in schema.split(",")]
    kept = [name for name in dict.fromkeys(keep) if name not in made]
    narrow = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{column}`").cast("binary").alias("__text"))
    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.schema.fields[:-1]), schema])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            new = compute(texts_of(batch, "__text"))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(new[name]) for name in made)], names=[*kept, *made]
            )

    return narrow.mapInArrow(rows, fields)


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """`docs` without the rows whose monotonically_increasing_id is in `dropped` (row)."""
    numbered = docs.withColumn("__row", F.monotonically_increasing_id())
    return numbered.join(dropped.select(F.col("row").alias("__row")), "__row", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
