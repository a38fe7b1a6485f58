"""Files delivered again under another name, which a load counts twice.

Each file gets a digest that is a sum over its lines, so tasks add up their own lines first and
only one row for each task and file travels. Files with equal digests are then compared line by
line with the oldest of them; no other lines are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import exact_sum, sql_exact_sum
from salesmart.operators.broadcast import broadcast_if_small
from salesmart.operators.validate import VALID_ROWS_SQL
from salesmart.workspace import checkpointed

_DIGEST = ("lines", "digest_1", "digest_2")


def redelivered_files(lines: DataFrame, landing: DataFrame) -> DataFrame:
    """One row for each file whose lines after the title are those of an older file of its dataset.

    `lines` has (file_name, line_no, line, valid, amount) for every line but titles; amount is
    NULL but for valid order lines. `landing` has (file_name, dataset, arrived_at).
    """
    digest = lambda seed: F.sum(F.xxhash64(F.lit(seed), "line_no", "line").cast("decimal(20,0)"))
    files = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), digest(1).alias("digest_1"), digest(2).alias("digest_2"),
        F.count_if("valid").alias("valid_lines"), exact_sum(F.col("amount")).alias("sales"),
    )
    alike = Window.partitionBy("dataset", *_DIGEST)  # one row for each file
    oldest = F.min(F.struct("arrived_at", "file_name")).over(alike)["file_name"]
    copies = files.join(landing, "file_name").withColumn("original_file", oldest).where(F.col("file_name") != F.col("original_file"))
    copies = checkpointed(copies.select("file_name", "dataset", "arrived_at", "original_file", "lines", "valid_lines", "sales"))
    names = broadcast_if_small(copies.select("file_name", "original_file"))
    of_copies = lines.select("file_name", "line_no", "line").join(names, "file_name")
    originals = broadcast_if_small(copies.select(F.col("original_file").alias("file_name")).distinct())
    of_originals = lines.select("file_name", "line_no", "line").join(originals, "file_name", "left_semi")
    other = of_copies.join(of_originals.withColumnRenamed("file_name", "original_file"), ["original_file", "line_no", "line"], "left_anti")
    return copies.join(other.select("file_name").distinct(), "file_name", "left_anti")


# Reference SQL (DuckDB): whole files compared as text.
REDELIVERED_FILES_SQL = f"""WITH {VALID_ROWS_SQL},
every AS (
  SELECT file_name, line_no, line, reason IS NULL AS valid, CASE WHEN reason IS NULL THEN amount END AS amount FROM det_r
  UNION ALL SELECT file_name, line_no, line, reason IS NULL, NULL FROM hdr_r
  UNION ALL SELECT file_name, line_no, line, reason IS NULL, NULL FROM tgt_r
),
files AS (
  SELECT file_name, string_agg(line_no || ':' || line, chr(10) ORDER BY line_no, line) AS whole, count(*) AS lines,
         count(*) FILTER (valid) AS valid_lines, {sql_exact_sum('amount')} AS sales
  FROM every GROUP BY file_name
),
placed AS (
  SELECT *, first_value(file_name) OVER (PARTITION BY dataset, whole ORDER BY arrived_at, file_name) AS original_file
  FROM files JOIN landing_files USING (file_name)
)
SELECT file_name, dataset, arrived_at, original_file, lines, valid_lines, sales
FROM placed WHERE file_name <> original_file"""
