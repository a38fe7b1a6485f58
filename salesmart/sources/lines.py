"""Raw input lines.

Every input is handled as a DataFrame of (file_name, line_no, line): one row per
delivered line, line_no 1-based within its file. The first line of every file is a
title and is skipped by position, whatever its text.

Three physical forms are supported:

* line tables (Parquet) that already hold (file_name, line_no, line), as kept by a
  landing process; the three tables are header_lines, detail_lines and target_lines;
* folders of delivered text files (`list_of_orders/`, `order_details/`, `sales_target/`);
* one text file for each input (`list_of_orders.csv`, `order_details.csv`,
  `sales_target.csv`). Large text files are read by many tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators.broadcast import broadcast_if_small
from salesmart.schemas import DATASETS, DETAILS, LINE_SCHEMA, ORDERS, TARGETS
from salesmart.workspace import checkpointed

# Line table name for each dataset.
LINE_TABLES = {ORDERS: "header_lines", DETAILS: "detail_lines", TARGETS: "target_lines"}
LANDING_TABLE = "landing_files"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet line table as (file_name, line_no, line)."""
    return spark.read.parquet(path).select("file_name", "line_no", "line")


def scanned_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """(line, path, arrived_at, block, id) for each line of the text files at `path`, its carriage return included.

    Files are read in blocks; `id` grows line by line within a block.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    return text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
    )


def _delivered_name(dataset: str) -> Column:
    """The path from the dataset's folder or file on, e.g. `order_details/2018/05/17/od-1.csv`."""
    return F.regexp_extract("path", rf"/({dataset}(?:/.*|\.csv))$", 1)


def read_text_lines(spark: SparkSession, path: str | list[str], dataset: str) -> DataFrame:
    """Delivered text files at `path` (files, or a folder with files at any depth) as (file_name, line_no, line).

    Both CR LF and LF line ends are removed; a final line end does not make an extra line.
    A line's number is its place in its block after all lines of the file's earlier blocks.
    The scan is stored first, as both uses of it must cut the files into the same blocks.
    """
    scan = checkpointed(scanned_text(spark, path).drop("arrived_at"))
    blocks = scan.groupBy("path", "block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("path", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return scan.join(broadcast_if_small(before), ["path", "block"]).select(
        _delivered_name(dataset).alias("file_name"),
        (F.col("id") + F.col("shift")).alias("line_no"),
        F.regexp_replace("line", r"\r\z", "").alias("line"),
    )


def _text_path(spark: SparkSession, input_dir: str, dataset: str) -> str:
    """The dataset's single file, if there is one, else its folder."""
    single = os.path.join(input_dir, dataset + ".csv")
    return single if _exists(spark, single) else os.path.join(input_dir, dataset)


def read_dataset_lines(spark: SparkSession, input_dir: str, dataset: str) -> DataFrame:
    """Lines of one dataset from a landing folder, whichever physical form it holds."""
    if dataset not in DATASETS:
        raise ValueError(f"unknown dataset {dataset!r}; expected one of {DATASETS}")
    table = os.path.join(input_dir, LINE_TABLES[dataset] + ".parquet")
    if _exists(spark, table):
        return read_line_table(spark, table)
    return read_text_lines(spark, _text_path(spark, input_dir, dataset), dataset)


def listed_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """(file_name, dataset, arrived_at) of the landed files, without reading their lines.

    Without a `landing_files` table, a text file arrived when it was last modified.
    """
    table = os.path.join(input_dir, LANDING_TABLE + ".parquet")
    if _exists(spark, table):
        return spark.read.parquet(table).select("file_name", "dataset", "arrived_at")
    parts = [listed_text_files(spark, input_dir, dataset) for dataset in DATASETS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def listed_text_files(spark: SparkSession, input_dir: str, dataset: str) -> DataFrame:
    """(file_name, dataset, arrived_at) of a dataset's text files, without reading them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(_text_path(spark, input_dir, dataset))
    return files.select(_delivered_name(dataset).alias("file_name"), F.lit(dataset).alias("dataset"), F.col("modificationTime").alias("arrived_at"))


def read_files(spark: SparkSession, input_dir: str, dataset: str, files: DataFrame) -> DataFrame:
    """Lines of those of a dataset's files whose file_name is in `files`; other text files aren't read."""
    table = os.path.join(input_dir, LINE_TABLES[dataset] + ".parquet")
    if _exists(spark, table):
        return read_line_table(spark, table).join(broadcast_if_small(files.select("file_name")), "file_name", "left_semi")
    # Names of files, which Spark's own file listing holds on the driver too.
    names = [r["file_name"] for r in files.where(F.col("dataset") == dataset).select("file_name").collect()]
    if not names:
        return spark.createDataFrame([], LINE_SCHEMA)
    return read_text_lines(spark, [os.path.join(input_dir, name) for name in names], dataset)


def skip_first_lines(lines: DataFrame) -> DataFrame:
    """Drop line 1 of every file: the title, by position."""
    return lines.where(F.col("line_no") > 1)


def dataset_input_lines(spark: SparkSession, input_dir: str, dataset: str) -> DataFrame:
    """(dataset, file_name, line_no, line) for one dataset, titles removed."""
    lines = skip_first_lines(read_dataset_lines(spark, input_dir, dataset))
    return lines.select(F.lit(dataset).alias("dataset"), "file_name", "line_no", "line")


def input_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every delivered line except each file's first, tagged with its dataset."""
    parts = [dataset_input_lines(spark, input_dir, d) for d in DATASETS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def landing_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per landed file: file_name, dataset, arrived_at, line_end.

    Without a `landing_files` table, a text file arrived when it was last modified.
    """
    table = os.path.join(input_dir, LANDING_TABLE + ".parquet")
    if _exists(spark, table):
        return spark.read.parquet(table).select("file_name", "dataset", "arrived_at", "line_end")
    out = None
    for dataset in DATASETS:
        part = (
            scanned_text(spark, _text_path(spark, input_dir, dataset))
            .groupBy(_delivered_name(dataset).alias("file_name"))
            .agg(F.max("arrived_at").alias("arrived_at"), F.max(F.col("line").endswith("\r")).alias("crlf"))
            .select("file_name", F.lit(dataset).alias("dataset"), "arrived_at", F.when(F.col("crlf"), "CRLF").otherwise("LF").alias("line_end"))
        )
        out = part if out is None else out.unionByName(part)
    return out
