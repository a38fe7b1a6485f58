"""Landed text files as a stream of numbered lines.

Each newly landed file is read whole (`wholetext`) and cut into lines inside the
task, so a line's number within its file is exact and needs no ordering across
tasks; the file's first line (its title) is dropped by position. Files are taken
oldest first by modification time, all that are there in one micro-batch unless the
caller sets a number, and the file
source's checkpointed log guarantees each file is processed once across restarts.

A file is one row while it is cut, so a single landed file must fit in a task's
memory; landed order files are small compared with that (thousands of lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_file_lines(spark: SparkSession, folder: str, dataset: str, files_per_trigger: int | None = None) -> DataFrame:
    """(file_name, line_no, line, arrived_at) for every line but the first of each file landing under `folder`.

    file_name is the path from the `dataset` folder on, e.g. `order_details/2018/05/17/od-1.csv`.
    Both CR LF and LF line ends are removed; a final line end does not make an extra line.
    A file arrived when it was last modified.
    """
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    name = F.concat(F.lit(dataset + "/"), F.regexp_extract("_metadata.file_path", rf"/{dataset}/(.*)$", 1))
    body = F.regexp_replace("value", r"\r?\n\z", "")
    arrived = F.col("_metadata.file_modification_time").alias("arrived_at")
    lines = reader.load(folder).select(name.alias("file_name"), arrived, F.posexplode(F.split(body, r"\r?\n", -1)).alias("pos", "line"))
    return lines.select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line", "arrived_at").where(F.col("line_no") > 1)
