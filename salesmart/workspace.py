"""The session's shared work folder, and frames written to it once.

Everything a job writes beside its output (tables, staging, checkpoints) goes under
the folder that `spark.checkpoint.dir` names, which every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session setting that remembers a work folder made for a local session.
_LOCAL_WORK_DIR = "spark.salesmart.localWorkDir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and staging: `spark.checkpoint.dir`.

    On a local-mode session without that setting a private temporary folder is
    made once per session; a cluster session must name a shared folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    remembered = spark.conf.get(_LOCAL_WORK_DIR, None)
    if remembered:
        return remembered
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    made = tempfile.mkdtemp(prefix="salesmart-")
    spark.conf.set(_LOCAL_WORK_DIR, made)
    return made


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh path under the work folder that no earlier run can have used."""
    return f"{work_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """`rows` computed once and kept in the shared checkpoint folder.

    For frames that several later plans read. Spark removes the files when the frame
    is no longer referenced, if `spark.cleaner.referenceTracking.cleanCheckpoints` is on.
    """
    context = rows.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_dir(rows.sparkSession) + "/checkpoints")
    return rows.checkpoint(eager=True)
