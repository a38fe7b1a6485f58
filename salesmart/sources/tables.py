"""The output tables: created when absent, replaced in full, read back.

A load writes its rows once, to a new folder below the table's location. Only when
that write has succeeded (and, in strict mode, every check has passed) is the table
pointed at the new folder, which is one change in the catalog. So a load that fails at
any point leaves the old rows in place, and so do readers that are still at work.
Folders of earlier loads stay until their owner deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table_if_needed(
    spark: SparkSession, table: str, schema: StructType, location: str, partition_by: tuple[str, ...] = ()
) -> None:
    """CREATE TABLE IF NOT EXISTS `table` (schema) USING parquet [PARTITIONED BY ...], in an empty folder below `location`.

    The namespace is created too when the name is qualified. An existing table must
    have the same column names and types, in the same order (partition columns last,
    where Spark keeps them).
    """
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.rsplit('.', 1)[0]}")
    if spark.catalog.tableExists(table):
        existing = spark.table(table).schema
        fields = [f for f in schema.fields if f.name not in partition_by]
        fields += [schema[name] for name in partition_by]
        if [(f.name, f.dataType) for f in existing.fields] != [(f.name, f.dataType) for f in fields]:
            raise ValueError(f"table {table} exists with a different schema: {existing.simpleString()}")
        return
    partitioned = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    # Partitions are found in the table's folder, not listed in the catalog, so they change with its location.
    setting = "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        folder = _escaped(_new_version(location))
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING parquet{partitioned} LOCATION '{folder}'")
    finally:
        spark.conf.set(setting, before)


def _new_version(location: str) -> str:
    return f"{location.rstrip('/')}/version-{uuid.uuid4().hex}"


def _escaped(path: str) -> str:
    return path.replace("'", "\\'")


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created, recursively."""
    hpath, fs = _path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_version(rows: DataFrame, location: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write the rows of a table to a new folder below `location`; its path.

    Rows of a partitioned table are first rebalanced on the partition columns, so each
    partition is written as a few files rather than one small file per task and
    partition; adaptive execution splits a partition holding a third of all rows over
    several tasks and merges small ones.
    """
    folder = _new_version(location)
    try:
        if partition_by:
            rows = rows.hint("rebalance", *partition_by)
        rows.write.partitionBy(*partition_by).parquet(folder)
    except BaseException:
        remove_own_folder(rows.sparkSession, folder)
        raise
    return folder


def publish_version(spark: SparkSession, table: str, folder: str) -> None:
    """Make the rows in `folder` those of `table`."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{_escaped(folder)}'")


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that `table` reads."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return rows.first()["data_type"]


def publish_versions(spark: SparkSession, folders: dict[str, str]) -> None:
    """Make the rows in each folder those of its table; if one table can't be changed, all stay as they were."""
    before = {table: table_location(spark, table) for table in folders}
    changed = []
    try:
        for table, folder in folders.items():
            changed.append(table)
            publish_version(spark, table, folder)
    except BaseException:
        for table in reversed(changed):
            publish_version(spark, table, before[table])
        raise


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """All rows of a loaded table (SELECT * FROM table)."""
    return spark.table(table)
