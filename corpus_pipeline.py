"""From raw documents to training sequences: quality rules, near duplicates, personal data, source mix, packing.

Each stage gets all that the one before it kept, with the columns of `documents`; the last
returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm import jobs, mixing, near_duplicates, packing, personal_data, quality
from salesmart.sources.tables import remove_own_folder
from salesmart.workspace import new_folder


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.without_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return personal_data.redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, jobs.TOKENIZER)


STAGES = [
    ("quality rules", pass_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`.

    Each stage is written below the work folder before the next one reads it, and removed
    once that one is written; the last stays, as the result reads it.
    """
    docs, before = jobs.documents(spark, sf_dir), None
    for _, stage in STAGES:
        folder = new_folder(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.parquet(folder)
        if before:
            remove_own_folder(spark, before)
        docs, before = spark.read.parquet(folder), folder
    return docs
