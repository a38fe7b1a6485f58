"""Ready-to-run jobs over a folder with the tables `documents`, `pages` and `benchmark`.

Each takes a SparkSession and the folder and returns one row for each document, page or
piece of a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import importance, licenses, lm_scores, main_text, mixing, near_duplicates, packing, personal_data, quality, token_files
from salesmart.workspace import new_folder

# A tokenizer file in the folder that TOKENIZER_DIR names.
TOKENIZER = "byte_bpe_50k.json"


def documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def _joined(labels: Column) -> Column:
    """Distinct labels in order, with commas between them."""
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Where the tokens of each document lie in sequences of 1024."""
    return packing.pack(documents(spark, input_dir), TOKENIZER).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source", "window"
    )


def license_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """The licences that each document names, and where plain licence phrases stand."""
    found = licenses.scan_licenses(documents(spark, input_dir))
    plain, ruled = F.col("phrases.label"), F.col("licenses.label")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        _joined(plain).alias("base_labels"), _joined(F.concat(plain, ruled)).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """The log-probability of each document; a seventh of them is held out from training."""
    docs = documents(spark, input_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = lm_scores.score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many words of each document go into the mix of sources."""
    return mixing.mix_sources(documents(spark, input_dir))


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Which documents pass the quality rules, and the counts behind that."""
    return quality.assess(documents(spark, input_dir))


def near_duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(documents(spark, input_dir)).select("doc_id", "class_id", "kept")


def stored_token_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the token ids of all documents to compressed files in the work folder, and read them back."""
    path = new_folder(spark, "token-files")
    token_files.write_token_ids(documents(spark, input_dir), path, TOKENIZER)
    return token_files.read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """The personal data in each document, as kind:start:end."""
    found = personal_data.personal_data(documents(spark, input_dir))
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in personal_data.BASE_KINDS],
        F.sha2(written(of_kind(*personal_data.BASE_KINDS)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """The main text of each page."""
    texts = main_text.main_text(spark.read.parquet(f"{input_dir}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_like_benchmark(spark: SparkSession, input_dir: str) -> DataFrame:
    """The weight of each document by its likeness to the benchmark texts, and the rank of those drawn."""
    return importance.draw_like_target(documents(spark, input_dir), spark.read.parquet(f"{input_dir}/benchmark.parquet"))
