"""Predefined queries that run the operators, each as `(spark, data_dir) -> DataFrame`.

The data directory contains the `documents`, `labels`, `benchmark`, `pages` and `conversations`
tables as `<name>.parquet`.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from tidemart.llm.chat import rotate_perspectives
from tidemart.llm.decontamination.matching import contamination_report, find_leaks
from tidemart.llm.dedup.near_duplicates import near_duplicate_groups
from tidemart.llm.language import fit_language_model, with_language
from tidemart.llm.quality import clean_lines
from tidemart.llm.tokens import bpe
from tidemart.llm.tokens.shards import TokenShards
from tidemart.llm.toxicity.filtering import fit_toxicity_model, with_toxicity
from tidemart.llm.warc.pages import page_inventory, build_page_records
from tidemart.llm.warc.source import write_warc
from tidemart.sources.scratch import create_scratch_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer(tokenizer_dir: str | None = None) -> str:
    """Return the byte-level BPE tokenizer's path. The directory defaults to $TOKENIZER_DIR."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with its training spans."""
    return rotate_perspectives(table(spark, data_dir, "conversations"))


def line_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result and text with failing lines removed."""
    cleaned_df = clean_lines(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_punctuation_lines",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "removed_chars",
        "clean_text",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training.

    `predicted` uses a global threshold, while `is_toxic` uses a per-language threshold.
    """
    docs_df = table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    model = fit_toxicity_model(
        docs_df, table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return with_toxicity(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        expr("int(toxicity >= 0.5) AS predicted"),
        "toxicity_threshold",
        "is_toxic",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    docs_df = table(spark, data_dir, "documents")
    return bpe.encode(docs_df, default_tokenizer(), round_trip=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    docs_df = table(spark, data_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    predictions_df = with_language(
        docs_df, fit_language_model(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document leaks a benchmark item, verbatim or with different values."""
    docs_df = table(spark, data_dir, "documents")
    return contamination_report(
        docs_df, find_leaks(docs_df, table(spark, data_dir, "benchmark"))
    )


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token shards, then read back and summarize each one."""
    shards = TokenShards(spark, create_scratch_folder(spark, "tokens").path)
    shards.write(table(spark, data_dir, "documents"), default_tokenizer())
    return shards.documents().selectExpr(
        "key AS doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, with duplicate payloads as revisits, and read back their inventory."""
    archive_dir = create_scratch_folder(spark, "archives").path
    write_warc(
        build_page_records(table(spark, data_dir, "pages"), datetime.now(UTC)),
        archive_dir,
    )
    return page_inventory(spark, archive_dir)


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
