"""Corpus pipeline: language and toxicity filtering, deduplication, decontamination, tokenization.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `labels` and `benchmark`
tables. All stages but the last are filters that return the retained documents unchanged.

Duplicate rows are kept or dropped together, extra columns pass through regardless of name, texts
are never truncated, and empty input gives empty output. Null handling is documented per stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidemart.llm.decontamination.matching import drop_contaminated, find_leaks
from tidemart.llm.dedup.near_duplicates import drop_near_duplicates
from tidemart.llm.language import fit_language_model, filter_by_language_score
from tidemart.llm.queries import default_tokenizer, table
from tidemart.llm.tokens import bpe
from tidemart.llm.toxicity.filtering import drop_toxic, fit_toxicity_model
from tidemart.sources.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the corpus languages, dropping null texts and those without letters.

    The model is trained on rows with a non-null `lang`. If there are none, the result is empty.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic for their language. Without labels, none are dropped."""
    return drop_toxic(docs, fit_toxicity_model(docs, table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate group, plus all rows with no ID or no words."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with substituted values.

    Rows with a null ID or text are kept.
    """
    return drop_contaminated(docs, find_leaks(docs, table(spark, sf_dir, "benchmark")))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `n_tokens`, packed `token_ids`, and a `lossless` flag for the encode/decode round trip.

    Null text yields no tokens. Existing columns with these names are overwritten, and any
    `decoded` column is dropped.
    """
    encoded_df = bpe.encode(docs, default_tokenizer(), round_trip=True)
    return encoded_df.withColumn("lossless", expr("decoded = coalesce(text, '')")).drop(
        "decoded"
    )


STAGES = [
    ("language_id", identify_language),
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to the shared directory."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
