"""Size-limited stratified sampling for training classifiers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from tidemart.operators.joins import join_lookup
from tidemart.sources.scratch import materialize

# Maximum fraction of a sample's byte limit that a single text may use.
MAX_TEXT_FRACTION = 1 / 16


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and text size of a training sample, regardless of corpus size."""

    rows: int
    text_bytes: int


def bounded_sample(
    texts_df: DataFrame, labels_df: DataFrame, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Sample distinct, untruncated texts and their labels, balanced across labels with enough rows.

    Rows are selected by a hash of their id, so the sample doesn't depend on partitioning.

    Args:
        texts_df: DataFrame with `id` and `text` columns.
        labels_df: DataFrame with non-null `id` and `label` columns.
    """
    counts_df = materialize(labels_df.groupBy("label").count())
    # A uniform draw times the label's row count estimates the row's rank within its label.
    uniform_draw = shiftrightunsigned(xxhash64("id"), 11) / 2**53
    ranked_df = join_lookup(labels_df, counts_df, "label").withColumn(
        "rank", uniform_draw * col("count")
    )
    # Prefilter by rank, or every partition would send its own top rows to the single merge task.
    prefiltered_df = ranked_df.filter(col("rank") < 2 * limits.rows + 100)
    sampled_ids_df = broadcast(
        prefiltered_df.orderBy("rank", "id", "label").limit(limits.rows)
    )
    matched_df = (
        texts_df.join(sampled_ids_df, "id")
        .selectExpr("rank", "label", "coalesce(text, '') AS text")
        .filter(octet_length("text") <= MAX_TEXT_FRACTION * limits.text_bytes)
    )
    distinct_df = matched_df.groupBy("text").agg(
        expr("min(struct(rank, label)) AS first")
    )
    candidates_df = materialize(
        distinct_df.selectExpr("text", "first.*", "octet_length(text) AS size")
    )

    sizes = (
        candidates_df.select("rank", "size").orderBy("rank", "size").take(limits.rows)
    )
    num_rows = int(np.sum(np.cumsum([row.size for row in sizes]) <= limits.text_bytes))
    sample_df = candidates_df.orderBy("rank", "size", "text").limit(num_rows)
    sample = sample_df.select("text", "label").toArrow()
    return sample["text"].combine_chunks(), sample["label"].to_numpy()
