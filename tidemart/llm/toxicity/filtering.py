"""Train the toxicity model, score a corpus, and filter it with per-language thresholds."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    struct,
)

from tidemart.llm.common.memory import release_memory
from tidemart.llm.common.sampling import SampleLimits, bounded_sample
from tidemart.llm.common.tasks import sanitize_utf8, with_computed_columns
from tidemart.llm.toxicity.network import TextCNN, NetworkSettings, train
from tidemart.operators.membership import with_id_flags

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100
# Shifting a threshold by 0.1 from the default must avoid more than one misclassification.
THRESHOLD_SHIFT_PENALTY = 10


@dataclass(frozen=True)
class ToxicitySettings:
    network: NetworkSettings = NetworkSettings()
    sample: SampleLimits = SampleLimits(rows=6_000, text_bytes=24 << 20)
    # Minimum number of texts in each class required to calibrate a language's threshold.
    min_calibration_texts: int = 10


@dataclass(frozen=True)
class ToxicityModel:
    network: TextCNN
    thresholds: Mapping[str, float]

    def threshold(self, language: Column) -> Column:
        entries = map(lit, chain.from_iterable(self.thresholds.items()))
        threshold_map = create_map(*entries).cast("map<string, double>")
        return coalesce(threshold_map[language.cast("string")], lit(DEFAULT_THRESHOLD))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    label: str = "toxic",
) -> ToxicityModel:
    """Train on a sample bounded by `settings.sample`, then calibrate on all labelled documents.

    `labels` contains the integer `key` and a `label` of 0 or 1. Null labels and labels with no
    matching document are ignored, and a document with both labels is treated as toxic. If there
    are no labels, all scores are low.
    """
    texts = docs.select(
        col(key).alias("id"),
        sanitize_utf8(text).alias("text"),
        col(language).alias("language"),
    )
    id_labels = labels.select(
        col(key).alias("id"), col(label).cast("int").alias("label")
    )
    flagged = with_id_flags(
        texts, id_labels, "id", known="label IN (0, 1)", toxic="label = 1"
    )
    labelled = flagged.filter("known").withColumn("label", col("toxic").cast("int"))

    train_labels = labelled.select("id", "label")
    network = train(
        *bounded_sample(texts, train_labels, settings.sample), settings.network
    )
    release_memory()
    scored = _with_score(labelled, network, "text")
    return ToxicityModel(
        network, calibrate_thresholds(scored, settings.min_calibration_texts)
    )


def calibrate_thresholds(scored: DataFrame, min_texts: int) -> dict[str, float]:
    """Return the `toxicity` threshold that minimises errors against `label` for each `language`.

    Distance from the default is penalised to limit the influence of outliers. Rows are first
    aggregated into a histogram, so skew across languages doesn't affect the cost of the search.
    """
    max_bin = THRESHOLD_STEPS - 1
    score_bin = least(floor(col("toxicity") * THRESHOLD_STEPS), lit(max_bin)).alias(
        "step"
    )
    histogram = scored.groupBy(
        col("language").cast("string").alias("language"), score_bin
    ).agg(expr("count_if(label = 1) AS toxic"), expr("count_if(label = 0) AS clean"))
    candidates = (
        histogram.withColumn("cut", explode(sequence(lit(1), lit(max_bin))))
        .groupBy("language", (col("cut") / THRESHOLD_STEPS).alias("threshold"))
        .agg(
            expr("sum(if(step >= cut, clean, toxic)) AS errors"),
            expr("least(sum(toxic), sum(clean)) AS support"),
        )
        .filter(isnotnull("language") & (col("support") >= min_texts))
    )
    distance = F.abs(col("threshold") - DEFAULT_THRESHOLD)
    cost = col("errors") + THRESHOLD_SHIFT_PENALTY * distance
    rank_window = Window.partitionBy("language").orderBy(cost, distance, "threshold")
    best = candidates.withColumn("place", row_number().over(rank_window)).filter(
        "place = 1"
    )
    return {row.language: row.threshold for row in best.collect()}


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", language: str = "lang"
) -> DataFrame:
    """Add a `toxicity` score from 0 to 1, the language's `toxicity_threshold`, and `is_toxic`.

    The score depends only on the full text; null text is scored as an empty string. A score equal
    to the threshold counts as toxic, and null or uncalibrated languages use a threshold of 0.5.
    Duplicate rows are all scored, and existing columns with these three names are overwritten.
    Empty input produces empty output.
    """
    threshold = model.threshold(col(language))
    new_columns = {
        "toxicity_threshold": threshold,
        "is_toxic": col("toxicity") >= threshold,
    }
    return _with_score(docs, model.network, text).withColumns(new_columns)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text: str = "text", language: str = "lang"
) -> DataFrame:
    """Drop the rows that `with_toxicity` flags as toxic and return the rest unchanged."""
    inputs = col(text).alias("text"), col(language).alias("lang")
    packed = docs.select(*inputs, struct("*").alias("row"))
    return with_toxicity(packed, model).filter("NOT is_toxic").select("row.*")


def _with_score(docs: DataFrame, network: TextCNN, text: str) -> DataFrame:
    broadcast_network = docs.sparkSession.sparkContext.broadcast(network)
    return with_computed_columns(
        docs,
        [sanitize_utf8(text)],
        "toxicity double",
        lambda texts: {"toxicity": broadcast_network.value.scores(texts)},
    )
