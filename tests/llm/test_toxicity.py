"""Tests for toxicity scoring and filtering. All abusive words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_words
from tests.support.compare import values
from tidemart.llm.queries import table, toxicity_scores
from tidemart.llm.toxicity.filtering import (
    ToxicityModel,
    calibrate_thresholds,
    drop_toxic,
    with_toxicity,
)
from tidemart.llm.toxicity.network import TextCNN, NetworkSettings, Sequences, train

SETTINGS = NetworkSettings(table_rows=1 << 16, steps=200)
INSULTS = [f"grobnak{suffix}" for suffix in generate_words(0, 30)]


def generate_text(seed, insults):
    words = generate_words(seed, 80) + insults
    return " ".join(random.Random(seed).sample(words, len(words)))


@pytest.fixture(scope="module")
def network():
    labels = np.arange(400) % 4 // 3
    texts = [
        generate_text(n, random.Random(n).sample(INSULTS, 3 * y))
        for n, y in enumerate(labels)
    ]
    return train(pa.array(texts), labels, SETTINGS)


def test_gradients_match_finite_differences():
    network = TextCNN(SETTINGS)
    labels = np.array([1, 0])
    network.table, network.filters = network.table * 100.0, network.filters.astype(
        float
    )
    network.table = network.table.astype(float)
    batch = Sequences.of(pa.array(["a b c d e f g", "h i j"]), SETTINGS)

    def compute_loss():
        activations = network._responses(network._vectors(batch)[batch.words])
        scores = network._head(
            np.maximum.reduceat(activations, batch.bounds[:-1], axis=1).T
        )[1]
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    grads = network.gradients(batch, labels)
    grads["table"] = np.zeros_like(network.table)
    np.add.at(
        grads["table"], batch.rows, grads.pop("words")[:, None] / batch.rows.shape[1]
    )
    for name, grad in grads.items():
        loss_before = compute_loss()
        getattr(network, name)[...] += 1e-7 * grad
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            np.sum(grad**2), rel=1e-3
        )


def test_detects_unseen_insult_variants_at_end_of_long_text(network):
    filler = " ".join(generate_words(999, 40_000))
    unseen_insults = " «GROBNAKZZ»!! grobnakyy, Grobnakxx grobnakww."
    clean_score, toxic_score = network.scores(
        pa.array([filler, filler + unseen_insults])
    )
    assert clean_score < 0.5 < toxic_score


def test_batch_scores_match_individual_scores(network):
    texts = [" ".join(INSULTS), *EDGE_CASE_TEXTS, INSULTS[0]]
    individual_scores = [
        network.scores(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert network.scores(pa.array(texts)) == pytest.approx(individual_scores, rel=1e-4)


def test_calibrates_thresholds_per_language(spark):
    rows = [
        ("shy", 0.31, 1),
        ("shy", 0.1, 0),
        ("loud", 1.0, 1),
        ("loud", 0.795, 0),
    ] * 20
    rows += [("fine", 0.9, 1), ("fine", 0.001, 0), (None, 0.2, 1), (None, 0.1, 0)] * 20
    rows += [("fine", 0.02, 1), ("rare", 0.2, 1), ("rare", 0.1, 0)]
    scored_df = spark.createDataFrame(
        rows, "language string, toxicity double, label int"
    )
    assert calibrate_thresholds(scored_df, 10) == {
        "shy": 0.31,
        "loud": 0.8,
        "fine": 0.5,
    }


def test_applies_per_language_thresholds_to_edge_case_rows(spark, network):
    lang_expr = "CASE doc_id WHEN 3 THEN 'strict' WHEN 4 THEN 'other' END"
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, " ".join(INSULTS)],
        lang=lang_expr,
        toxicity="'x'",
        row="1",
    )
    model = ToxicityModel(network, {"strict": 0.0})
    scored = collect_by_id(with_toxicity(docs, model))
    assert [key for key in sorted(scored) if scored[key].is_toxic] == [
        3,
        len(EDGE_CASE_TEXTS),
    ]
    assert 0 < scored[0].toxicity == scored[1].toxicity < 0.5
    filtered_df = drop_toxic(docs.union(docs), model)
    assert (filtered_df.schema, filtered_df.count()) == (
        docs.schema,
        2 * len(EDGE_CASE_TEXTS) - 2,
    )


def test_held_out_accuracy_on_sample(spark, corpus_dir):
    scored_df = toxicity_scores(spark, corpus_dir).join(
        table(spark, corpus_dir, "labels"), "doc_id"
    )
    rates_df = scored_df.filter("held_out").groupBy("toxic").avg("predicted")
    (_, false_positive_rate), (_, recall) = values(rates_df)
    assert false_positive_rate < 0.03 and recall > 0.6
