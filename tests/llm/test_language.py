import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_words
from tests.support.compare import values
from tidemart.llm.common.sampling import SampleLimits, bounded_sample
from tidemart.llm.language import (
    LanguageSettings,
    SpectrumKernel,
    fit_language_model,
    filter_by_language_score,
    fit_regressions,
    with_language,
)
from tidemart.llm.queries import language_predictions, table

SYLLABLES = {"aa": "ka lo mi ne su", "bb": "thr ug wy sch ö", "cc": "да не ко ли ра"}
LABELS = list(SYLLABLES) * 10
TEXTS = [
    " ".join(generate_words(n, 12, SYLLABLES[label])) for n, label in enumerate(LABELS)
]
COLLISION_FREE_KERNEL = SpectrumKernel(hash_bits=20)


def compute_reference_kernel(texts, other_texts):
    def get_ngrams(text):
        return {
            text.lower()[i : i + n]
            for n in range(1, 5)
            for i in range(len(text) - n + 1)
        }

    def cosine_similarity(a, b):
        return len(a & b) / max(len(a) * len(b), 1) ** 0.5

    return np.array(
        [
            [cosine_similarity(get_ngrams(a), get_ngrams(b)) for b in other_texts]
            for a in texts
        ]
    )


def test_kernel_counts_shared_ngrams_of_every_length():
    texts = ["banana", "", "BANDANA", "a", "an", "нан 👋", "nab"]
    (features,) = COLLISION_FREE_KERNEL.features(pa.array(texts))
    assert features @ features.T == pytest.approx(
        compute_reference_kernel(texts, texts), abs=1e-5
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks():
    settings = LanguageSettings(COLLISION_FREE_KERNEL, landmarks=30)
    unseen_texts = ["kami sulo", "нера ugwy"]
    model = fit_regressions(pa.array(TEXTS), np.array(LABELS), settings)
    regularized_kernel = compute_reference_kernel(
        TEXTS, TEXTS
    ) + settings.ridge * np.eye(30)
    coefficients = np.linalg.solve(
        regularized_kernel, np.array(LABELS)[:, None] == model.languages
    )
    expected = compute_reference_kernel(unseen_texts, TEXTS) @ coefficients
    assert model.outputs(pa.array(unseen_texts)) == pytest.approx(expected, abs=5e-3)


def test_handles_edge_case_rows_and_unknown_scripts(spark):
    rows = [
        *zip(range(30), TEXTS, LABELS),
        (30, None, "aa"),
        (31, "x", None),
        (None, "y", "zz"),
    ]
    training_df = spark.createDataFrame(
        rows * 2, "doc_id long, text string, lang string"
    )
    model = fit_language_model(training_df)
    assert model.languages.tolist() == list(SYLLABLES)

    padded_text = "7 " * 100_000 + TEXTS[2]
    docs = documents(
        spark,
        [padded_text, "Kalo mine", "日本語", *EDGE_CASE_TEXTS],
        lang_pred="1",
        row="2",
    )
    predictions = collect_by_id(with_language(docs, model))
    assert [predictions[n].lang_pred for n in (0, 1, 3, 4, 5, 7)] == [
        "cc",
        "aa",
        *["und"] * 4,
    ]
    assert all(0 <= row.lang_score <= 1 for row in predictions.values())
    filtered_df = filter_by_language_score(docs.filter("doc_id < 6"), model)
    assert values(filtered_df, "doc_id", "lang_pred", "row") == [(0, 1, 2), (1, 1, 2)]


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, ["some text"], lang="string(NULL)")
    predictions_df = with_language(docs, fit_language_model(docs))
    assert values(predictions_df, "lang_pred", "lang_score") == [("und", 0)]


def test_sampling_is_bounded_balanced_and_deterministic(spark):
    df = spark.range(3_000).selectExpr(
        "id", "lpad(id, 10, 'x') AS text", "id % 30 = 0 AS label"
    )
    texts_df = df.drop("label")
    labels_df = df.drop("text")
    sample, sampled_labels = bounded_sample(
        texts_df, labels_df, SampleLimits(100, 10_000)
    )
    assert len(sample) == 100 and 35 < sampled_labels.sum() < 65
    smaller_sample, _ = bounded_sample(
        texts_df.repartition(5), labels_df, SampleLimits(100, 305)
    )
    assert smaller_sample == sample[:30]


def test_held_out_accuracy_on_sample(spark, corpus_dir):
    docs = table(spark, corpus_dir, "documents")
    held_out_df = (
        language_predictions(spark, corpus_dir).filter("held_out").join(docs, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
