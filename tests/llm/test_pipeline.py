import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support.compare import values
from tidemart.llm.queries import table
from tidemart.sources.scratch import materialize


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(
    spark, corpus_dir, ids_of
):
    corpus, labels = (
        table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    clean_df = corpus.join(
        labels.filter("quality = 1 AND toxic = 0"), "doc_id", "left_semi"
    )
    words = values(clean_df.filter("lang = 'en' AND n_chars > 5000"), "text")[
        0
    ].split()[::-1]
    text_a, text_b, text_c = (" ".join(words[start::3]) for start in range(3))
    benchmark_item = values(table(spark, corpus_dir, "benchmark"), "text")[0]
    # Synthetic cases: doc_id -> (text, stage expected to drop it).
    cases = {
        -5: (text_a, None),
        -4: ("12345 ...", "language_id"),
        -3: (f"{text_b} idiot scum moron trash loser", "toxicity"),
        -2: (f"{text_a} again", "near_dedup"),
        -1: (f"{text_c} {benchmark_item}", "decontamination"),
    }
    rows = [
        (doc_id, text, "en", "test", len(text)) for doc_id, (text, _) in cases.items()
    ]
    docs, expected_ids = corpus.union(
        spark.createDataFrame(rows, corpus.schema)
    ), sorted(cases)

    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == corpus.columns
        docs = materialize(stage(spark, docs, corpus_dir))
        expected_ids = [doc_id for doc_id in expected_ids if cases[doc_id][1] != name]
        assert values(docs.filter("doc_id < 0"), "doc_id") == expected_ids
    result = values(docs, "text", "n_tokens", "lossless")
    assert len(result) > 0.7 * corpus.count()
    assert all(
        count == len(ids_of(text)) and lossless for text, count, lossless in result
    )


def run_pipeline(spark, data_dir, docs):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    docs.selectExpr("doc_id", "int(NULL) AS toxic").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    empty_benchmark_df = docs.selectExpr("doc_id AS item_id", "text").limit(0)
    empty_benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(data_dir))


def test_handles_edge_case_rows_and_preserves_conflicting_columns(spark, tmp_path):
    conflicting_columns = dict.fromkeys(
        ["id", "row", "label", "toxic", "lang_pred", "kept", "_word"], "'own'"
    )
    docs = documents(
        spark, EDGE_CASE_TEXTS, lang="if(doc_id = 3, NULL, 'xx')", **conflicting_columns
    )
    result_df = run_pipeline(spark, tmp_path, docs.union(docs.filter("doc_id = 5")))
    assert values(result_df, "doc_id") == [3, 5, 5, 6, 7, 8, 9]
    assert set(values(result_df, *conflicting_columns)) == {
        ("own",) * len(conflicting_columns)
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, documents(spark, [], lang="'xx'")).isEmpty()
