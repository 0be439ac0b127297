from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    collect_by_id,
    documents,
    generate_words,
)
from tidemart.llm.quality import clean_lines
from tidemart.llm.queries import line_cleaning, table

PROSE = " ".join(generate_words(1, 60)) + "."

# Synthetic lines mapped to their (punctuation, navigation, boilerplate) violation counts.
LINE_CASES = {
    "She said: “Stop.”": (0, 0, 0),
    "Write to us, we answer within a day. someone@example.com": (0, 0, 0),
    "": (0, 0, 0),
    "a heading without an end": (1, 0, 0),
    "BUY!! NOW!! $$$ CHEAP!!": (1, 0, 0),
    "Start » Garden tools » Spades.": (0, 1, 0),
    "Read more...": (0, 1, 0),
    "© 2020 Example. All Rights Reserved.": (0, 0, 1),
}


def test_each_rule_removes_only_violating_lines(spark):
    cleaned = collect_by_id(
        clean_lines(documents(spark, [f"{line}\n{PROSE}" for line in LINE_CASES]))
    )
    for doc_id, (line, violations) in enumerate(LINE_CASES.items()):
        row = cleaned[doc_id]
        assert (
            row.n_punctuation_lines,
            row.n_navigation_lines,
            row.n_boilerplate_lines,
        ) == violations
        assert row.clean_text == (PROSE if any(violations) else f"{line}\n{PROSE}")
        assert row.kept


def test_rejects_document_when_over_40_percent_is_removed(spark):
    max_removed_chars = len(PROSE.replace(" ", "")) * 2 // 3
    texts = [
        f"{PROSE}\n{'x' * max_removed_chars}",
        f"{PROSE}\n{'x' * (max_removed_chars + 1)}",
    ]
    cleaned = collect_by_id(clean_lines(documents(spark, texts)))
    assert [(cleaned[n].base_failed, cleaned[n].kept) for n in (0, 1)] == [
        (0, 1),
        (0, 0),
    ]


def test_line_deduplication_keeps_first_occurrence(spark):
    (row,) = clean_lines(
        documents(spark, ["Said it twice.\nNo.\nSaid it twice.\nNo."])
    ).collect()
    assert (row.clean_text, row.n_dup_lines) == ("Said it twice.\nNo.\nNo.", 2)


def test_handles_edge_case_rows(spark):
    docs = documents(
        spark, EDGE_CASE_TEXTS, n_words="'x'", kept="7", _computed="1", **{"a.b": "2"}
    )
    cleaned_df = clean_lines(docs)
    assert_matches_statement(
        cleaned_df, "text_figures", documents=docs.select("doc_id", "text")
    )
    assert cleaned_df.filter("kept OR _computed != 1 OR `a.b` != 2").isEmpty()
    assert clean_lines(docs.union(docs)).filter("NOT kept").count() == 2 * len(
        EDGE_CASE_TEXTS
    )
    assert clean_lines(docs.limit(0)).isEmpty()


def test_sample_matches_reference_sql_and_quality_labels(spark, corpus_dir):
    docs = table(spark, corpus_dir, "documents")
    cleaned_df = line_cleaning(spark, corpus_dir)
    assert_matches_statement(cleaned_df, "text_figures", documents=docs)
    labelled_df = cleaned_df.filter("NOT base_failed").join(
        table(spark, corpus_dir, "labels"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.98
