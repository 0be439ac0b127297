"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import re

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support.compare import values
from tidemart.llm.decontamination.matching import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from tidemart.llm.queries import benchmark_contamination, table

QUESTION_TEMPLATE = (
    "{0} walks {4} {5} to the old harbour while {1} cycles {6} {5} along the river. "
    "How much further than {2} has {3} travelled by the evening?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Mara", "Tom", "Mara", "Tom", 3, "miles", 12)
PROSE = (
    "the committee found that the bridge had been built on sand and that nobody had looked at its "
    "foundations since the flood which carried away the mill the school and most of the lower town"
)
SHORT_ITEM = "Who painted the sleeping lighthouse keeper?"

CONTAMINATED_TEXTS = {
    f"Some text first, then {BENCHMARK_ITEM} And more.": 0,
    BENCHMARK_ITEM.upper(): 0,
    BENCHMARK_ITEM.lower().replace(" ", " ,\n"): 0,
    QUESTION_TEMPLATE.format(
        "Ines", "Oleg", "Ines", "Oleg", "seven", "km", "1,250.5"
    ): 0,
    " ".join(
        QUESTION_TEMPLATE.format(a, b, a, b, 1, "km", 2)
        for a, b in (("Al", "Bo"), ("Cy", "Di"))
    ): 0,
    "filler " * 50_000 + " ".join(PROSE.split()[5:18]): 1,
    f"Quiz: {SHORT_ITEM}": 2,
}
CLEAN_TEXTS = [
    QUESTION_TEMPLATE.format("Ines", "Oleg", "Pia", "Quin", 3, "km", 12),
    QUESTION_TEMPLATE.format("Ines", "Ines", "Ines", "Ines", 4, "km", 9),
    "Mara walks 3 miles to the new school and Tom stays at home.",
    " ".join(PROSE.split()[5:17]),
    "Yes or no",
    "Count 9 8 7 6 5 4 3 2",
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        BENCHMARK_ITEM,
        PROSE,
        SHORT_ITEM,
        "Yes or no",
        "Sort 1 2 3 4 5 6 7 8",
        "",
        None,
    ]
    return spark.createDataFrame(
        [*enumerate(items), (0, BENCHMARK_ITEM)], "item_id long, text string"
    )


def test_flags_only_copies_and_consistent_substitutions(spark, benchmark, as_if_large):
    leaks_df = find_leaks(
        documents(spark, [*CONTAMINATED_TEXTS, *CLEAN_TEXTS]), benchmark
    )
    matches = values(leaks_df, "doc_id", "item_id", "changed_slots")
    assert [row[:2] for row in matches] == list(enumerate(CONTAMINATED_TEXTS.values()))
    assert [row[2] for row in matches[:4]] == [0, 0, 0, 8]


def test_report_and_drop_handle_duplicates_nulls_and_conflicting_columns(
    spark, benchmark
):
    rows = [(1, f"{SHORT_ITEM} {BENCHMARK_ITEM}")] * 2 + [
        (2, "clean"),
        (None, BENCHMARK_ITEM),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    conflicting_df = docs.selectExpr("*", "'x' AS item_id", "'y' AS words", "'z' AS id")
    leaks_df = find_leaks(conflicting_df, benchmark)
    report = values(
        contamination_report(conflicting_df, leaks_df), "doc_id", "n_items", "item_id"
    )
    assert report == [(None, 0, None), (1, 2, 0), (1, 2, 0), (2, 0, None)]
    assert values(drop_contaminated(conflicting_df, leaks_df)) == values(
        conflicting_df.filter("NOT doc_id <=> 1")
    )
    assert find_leaks(docs, benchmark.limit(0)).isEmpty()


def test_plan_tokenizes_documents_once_without_python_udfs(
    spark, sample_dir, benchmark, capsys
):
    find_leaks(table(spark, sample_dir, "documents"), benchmark).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_sample_contamination_matches_substring_search(spark, corpus_dir):
    items = values(table(spark, corpus_dir, "benchmark"), "text")
    docs = values(table(spark, corpus_dir, "documents"), "doc_id", "text")
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    assert (
        values(benchmark_contamination(spark, corpus_dir), "doc_id", "contaminated")
        == expected
    )
