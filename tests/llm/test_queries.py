"""Test built-in queries on empty tables and synthetic nulls, duplicates and column conflicts."""

from functools import partial
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

from tidemart.llm import queries
from tidemart.session import run_concurrently

TEXT = "Which of the seven ferries leaves the harbour first?"
VALID_ROWS = {
    "documents": {"doc_id": 1, "text": TEXT, "lang": "en"},
    "labels": {"doc_id": 1, "toxic": 0},
    "benchmark": {"item_id": 1, "text": TEXT},
    "pages": {"page_id": 1, "url": "http://example.com/", "html": TEXT},
    "conversations": {"conv_id": 1, "turn": 0, "role": "user", "text": TEXT},
}
# Output and internal column names used by the operators, plus some names that need quoting.
CONFLICTING_COLUMNS = (
    "id key row root score kept Part START label payload _computed _word a.b `".split()
)
QUERIES_UNDER_TEST = (
    queries.chat_perspectives,
    queries.line_cleaning,
    queries.near_duplicates,
    queries.toxicity_scores,
    queries.bpe_round_trip,
    queries.language_predictions,
    queries.benchmark_contamination,
    queries.token_shard_round_trip,
    queries.warc_round_trip,
)


def generate_null_combinations(valid_row):
    """Yield the row twice for each combination of nulls. Non-null keys are numbered from 1."""
    key = next(iter(valid_row))
    for row_id, values in enumerate(
        product(*((value, None) for value in valid_row.values())), 1
    ):
        row = dict(zip(valid_row, values, strict=True))
        yield from [
            row | {key: row[key] and row_id} | dict.fromkeys(CONFLICTING_COLUMNS, "own")
        ] * 2


def run_queries(spark, data_dir, rows=None):
    for name, valid_row in VALID_ROWS.items():
        table = pa.Table.from_pylist(list(generate_null_combinations(valid_row)))
        pq.write_table(table[:rows], data_dir / f"{name}.parquet")

    def collect_query(query):
        return query(spark, str(data_dir)).collect()

    results = run_concurrently(
        spark, (partial(collect_query, query) for query in QUERIES_UNDER_TEST)
    )
    return dict(zip(QUERIES_UNDER_TEST, results, strict=True))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert not any(run_queries(spark, tmp_path, rows=0).values())


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark, tmp_path, ids_of):
    results = run_queries(spark, tmp_path)
    chats = results.pop(queries.chat_perspectives)
    assert {row.conv_id for row in chats} == {None, *range(1, 9)}
    assert {row.n_turns for row in chats if row.conv_id} == {1}
    assert {len(rows) for rows in results.values()} == {16}

    def get_values(query, column):
        """Return the column's values for keys 1 to 4, in order. Duplicate rows must agree."""
        pairs = {(row[0], row[column]) for row in results[query] if row[0]}
        return [value for _, value in sorted(pairs)]

    # The text is non-null in documents 1 and 2 and in pages 1 and 3.
    n_tokens = len(ids_of(TEXT))
    assert get_values(queries.line_cleaning, "n_words") == [9, 9, 0, 0]
    assert get_values(queries.near_duplicates, "component_id") == [1, 1, 3, 4]
    assert get_values(queries.toxicity_scores, "predicted") == [0, 0, 0, 0]
    assert get_values(queries.bpe_round_trip, "n_tokens") == [n_tokens, n_tokens, 0, 0]
    assert get_values(queries.language_predictions, "lang_pred") == [
        "en",
        "en",
        "und",
        "und",
    ]
    assert get_values(queries.benchmark_contamination, "item_id") == [1, 1, None, None]
    assert get_values(queries.token_shard_round_trip, "n_tokens") == [
        n_tokens + 1,
        n_tokens + 1,
        1,
        1,
    ]
    assert get_values(queries.warc_round_trip, "refers_to") == [None, None, 1, 2]
