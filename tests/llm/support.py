"""Synthetic corpora and helpers for checking operators against reference implementations."""

import random

import duckdb
from hypothesis import strategies as st

from tests.support.compare import assert_same_rows
from tidemart.llm.sql import load_statement

# Synthetic texts covering a range of edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12 34 !!",
    "a b a b a b a\n\na b a\na b a\r\na b a",
    "It's   naïve… ÉTÉ 日本語のテキスト。 👩‍👩‍👧  x\x00y\u0085 #1 <b>&amp;</b>",
    "end<|endoftext|> <|endoftext|>'s <|endoftext\n\n",
    "z" * 5_000,
    " ".join(f"word{n % 977}" for n in range(150_000)),
    "one",
]
# Fragments that exercise the pre-tokenizer's boundary rules when concatenated.
TEXT_FRAGMENTS = [*" \n\t\u00a0\u2003'sd1.é日", "  ", "ll", "re", "the"]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|endof", "text|>"]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map(
    "".join
)


def documents(spark, texts, **columns):
    """Create a DataFrame with one row per text, IDs from 0, and extra columns given as SQL."""
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    extra_columns = (f"{sql} AS `{name}`" for name, sql in columns.items())
    return df.coalesce(2).selectExpr("*", *extra_columns)


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def generate_words(seed, count, syllables="ka lo mi ne su ta ri po"):
    rng = random.Random(seed)
    parts = syllables.split()
    return ["".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(count)]


def assert_matches_statement(df, statement_name, **tables):
    """Run the named SQL on `tables` in DuckDB and assert `df` matches on its output columns."""
    with duckdb.connect() as conn:
        for table_name, table_df in tables.items():
            conn.register(table_name, table_df.toArrow())
        expected = conn.sql(load_statement(statement_name))
        assert_same_rows(df.select(expected.columns).collect(), expected.fetchall())
