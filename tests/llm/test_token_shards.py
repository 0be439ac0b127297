import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words
from tests.support.compare import values
from tidemart.llm.queries import table, token_shard_round_trip
from tidemart.llm.tokens.grammar import compress
from tidemart.llm.tokens.shard_format import Shard
from tidemart.llm.tokens.shards import TokenShards

REPEATED_TOKENS = st.tuples(st.lists(st.integers(0, 3), min_size=1), st.integers(1, 9))


def stored(ids, vocab_size):
    grammar = compress(np.array(ids), vocab_size)
    return Shard(pa.array([7]), np.array([0, len(ids)]), grammar).to_bytes()


def unpack_token_ids(packed):
    return np.frombuffer(b"".join(packed), "<u4").tolist()


@settings(max_examples=200, deadline=None, database=None)
@given(
    runs=st.lists(REPEATED_TOKENS, min_size=1),
    alphabet=st.sampled_from([4, 65_535, 200_000]),
    data=st.data(),
)
def test_serialized_grammar_decodes_any_token_range(runs, alphabet, data):
    ids = [
        alphabet - 1 - token for tokens, repeats in runs for token in tokens * repeats
    ]
    grammar = Shard.from_bytes(stored(ids, alphabet)).grammar
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.tokens(0, len(ids)).tolist() == ids
    assert grammar.tokens(start, stop).tolist() == ids[start:stop]


def test_compression_replaces_most_frequent_pair_first_and_nests_rules():
    grammar = compress(np.array([0, 1, 2, 3] * 4 + [1, 2, 4, 1, 2, 5]), 6)
    assert grammar.rules[0].tolist() == [1, 2]
    assert grammar.lengths.tolist() == [2, 3, 4]
    assert len(compress(np.zeros(4096, int), 1).sequence) == 4


def test_rejects_corrupted_shard():
    # Simulate corruption by flipping one bit.
    content = bytearray(stored([1, 2, 3], 4))
    content[-7] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        Shard.from_bytes(bytes(content))


def test_edge_case_rows_round_trip_in_full_and_by_range(
    spark, tmp_path, tokenizer_file, ids_of
):
    texts = [*EDGE_CASE_TEXTS, *(" ".join(generate_words(n, 40)) for n in range(60))]
    rows = [(None, "no key"), (-1, "twice"), (-1, "twice"), *enumerate(texts)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string")
    shards = TokenShards(spark, str(tmp_path / "token files"))
    shards.write(
        docs.selectExpr("*", "'x' AS key", "'y' AS origin"), tokenizer_file, 0, 500
    )
    # Simulate a partial file left by a lost executor.
    (tmp_path / "token files/data/part-000000-lost.repair").write_bytes(b"half a shard")

    expected_ids = [[*ids_of(text), 0] for _, text in rows]
    actual = values(shards.documents(), "start", "key", "token_ids")
    assert [(key, unpack_token_ids([packed])) for _, key, packed in actual] == [
        (key, token_ids) for (key, _), token_ids in zip(rows, expected_ids)
    ]
    assert [start for start, *_ in actual] == [
        0,
        *accumulate(map(len, expected_ids[:-1])),
    ]
    assert values(shards.documents(key_range=(20, 23)), "key") == [20, 21, 22, 23]
    stream = [token for token_ids in expected_ids for token in token_ids]
    parts = values(shards.tokens(len(stream) - 2_000, len(stream) - 3))
    assert (
        len(parts) > 3
        and unpack_token_ids(packed for _, packed in parts) == stream[-2_000:-3]
    )
    with pytest.raises(FileExistsError):
        shards.write(docs, tokenizer_file)


def test_empty_input_round_trips(spark, tmp_path, tokenizer_file):
    shards = TokenShards(spark, str(tmp_path))
    shards.write(documents(spark, []), tokenizer_file)
    assert shards.documents().isEmpty()


def test_sample_round_trips(spark, sample_dir, ids_of):
    expected, start = [], 0
    for doc_id, text in values(table(spark, sample_dir, "documents"), "doc_id", "text"):
        ids = np.array([*ids_of(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert values(token_shard_round_trip(spark, sample_dir)) == expected
