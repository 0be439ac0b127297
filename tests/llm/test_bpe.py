from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    collect_by_id,
    documents,
)
from tests.support.compare import values
from tidemart.llm.common.texts import TextBatch
from tidemart.llm.queries import bpe_round_trip, table
from tidemart.llm.tokens import bpe, fragments
from tidemart.llm.tokens.pretokens import Pretokens
from tidemart.llm.tokens.vocabulary import TokenizerDefinition


@pytest.fixture(scope="module")
def encoder(definition):
    return bpe.ForcedBoundaryEncoder(TokenizerDefinition(definition))


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(TextBatch(pa.array(texts, pa.string())))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(max_examples=500, deadline=None, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=5))
def test_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    assert encode_texts(encoder, texts) == [ids_of(text) for text in texts]


def test_forced_boundaries_split_pretokens_but_not_tokens(encoder, ids_of):
    text = "jqzxqj éèçàü 日本語 straße"
    batch = TextBatch(pa.array([text]))
    splits = encoder.cuts(batch)
    pretoken_splits = Pretokens(batch, []).cuts
    assert splits.sum() > pretoken_splits.sum() + 5
    assert set(np.flatnonzero(splits)) <= {
        0,
        *np.cumsum(encoder.vocabulary.lengths[ids_of(text)]),
    }


def test_cache_eviction_does_not_change_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(fragments, "MEMO_BYTES", 2_000)
    for start in range(0, 300, 50):
        text = " ".join(map(str, range(start, start + 100)))
        assert encode_texts(encoder, [text]) == [ids_of(text)]


def test_edge_case_rows_round_trip(spark, tokenizer_file, ids_of):
    docs = documents(spark, EDGE_CASE_TEXTS, n_tokens="'x'", decoded="1")
    rows = collect_by_id(
        bpe.unpack_ids(bpe.decode(bpe.encode(docs, tokenizer_file), tokenizer_file))
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        row, ids = rows[doc_id], ids_of(text)
        assert (row.input_ids, row.n_tokens, row.decoded) == (ids, len(ids), text or "")
    assert bpe.encode(docs.limit(0), tokenizer_file).isEmpty()


def test_decoding_matches_reference_tokenizer(encoder, library):
    ids = np.random.RandomState(0).choice([*range(300), 50_256, 60_000], 2_000)
    expected = library.decode(ids.tolist(), skip_special_tokens=False)
    assert encoder.vocabulary.decode(ids, np.array([0, len(ids)])) == [expected]


def test_rejects_unsupported_tokenizer(spark, tokenizer_file):
    with pytest.raises(ValueError, match="not plain BPE"):
        bpe.encode(
            documents(spark, []), tokenizer_file.replace("byte_bpe_50k", "word_bpe_49k")
        )


def test_sample_digests_match_reference(spark, sample_dir, ids_of):
    def compute_digests(text):
        ids = np.array(ids_of(text), "<u4")
        return len(ids), sha256(ids).hexdigest(), sha256(text.encode()).hexdigest()

    docs = values(table(spark, sample_dir, "documents"), "doc_id", "text")
    assert values(bpe_round_trip(spark, sample_dir)) == [
        (n, *compute_digests(text)) for n, text in docs
    ]
