"""Tests that matrix-based BPE matches tiktoken's token IDs and round-trips through decoding."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelens.llm import queries
from quotelens.llm.bpe import MAX_ROW_WIDTH, ByteBpe, with_decoded, with_token_ids
from quotelens.llm.vocabulary import SPLIT_PATTERN, WordCache
from tests.llm.texts import LONG_TEXT, EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows, get_executed_plan

EDGE_CASE_TEXT_STRATEGY = st.text(" \n\t\u00a0\u2003'stdlrevmaZ09.,é漢🙂", max_size=30)


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return ByteBpe(ranks)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        EDGE_CASE_TEXT_STRATEGY
        | st.text(st.characters(codec="utf-8", exclude_categories=["Cn"]))
    )
)
def test_per_word_encoding_matches_tiktoken_and_round_trips(
    vocabulary, tiktoken_ids, texts
):
    token_ids = WordCache(vocabulary.encode).encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [tiktoken_ids(text) for text in texts]
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("length", [MAX_ROW_WIDTH - 1, MAX_ROW_WIDTH, 20_000])
def test_encodes_pieces_below_and_above_max_row_width(vocabulary, tiktoken_ids, length):
    texts = [
        "a" * length,
        "ab" * length,
        generate_text(1, length).replace(" ", "")[:length],
    ]
    assert vocabulary.encode(texts).to_pylist() == [
        tiktoken_ids(text) for text in texts
    ]


def test_piece_in_vocabulary_skips_byte_merges():
    ranks = {bytes([value]): value for value in range(256)} | {b"aa": 256, b"xyz": 300}
    reference = tiktoken.Encoding(
        "small", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["xyz", "xyzz", "aaa"]
    assert ByteBpe(ranks).encode(texts).to_pylist() == reference.encode_ordinary_batch(
        texts
    )


@pytest.mark.parametrize("max_bytes", [0, 2**20])
def test_cache_preserves_token_ids_with_and_without_eviction(
    vocabulary, tiktoken_ids, max_bytes
):
    cache = WordCache(vocabulary.encode, max_bytes)
    texts = [generate_text(seed % 3, 40) for seed in range(6)]
    actual = [
        cache.encode(pa.array(texts)[i : i + 1])[0].as_py() for i in range(len(texts))
    ]
    assert actual == [tiktoken_ids(text) for text in texts]


def test_handles_edge_case_rows_and_column_name_collisions(
    frame, vocabulary, tiktoken_ids
):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "twice", "twice"]
    docs_df = frame(
        "text string, token_ids int, decoded int", [(text, 1, None) for text in texts]
    )
    result_df = with_decoded(with_token_ids(docs_df, vocabulary), vocabulary)
    assert result_df.columns == docs_df.columns
    assert_rows(
        result_df, [(t, tiktoken_ids(t or ""), (t or "").encode()) for t in texts]
    )
    assert (
        with_decoded(with_token_ids(docs_df.limit(0), vocabulary), vocabulary).collect()
        == []
    )


def test_decode_skips_null_and_unknown_ids(frame, vocabulary, ranks):
    rows = [(None,), ([ranks[b"a"], None, -1, 50256, 10**6, ranks[b"b"]],)]
    decoded_df = with_decoded(frame("token_ids array<int>", rows), vocabulary)
    assert_rows(decoded_df.select("decoded"), [(b"",), (b"ab",)])


def test_checksum_query_encodes_once_without_shuffle(
    spark, medium_tables, sample, tiktoken_ids
):
    expected = []
    for doc in sample("documents"):
        token_ids = np.array(tiktoken_ids(doc["text"]), "<u4")
        checksums = (
            sha256(data).hexdigest() for data in (token_ids, doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(token_ids), *checksums))
    result_df = queries.bpe_checksums(spark, medium_tables)
    assert_rows(result_df, expected)
    plan = get_executed_plan(result_df)
    assert plan.count("round_trip(") == 1 and "Exchange" not in plan
