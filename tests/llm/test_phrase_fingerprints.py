"""Tests that phrase fingerprints estimate the Jaccard similarity of Lempel-Ziv dictionaries."""

import pytest
from pyspark.sql import functions as F

from quotelens.llm.phrase_fingerprints import (
    SIGNATURE_SIZE,
    as_hex,
    estimate_jaccard_similarity,
    phrases,
    with_phrase_fingerprint,
)
from tests.llm.texts import LONG_TEXT, EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows


def jaccard(text_a, text_b):
    a = phrases(text_a or "")
    b = phrases(text_b or "")
    return len(a & b) / len(a | b) if a | b else 1.0


def compute_similarities(frame, pairs):
    df = frame("first string, second string", pairs)
    df = with_phrase_fingerprint(
        with_phrase_fingerprint(df, "first", "a"), "second", "b"
    )
    return [
        row[0]
        for row in df.select(
            estimate_jaccard_similarity(F.col("a"), F.col("b"))
        ).collect()
    ]


def test_each_phrase_is_shortest_unseen_substring():
    assert phrases("abababaab🙂a") == {"a", "b", "ab", "aba", "ab🙂"}


def test_similarity_is_exact_for_small_dictionaries(frame):
    pairs = [(a, b) for a in EDGE_CASE_TEXTS[:-1] for b in EDGE_CASE_TEXTS[:-1]]
    assert compute_similarities(frame, pairs) == pytest.approx(
        [jaccard(a, b) for a, b in pairs]
    )


def test_similarity_decreases_as_more_text_is_replaced(frame):
    text = generate_text(1, 3000)
    other = generate_text(2, 3000).upper()
    pairs = [
        (text, text[:offset] + other[offset:])
        for offset in (len(text), 16_000, 8000, 0)
    ]
    estimates = compute_similarities(frame, pairs)
    assert estimates[0] == 1 and estimates == sorted(set(estimates), reverse=True)
    assert estimates == pytest.approx([jaccard(a, b) for a, b in pairs], abs=0.12)


def test_long_text_is_not_truncated(frame):
    half = len(LONG_TEXT) // 2
    assert (
        compute_similarities(
            frame, [(LONG_TEXT, LONG_TEXT[:half] + LONG_TEXT[half:].upper())]
        )[0]
        < 0.6
    )


def test_handles_duplicates_column_collisions_and_empty_input(frame):
    docs = frame(
        "text string, fingerprint string",
        [(generate_text(1, 500), "old")] * 2 + [(None, None)],
    )
    result = with_phrase_fingerprint(docs)
    first, second, empty = (row.fingerprint for row in result.collect())
    assert result.columns == docs.columns
    assert first == second == sorted(set(first)) and len(first) == SIGNATURE_SIZE
    assert empty == [] and with_phrase_fingerprint(docs.limit(0)).collect() == []


def test_hex_encoding_and_null_propagation(frame):
    df = frame("own array<int>", [([-1, 10],), ([],), (None,)])
    result = df.select(
        as_hex(F.col("own")), estimate_jaccard_similarity(F.col("own"), F.col("own"))
    )
    assert_rows(result, [("ffffffff0000000a", 1.0), ("", 1.0), (None, None)])
