"""Tests for secret detection by pattern and by token efficiency. All credentials are fake."""

import base64
import hashlib
import random
import re
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelens.llm import queries
from quotelens.llm.secret_scan import SecretScanner, redact_secrets, with_secret_spans
from tests.llm.texts import LONG_TEXT, EDGE_CASE_TEXTS
from tests.support import assert_rows

KINDS = ("assign", "access", "hex")
FAKE_API_KEY = "q7XZk2Vb9JWm4RTx8LPd3GHs"
FRAGMENTS = [
    "token",
    "API_KEY",
    "ſecret",
    "=",
    ": ",
    '"',
    "AKIA",
    "Q7X9Z2KK",
    "0123abcd",
    "x",
    "🙂",
]


@pytest.fixture(scope="module")
def scanner(ranks):
    return SecretScanner(ranks)


def find_spans_by_pattern(text):
    keyword_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    assignment_pattern = keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        (assignment_pattern, 2, 12),
        ("AKIA[A-Z0-9]+", 0, 18),
        ("[0-9a-f]+", 0, 16),
    ]
    matches = [
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [
        (KINDS[kind_index], start, end) for start, kind_index, end in sorted(matches)
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(text=st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_min_length_is_checked_after_pattern_matching(scanner, text):
    assert [
        span for span in scanner.spans(text) if span.kind != "random"
    ] == find_spans_by_pattern(text)


def test_keyword_inside_short_value_is_not_rescanned(scanner):
    assert scanner.spans("token=secret: longenoughvalue") == []


def test_detects_random_keys_with_no_known_pattern(scanner):
    rng = random.Random(0)
    keys = [
        base64.b64encode(rng.randbytes(rng.randint(18, 48))).decode()
        for _ in range(300)
    ]
    detected = [
        ("random", 4, 4 + len(key)) in scanner.spans(f"use {key} now") for key in keys
    ]
    assert sum(detected) >= 0.98 * len(keys)


@pytest.mark.parametrize(
    "public",
    [
        hashlib.sha256(b"x").hexdigest(),
        f"commit/{hashlib.sha1(b'x').hexdigest().upper()}",
        f"sha512-{base64.b64encode(hashlib.sha512(b'x').digest()).decode()}",
        str(uuid.uuid5(uuid.NAMESPACE_DNS, "example.com")),
        "AbstractSingletonProxyFactoryBean",
        "parseHTMLDocumentFromUTF8Stream",
        "x86_64-pc-linux-gnu/v2/lib_z_a",
        "Donaudampfschifffahrtskapitaen",
    ],
)
def test_digests_identifiers_and_words_are_not_flagged_as_random(scanner, public):
    assert "random" not in [span.kind for span in scanner.spans(f"see {public}.")]


def test_handles_edge_cases_duplicates_and_column_collisions(frame, scanner):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{LONG_TEXT} {FAKE_API_KEY}",
        *[f"🙂 {FAKE_API_KEY}"] * 2,
    ]
    docs = frame("text string, secret_spans int", [(text, 1) for text in texts])
    actual = [
        list(map(tuple, row[1])) for row in with_secret_spans(docs, scanner).collect()
    ]
    trailing_span = ("random", len(LONG_TEXT) + 1, len(LONG_TEXT) + 25)
    pattern_spans = [find_spans_by_pattern(text or "") for text in EDGE_CASE_TEXTS]
    assert actual == [
        *pattern_spans,
        [trailing_span],
        [("random", 2, 26)],
        [("random", 2, 26)],
    ]
    assert with_secret_spans(docs.limit(0), scanner).collect() == []


def test_redacts_only_detected_spans(frame, scanner):
    cases = {
        None: None,
        "": "",
        "nothing to hide": "nothing to hide",
        f"🙂 password={'ab12' * 5} and {FAKE_API_KEY}.": "🙂 [REDACTED] and [REDACTED].",
    }
    docs = frame("text string, original string", [(text, text) for text in cases])
    assert_rows(
        redact_secrets(docs, scanner),
        [(redacted, raw) for raw, redacted in cases.items()],
    )


def test_query_matches_reference_and_does_not_flag_clean_texts(
    spark, medium_tables, sample
):
    findings = {
        row.doc_id: row
        for row in queries.secret_findings(spark, medium_tables).collect()
    }
    assert len(findings) == len(sample("documents")) and any(
        row.spans for row in findings.values()
    )
    for doc in sample("documents"):
        spans, row = find_spans_by_pattern(doc["text"]), findings[doc["doc_id"]]
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)
