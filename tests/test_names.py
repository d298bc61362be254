"""Test name search, fuzzy matching, clustering and chain resolution against brute-force results."""

import random
from collections import Counter

import pytest

from quotelens.analytics.dictionary_upkeep import (
    cluster_bank_spellings,
    find_unknown_names,
)
from quotelens.analytics.record_audits import check_grounding
from quotelens.operators.graphs import connected_components, resolve_chains
from quotelens.operators.mentions import MAX_BROADCAST_CHARS, SpellingDictionary
from quotelens.operators.names import NAME_KINDS
from quotelens.queries.context import table
from quotelens.queries.records import bank_spelling_clusters, unknown_name_suggestions
from tests.support import assert_rows, mentions

RECORDS_SCHEMA = (
    "competitor_bank string, transfer_country string, transfer_currency string"
)
ALIASES_SCHEMA = "kind string, spelling string, canonical string"


def generate_random_texts(seed, alphabet, max_length, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def normalize_text(text):
    return text.strip(" ").lower()


def is_within_edit_distance(a, b, max_edits):
    """Return whether the Levenshtein distance between two strings is at most `max_edits`."""
    if abs(len(a) - len(b)) > max_edits:
        return False
    if not a or not b:
        return True
    if a[0] == b[0]:
        return is_within_edit_distance(a[1:], b[1:], max_edits)
    return any(
        is_within_edit_distance(x, y, max_edits - 1)
        for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def count_names(records, column):
    names = (normalize_text(row[column]) for row in records if row[column] is not None)
    return Counter(name for name in names if name not in ("", "none"))


def compute_reference_suggestions(records, aliases):
    for column, kind in NAME_KINDS.items():
        known_aliases = [
            (normalize_text(row.spelling), row.canonical)
            for row in aliases
            if row.kind == kind
        ]
        for name, count in count_names(records, column).items():
            candidates = [
                (n, canonical)
                for text, canonical in known_aliases
                for n in range(3)
                if is_within_edit_distance(name, text, n)
            ]
            n_edits, suggestion = min(candidates, default=(None, None))
            if n_edits != 0:
                yield kind, name, count, suggestion, n_edits


def compute_reference_clusters(records):
    counts = count_names(records, "competitor_bank")
    unvisited = set(counts)
    while unvisited:
        cluster = [unvisited.pop()]
        for member in cluster:
            neighbors = {
                name for name in unvisited if is_within_edit_distance(member, name, 1)
            }
            unvisited -= neighbors
            cluster.extend(neighbors)
        representative = min(cluster, key=lambda name: (-counts[name], name))
        total = sum(counts[name] for name in cluster)
        yield from (
            (name, counts[name], representative, len(cluster), total)
            for name in cluster
        )


@pytest.fixture(scope="module")
def records(frame):
    names = [*generate_random_texts(4, "aбБ👍 ", 9, 500), None, " NONE"]
    return frame(RECORDS_SCHEMA, [(name, name, None) for name in names])


@pytest.mark.parametrize("max_shipped_chars", [MAX_BROADCAST_CHARS, 0])
def test_finds_mentions_with_broadcast_and_join_strategies(frame, max_shipped_chars):
    spellings = generate_random_texts(5, "aБ1 -(👍", 4, 80)
    texts = [*generate_random_texts(6, "Aaбб1  -(👍_\n", 14, 500), None]
    entries = [
        (spelling, f"label {index % 30}") for index, spelling in enumerate(spellings)
    ]
    dictionary = SpellingDictionary(
        frame("spelling string, label string", entries), max_shipped_chars
    )
    assert (dictionary.entries is None) == (max_shipped_chars == 0)

    rows = [(index // 2, text) for index, text in enumerate(texts)] + [(0, texts[0])]
    expected = [
        (
            key,
            sorted(
                {label for spelling, label in entries if mentions(text or "", spelling)}
            ),
        )
        for key, text in rows
    ]
    assert_rows(
        dictionary.search(frame("key int, text string", rows)),
        [r for r in expected if r[1]],
    )


def test_empty_dictionary_returns_no_matches(frame):
    dictionary = SpellingDictionary(
        frame("spelling string, label string", [("  ", "blank")])
    )
    assert dictionary.search(frame("key int, text string", [(1, "a  b")])).isEmpty()


def test_suggestions_for_short_and_similar_names(frame, records):
    spellings = generate_random_texts(7, "aб👍", 8, 25)
    aliases_df = frame(
        ALIASES_SCHEMA,
        [("bank", text, f"name {n}") for n, text in enumerate(spellings)],
    )
    expected = compute_reference_suggestions(records.collect(), aliases_df.collect())
    assert_rows(find_unknown_names(records, aliases_df), expected)


def test_suggestions_for_staged_records(spark, tables):
    staged = table(spark, tables, "staged_records").collect()
    aliases = table(spark, tables, "aliases").collect()
    assert_rows(
        unknown_name_suggestions(spark, tables),
        compute_reference_suggestions(staged, aliases),
    )


def test_clusters_for_short_and_similar_names(records):
    assert_rows(
        cluster_bank_spellings(records), compute_reference_clusters(records.collect())
    )


def test_clusters_for_staged_records(spark, tables):
    expected = compute_reference_clusters(
        table(spark, tables, "staged_records").collect()
    )
    assert_rows(bank_spelling_clusters(spark, tables), expected)


def test_long_path_forms_single_connected_component(frame):
    path = random.Random(8).sample(range(200), 200)
    edges_df = frame(
        "source int, target int", [*zip(path, path[1:]), (500, 500), (301, 300)]
    )
    assert_rows(
        connected_components(edges_df), [*((n, 0) for n in range(1, 200)), (301, 300)]
    )


def test_resolves_long_chains_and_detects_cycles(frame):
    chain = [(n, n + 1) for n in range(37)]
    cycle = [(100, 101), (101, 102), (102, 103), (103, 101)]
    assert_rows(
        resolve_chains(frame("source int, target int", chain + cycle)),
        [(n, 37, 37 - n, False) for n, _ in chain]
        + [(n, None, None, True) for n, _ in cycle],
    )


def test_grounding_tokenizes_only_calls_with_unknown_names(frame, monkeypatch):
    # Both synthetic calls mention both banks, but only the second has a record for the unknown one.
    phrases_df = frame(
        "dialog_entityid int, text string", [(n, f"Elm or New Oak {n}") for n in (1, 2)]
    )
    aliases_df = frame(
        "kind string, spelling string, canonical string", [("bank", "elm", "Elm")]
    )
    records_df = frame(
        "record_id int, dialog_id int, competitor_bank string, transfer_country string",
        [(1, 1, "ELM", None), (2, 2, "new oak", "Oakland")],
    )
    tokenized_texts = []

    def capture_staged_texts(texts_df, label):
        tokenized_texts.extend(row.text for row in texts_df.collect())
        return texts_df

    monkeypatch.setattr("quotelens.operators.mentions.stage", capture_staged_texts)
    assert_rows(
        check_grounding(records_df, phrases_df, aliases_df),
        [(1, 1, True, None), (2, 2, True, False)],
    )
    assert tokenized_texts == ["elm or new oak 2"]
