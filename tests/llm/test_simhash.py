"""Tests that SimHash near-duplicate groups match a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from quotelens.llm import queries
from quotelens.llm.gray_index import find_spanning_edges
from quotelens.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from tests.llm.texts import LONG_TEXT, EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows, rows_of


def compute_reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - 2, 1) if words else 0)
    shingles = [" ".join(words[i : i + 3]) for i in starts]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {node: find(node) for node in nodes}


def find_near_duplicate_pairs(fingerprints, max_distance):
    """Return all key pairs whose fingerprints are within Hamming distance ``max_distance``."""
    keys = list(fingerprints)
    values = np.array([v % 2**64 for v in fingerprints.values()], "u8")
    index_pairs = np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )
    return [(keys[a], keys[b]) for a, b in index_pairs if a < b]


def test_simhash_matches_reference_implementation():
    for text in [*EDGE_CASE_TEXTS, "a b a b a b a b", "A b c d", generate_text(1, 300)]:
        assert simhash(text or "") % 2**64 == compute_reference_simhash(text)


@pytest.mark.parametrize(
    "max_distance, page_size", [(3, 8192), (3, 7), (6, 100), (0, 50)]
)
def test_index_components_match_brute_force(frame, max_distance, page_size):
    rng = random.Random(max_distance)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(600):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        values.append(rng.choice([values[3], rng.choice(values)]) ^ flip_mask)
    signed = {(value + 2**63) % 2**64 - 2**63 for value in values}

    df = frame("fingerprint bigint", [(value,) for value in signed])
    edges = rows_of(find_spanning_edges(df, max_distance, page_size))
    pairs = find_near_duplicate_pairs({value: value for value in signed}, max_distance)
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, pairs
    )


def test_edge_count_is_linear_for_dense_cluster(frame):
    cluster = {1 << a | 1 << b for a in range(63) for b in range(63)}
    edges = rows_of(
        find_spanning_edges(frame("fingerprint bigint", [(v,) for v in cluster]), 3)
    )
    assert set(find_connected_components(cluster, edges).values()) == {1}
    assert len(edges) <= 4 * len(cluster)


@pytest.fixture(scope="module")
def odd_docs(frame):
    rows = [
        *[(1, None), (2, ""), (3, " \n")],
        *[(9, LONG_TEXT), (8, LONG_TEXT + " more"), (None, LONG_TEXT.upper())],
        *[(5, generate_text(1, 50))] * 3,
        *[(6, generate_text(2, 50)), (6, generate_text(3, 50))],
        *[(None, generate_text(4, 50))] * 2,
    ]
    extra_columns = "row int, group int, fingerprint int, id_hash int, `a.b` int"
    return frame(
        f"doc_id bigint, text string, {extra_columns}",
        [(*row, 1, 2, 3, None, 5) for row in rows],
    )


def test_grouping_handles_edge_cases_and_duplicates(odd_docs):
    expected = [(1, 1), (2, 1), (3, 1), (9, 8), (8, 8), (None, 8), (6, 6), (6, 6)]
    groups = near_duplicate_groups(odd_docs).select("doc_id", "component_id")
    assert_rows(groups, expected + [(5, 5)] * 3 + [(None, None)] * 2)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_rows(
        deduplicated_df.drop("text"),
        [(n, 1, 2, 3, None, 5) for n in (1, 8, 5, 6, 6, None)],
    )


def test_handles_empty_input(odd_docs):
    assert near_duplicate_groups(odd_docs.limit(0)).collect() == []
    assert drop_near_duplicates(odd_docs.limit(0)).collect() == []


def test_query_matches_brute_force(spark, frame, sample, tmp_path):
    docs = [(doc["doc_id"], doc["text"]) for doc in sample("documents")]
    docs += [
        (-1 - doc_id, f"{text} and a made-up ending") for doc_id, text in docs[:200]
    ]
    frame("doc_id bigint, text string", docs).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    fingerprints = {doc_id: compute_reference_simhash(text) for doc_id, text in docs}
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )
    assert any(
        fingerprints[doc_id] != fingerprints[root]
        for doc_id, root in components.items()
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in components.items()
    ]
    assert_rows(queries.simhash_groups(spark, str(tmp_path)), expected)
