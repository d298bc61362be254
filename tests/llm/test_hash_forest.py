"""Tests that hash forest nearest-neighbour search has high recall against brute-force search."""

import math

import numpy as np
import pytest

from quotelens.llm import queries
from quotelens.llm.hash_forest import HashForest, VectorIndex
from tests.support import assert_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(result_df, vectors, query_ids, k):
    """Assert that scores and ranks are correct and return recall@k against exact cosine search."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows, n_hits = sorted(result_df.collect()), 0
    assert [row[:2] for row in rows] == [
        (q, rank + 1) for q in query_ids for rank in range(k)
    ]
    for i, query_id in enumerate(query_ids):
        top_k, cosines = rows[i * k :][:k], unit_vectors @ unit_vectors[query_id]
        cosines[query_id] = -np.inf
        assert [row.score for row in top_k] == pytest.approx(
            [cosines[row.vec_id] for row in top_k]
        )
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        n_hits += len({row.vec_id for row in top_k} & set(np.argsort(-cosines)[:k]))
    return n_hits / len(rows)


def test_ascend_yields_rows_by_longest_common_prefix():
    vectors = np.random.default_rng(0).standard_normal((300, 8))
    forest = HashForest(vectors[1:], n_trees=5, seed=1)
    query_key, *keys = forest.keys(vectors)
    suffix_lengths = np.array(
        [int((key ^ query_key).min()).bit_length() for key in keys]
    )
    levels = [rows.tolist() for rows in forest.ascend(query_key) if len(rows)]
    assert levels == [
        np.flatnonzero(suffix_lengths == n).tolist() for n in np.unique(suffix_lengths)
    ]


def test_ascend_yields_same_cluster_neighbours_first():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.standard_normal((200, 32)), 10, axis=0)
    vectors += 0.1 * rng.standard_normal(vectors.shape)
    forest = HashForest(vectors, n_trees=16, seed=0)
    candidates = np.concatenate(list(forest.ascend(forest.keys(vectors[:1])[0])))
    assert set(candidates[:10]) == set(range(10))


@pytest.mark.parametrize("n_centres", [30, 3000])
def test_recall_across_multiple_shards_and_blocks(frame, n_centres):
    rng = np.random.default_rng(n_centres)
    vectors = rng.standard_normal((n_centres, 24))[np.arange(3000) % n_centres]
    vectors += 0.4 * rng.standard_normal(vectors.shape)
    vectors_df = frame(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index = VectorIndex.build(vectors_df, shard_rows=900)
    result_df = index.search(
        vectors_df.filter("vec_id % 3 = 0"), 5, calibration_queries=100
    )
    assert 0.93 <= compute_recall(result_df, vectors, range(0, 3000, 3), 5)


def test_handles_invalid_vectors_ties_duplicates_and_column_name_collisions(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(0, [1.0, 0.0]), (7, [2.0, 0.0]), (3, [1e300, 0.0]), (3, [1e300, 0.0])]
    rows += [
        (4, [0.0, 1e-300]),
        (5, [-1.0, 0.0]),
        (6, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += enumerate(invalid_vectors, start=10)
    vectors_df = frame(
        f"{VECTORS_SCHEMA}, id int, shard int, score int",
        [(*row, 1, None, 3) for row in rows],
    )
    result_df = VectorIndex.build(vectors_df).search(
        vectors_df.filter("vec_id NOT IN (3, 4, 5, 7)"), 5
    )
    assert_rows(
        result_df, [(0, 1, 3, 1.0), (0, 2, 7, 1.0), (0, 3, 4, 0.0), (0, 4, 5, -1.0)]
    )


def test_identical_vectors_are_ranked_by_id(frame):
    vectors_df = frame(
        VECTORS_SCHEMA, [(vec_id, [0.3, -1.7, 0.9] * 7) for vec_id in range(600)]
    )
    result_df = VectorIndex.build(vectors_df, shard_rows=200).search(
        vectors_df.filter("vec_id = 1"), 3
    )
    assert_rows(result_df.select("rank", "vec_id"), [(1, 0), (2, 2), (3, 3)])


def test_empty_table_returns_no_neighbours(frame):
    vectors_df = frame(VECTORS_SCHEMA, [])
    assert VectorIndex.build(vectors_df).search(vectors_df, 5).collect() == []


def test_nearest_embeddings_query_meets_recall_target(spark, medium_tables, sample):
    embeddings_by_id = {row["vec_id"]: row["embedding"] for row in sample("embeddings")}
    vectors = np.array(
        [embeddings_by_id[vec_id] for vec_id in range(len(embeddings_by_id))]
    )
    result_df = queries.nearest_embeddings(spark, medium_tables)
    assert compute_recall(result_df, vectors, range(0, len(vectors), 50), 5) >= 0.9
