"""Approximate nearest-neighbour search by cosine similarity, using an LSH forest.

Each tree hashes every vector to a random-hyperplane signature and stores the signatures in a
sorted array, so a prefix lookup is a range scan. A query starts at its longest matching prefix.
The prefix is then shortened one bit at a time across all trees until there are enough candidates,
which are ranked by exact cosine similarity (Bawa, Condie and Ganesan, "LSH Forest", 2005).

Vectors are sharded by the hash of their id, so duplicate vectors do not cause skew. A task
searches a tile (one shard and one block of queries), and only its top-k results are merged. It
rebuilds the shard's forest from the seed, as the forest is larger than the vectors and cheap to
compute.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelens.llm.batches import lengths_to_offsets
from quotelens.sources.scratch import stage

N_TREES = 64
HASH_BITS = 32
TARGET_RECALL = 0.97
CALIBRATION_QUERIES = 256

# Target vectors per shard or query block, reduced if they would exceed SHARD_COMPONENTS values.
SHARD_ROWS = 16_384
SHARD_COMPONENTS = 2**22

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double, effort double"


class HashForest:
    """LSH forest over one shard, stored as one sorted array of keys prefixed by tree index."""

    def __init__(self, vectors: np.ndarray, n_trees: int, seed: int):
        shape = (n_trees, vectors.shape[1], HASH_BITS)
        self._planes = np.random.default_rng(seed).standard_normal(shape)
        self._size = len(vectors)
        keys = self.keys(vectors).ravel()
        order = np.argsort(keys)
        self._sorted = keys[order]
        self._rows = (order // n_trees).astype(np.int32)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the hash key of each vector in each tree."""
        hashes = [
            np.packbits(vectors @ planes > 0, axis=1).view(">u4")
            for planes in self._planes
        ]
        return np.hstack(hashes).astype(np.int64) | np.arange(len(hashes)) << HASH_BITS

    def ascend(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the new rows matched by each shorter prefix of ``keys``, until all are visited."""
        low = high = np.searchsorted(self._sorted, keys)
        adjacent_keys = self._sorted.take([low - 1, low], mode="clip")
        unmatched_bits = int((adjacent_keys ^ keys).min()).bit_length()
        is_unseen = np.ones(self._size, bool)
        for shift in range(unmatched_bits, HASH_BITS + 1):
            min_keys = keys >> shift << shift
            new_low, new_high = np.searchsorted(
                self._sorted, [min_keys, min_keys + (1 << shift)]
            )
            was_unseen = is_unseen.copy()
            for starts, stops in ((new_low, low), (high, new_high)):
                is_unseen[self._rows[_concat_ranges(starts, stops)]] = False
            low, high = new_low, new_high
            yield np.flatnonzero(was_unseen != is_unseen)
            if not is_unseen.any():
                return


@dataclass(frozen=True)
class VectorIndex:
    """Nearest-neighbour index over the valid vectors of a DataFrame.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. A query is only compared with vectors of the same dimension. Other columns are ignored.
    """

    vectors: DataFrame
    n_shards: int
    shard_rows: int
    id_col: str
    vector_col: str
    n_trees: int
    seed: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        n_trees: int = N_TREES,
        shard_rows: int = SHARD_ROWS,
        seed: int = 0,
    ) -> VectorIndex:
        vectors = stage(_filter_valid_vectors(df, id_col, vector_col), "vectors")
        n_vectors, max_dim = vectors.agg(F.count("*"), F.max("length")).first()
        shard_rows = min(shard_rows, math.ceil(SHARD_COMPONENTS / (max_dim or 1)))
        n_shards = max(math.ceil(n_vectors / shard_rows), 1)
        return cls(vectors, n_shards, shard_rows, id_col, vector_col, n_trees, seed)

    def search(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = TARGET_RECALL,
        calibration_queries: int = CALIBRATION_QUERIES,
    ) -> DataFrame:
        """Return up to ``k`` approximate neighbours per query as ``query_id, rank, vec_id, score``.

        ``queries`` must have the index's id and vector columns. A query never matches its own id.
        The score is the cosine similarity in double precision; ties are broken by the smaller id.

        The search effort is calibrated by running an exact search for up to ``calibration_queries``
        queries, then choosing the fraction of each shard that must be scanned to reach
        ``target_recall`` on that sample. The more clustered the data, the smaller the fraction.
        """
        queries = stage(
            _filter_valid_vectors(queries, self.id_col, self.vector_col), "queries"
        )
        sample = queries.orderBy(F.xxhash64("id"), "id").limit(calibration_queries)
        exact_hits = self._nearest(stage(sample, "sample"), k, effort=1.0)
        efforts = [row.effort for row in exact_hits.select("effort").collect()] or [1.0]
        effort = float(np.quantile(efforts, target_recall, method="higher"))
        return self._nearest(queries, k, effort).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _nearest(self, queries: DataFrame, k: int, effort: float) -> DataFrame:
        n_blocks = max(math.ceil(queries.count() / self.shard_rows), 1)
        n_trees, seed = self.n_trees, self.seed

        def search_tile(tile: pa.Table) -> pa.Table:
            return _search_tile(tile, k, effort, n_trees, seed)

        shards = self.vectors.withColumns(
            {
                "is_query": F.lit(False),
                "shard": _hash_bucket(self.n_shards),
                "block": _explode_buckets(n_blocks),
            }
        )
        blocks = queries.withColumns(
            {
                "is_query": F.lit(True),
                "shard": _explode_buckets(self.n_shards),
                "block": _hash_bucket(n_blocks),
            }
        )
        tile_cols = ["length", "shard", "block"]
        # Tiles are small but slow to search, so fix the partition count to prevent AQE coalescing.
        n_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        tiles = (
            shards.unionByName(blocks)
            .repartition(n_partitions, *tile_cols)
            .groupBy(*tile_cols)
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        hits = tiles.applyInArrow(search_tile, _HITS_SCHEMA)
        ranked = hits.withColumn("rank", F.row_number().over(rank_window))
        return ranked.filter(F.col("rank") <= k)


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
    )
    deduplicated = (
        vectors.filter(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))
    )
    return deduplicated.withColumn("length", F.size("vector"))


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the indices of all ``[start, stop)`` ranges."""
    offsets = lengths_to_offsets(stops - starts)
    return np.repeat(starts - offsets[:-1], stops - starts) + np.arange(offsets[-1])


def _as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ids, vectors and norms, scaling losslessly by a power of two to avoid overflow."""
    values = table["vector"].combine_chunks().flatten().cast(pa.float64()).to_numpy()
    vectors = values.reshape(len(table), -1)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return (
        table["id"].to_numpy(),
        vectors,
        np.sqrt(np.einsum("ij,ij->i", vectors, vectors)),
    )


def _search_tile(
    tile: pa.Table, k: int, effort: float, n_trees: int, seed: int
) -> pa.Table:
    """Return each query's top ``k`` hits in one shard.

    A hit's ``effort`` is the fraction of the shard scanned before it was found.
    """
    is_query = tile["is_query"].to_numpy()
    hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0))]
    if is_query.any() and not is_query.all():
        ids, vectors, norms = _as_matrix(tile.filter(~is_query))
        query_ids, queries, query_norms = _as_matrix(tile.filter(is_query))
        forest = HashForest(vectors, n_trees, seed)
        query_keys = forest.keys(queries)
        for query_id, query, norm, keys in zip(
            query_ids, queries, query_norms, query_keys
        ):
            row_batches, n_seen = [], [0]
            for new_rows in forest.ascend(keys):
                row_batches.append(new_rows[ids[new_rows] != query_id])
                n_seen.append(n_seen[-1] + len(row_batches[-1]))
                if n_seen[-1] >= k and n_seen[-1] / len(ids) > effort:
                    break
            rows = np.concatenate(row_batches)
            efforts = np.repeat(n_seen[:-1], np.diff(n_seen)) / len(ids)
            # Unlike a matrix product, einsum gives identical rows exactly equal sums.
            scores = np.einsum("ij,j->i", vectors[rows], query) / (norms[rows] * norm)
            vec_ids = ids[rows]
            top = _top_k_indices(scores, vec_ids, k)
            hits.append(
                (np.full(len(top), query_id), vec_ids[top], scores[top], efforts[top])
            )
    columns = [np.concatenate(column) for column in zip(*hits)]
    return pa.table(columns, ["query_id", "vec_id", "score", "effort"])


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    candidates = np.flatnonzero(scores >= threshold)
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]
