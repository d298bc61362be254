"""Hamming-distance self-join of 64-bit fingerprints, using a Gray-order hierarchical index.

Neighbours in Gray order share most of their leading bits. The sorted fingerprints form the leaves
of a tree in which each node stores two bitmasks: the bits that are one in all of its descendants,
and those that are zero in all. Conflicting bits between two nodes give a lower bound on the
distance of every pair below them. The bound never decreases with depth, so a pair of subtrees is
pruned as soon as it exceeds the threshold (Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce", 2015).

Fingerprints within distance d match in at least one of d + 1 blocks. Each block has its own tree,
with that block rotated to the front, where any mismatch prunes the pair. The search is exact.

The trees are range-partitioned and split into fixed-size pages, regardless of data skew. Levels
above the pages are DataFrames traversed by joins; levels within a page are task-local arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.sources.scratch import stage

PAGE_SIZE = 8192

_BITS = 64
_FANOUT = 32
_PAIRS_PER_STEP = 2**16


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return ``source, target`` edges connecting ``fingerprint`` values within ``max_distance``.

    Each task reduces its matches to a spanning forest. This preserves the connected components,
    while a dense cluster yields about one edge per member and page instead of one per pair.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"the distance must be from 0 to {_BITS - 1} bits")
    pages = stage(_build_pages(fingerprints, max_distance, page_size), "pages")
    pairs = _find_candidate_page_pairs(pages, max_distance)
    for side in ("left", "right"):
        codes = pages.select("tree", "page", "codes").toDF(
            "tree", side, f"{side}_codes"
        )
        pairs = pairs.join(codes, ["tree", side])
    # Pages are small but slow to search, so fix the partition count to prevent AQE coalescing.
    n_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.repartition(n_partitions, "tree", "left", "right").mapInArrow(
        partial(_find_page_edges, max_distance), "source bigint, target bigint"
    )


def _block_bits(max_distance: int) -> int:
    return _BITS // (max_distance + 1)


def _build_pages(
    fingerprints: DataFrame, max_distance: int, page_size: int
) -> DataFrame:
    shifts = [tree * _block_bits(max_distance) for tree in range(max_distance + 1)]
    rotations = [
        F.shiftleft("fingerprint", n).bitwiseOR(
            F.shiftrightunsigned("fingerprint", -n % _BITS)
        )
        for n in shifts
    ]
    codes = fingerprints.select("fingerprint").distinct()
    codes = codes.select(F.posexplode(F.array(*rotations)).alias("tree", "code"))

    # The Gray rank is the prefix XOR of the code, starting from the most significant bit.
    rank = F.col("rank")
    ranked = codes.withColumn("rank", F.col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
        )
    ordered = ranked.repartitionByRange("tree", "rank").sortWithinPartitions(
        "tree", "rank"
    )

    # The lower 33 bits of this id are the row number within the partition.
    position = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    page = F.struct(
        F.spark_partition_id().alias("range"),
        F.floor(position / page_size).alias("number"),
    )
    return (
        ordered.withColumn("page", page)
        .groupBy("tree", "page")
        .agg(
            F.bit_and("code").alias("ones"),
            F.bitwise_not(F.bit_or("code")).alias("zeros"),
            F.sort_array(F.collect_list(F.struct("rank", "code")))["code"].alias(
                "codes"
            ),
        )
    )


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return ``tree, left, right`` page pairs that may contain a match, including self-pairs."""
    max_partition_id, max_page_number = pages.agg(
        F.max("page.range"), F.max("page.number")
    ).first()
    pages_per_partition = (max_page_number or 0) + 1
    node = F.col("page.range").cast("bigint") * pages_per_partition + F.col(
        "page.number"
    )
    parent = F.floor(F.col("node") / _FANOUT)

    levels = [pages.select("tree", node.alias("node"), "ones", "zeros", "page")]
    while _FANOUT ** len(levels) < ((max_partition_id or 0) + 1) * pages_per_partition:
        shared_bits = [
            F.bit_and(mask_col).alias(mask_col) for mask_col in ("ones", "zeros")
        ]
        levels.append(
            levels[-1].groupBy("tree", parent.alias("node")).agg(*shared_bits)
        )

    root = F.struct(F.lit(0).alias("node"))
    pairs = pages.select("tree").distinct().withColumns({"left": root, "right": root})
    for level in reversed(levels):
        children = level.select(
            "tree", parent.alias("parent"), F.struct("*").alias("child")
        )
        for side in ("left", "right"):
            parent_pairs = pairs.withColumn("parent", F.col(f"{side}.node")).drop(side)
            pairs = parent_pairs.join(children, ["tree", "parent"]).withColumnRenamed(
                "child", side
            )
        in_order = F.col("left.node") <= F.col("right.node")
        pairs = pairs.filter(
            in_order & _is_candidate_pair(F.col("left"), F.col("right"), max_distance)
        )
    return pairs.select("tree", "left.page", "right.page").toDF("tree", "left", "right")


def _is_candidate_pair(left: Column, right: Column, max_distance: int) -> Column:
    diff_bits = (left["ones"].bitwiseAND(right["zeros"])).bitwiseOR(
        left["zeros"].bitwiseAND(right["ones"])
    )
    block_diff_bits = F.shiftrightunsigned(diff_bits, _BITS - _block_bits(max_distance))
    return (block_diff_bits == 0) & (F.bit_count(diff_bits) <= max_distance)


def _find_page_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in batch.to_struct_array():
            left = pair["left_codes"].values.to_numpy().view(np.uint64)
            right = pair["right_codes"].values.to_numpy().view(np.uint64)
            is_same_page = pair["left"] == pair["right"]
            codes = left if is_same_page else np.concatenate([left, right])
            roots = np.arange(len(codes))
            for left_idx, right_idx in _find_near_leaf_pairs(
                left, right, is_same_page, max_distance
            ):
                _union_sets(roots, left_idx, right_idx + len(codes) - len(right))

            shift = pair["tree"].as_py() * _block_bits(max_distance)
            fingerprints = (codes >> shift | codes << -shift % _BITS).view(np.int64)
            non_roots = np.flatnonzero(roots != np.arange(len(codes)))
            yield pa.record_batch(
                {
                    "source": fingerprints[non_roots],
                    "target": fingerprints[roots[non_roots]],
                }
            )


def _build_tree_levels(codes: np.ndarray, depth: int) -> list[np.ndarray]:
    """Build the ones and zeros bitmasks for each level of a page's binary tree, leaves first."""
    # Padding sets every bit in both masks, so it affects no parent and matches no leaf.
    leaves = np.full((2, 2**depth), 2**_BITS - 1, np.uint64)
    leaves[:, : len(codes)] = codes, ~codes
    levels = [leaves]
    for _ in range(depth):
        levels.append(levels[-1][:, ::2] & levels[-1][:, 1::2])
    return levels


def _find_near_leaf_pairs(
    left: np.ndarray, right: np.ndarray, is_same_page: bool, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search two pages depth-first, yielding the indices of matching pairs in bounded chunks."""
    depth = (max(len(left), len(right)) - 1).bit_length()
    left_levels = _build_tree_levels(left, depth)
    right_levels = _build_tree_levels(right, depth)
    stack = [(depth, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        (ones_a, zeros_a), (ones_b, zeros_b) = left_levels[level], right_levels[level]
        diff_bits = ones_a[a] & zeros_b[b] | zeros_a[a] & ones_b[b]
        is_candidate = diff_bits >> (_BITS - _block_bits(max_distance)) == 0
        is_candidate &= np.bitwise_count(diff_bits) <= max_distance
        if is_same_page:
            is_candidate &= a <= b
        a, b = a[is_candidate], b[is_candidate]
        if level == 0:
            yield a, b
            continue
        a = (2 * a[:, None] + [0, 0, 1, 1]).ravel()
        b = (2 * b[:, None] + [0, 1, 0, 1]).ravel()
        for start in range(0, len(a), _PAIRS_PER_STEP):
            chunk = slice(start, start + _PAIRS_PER_STEP)
            stack.append((level - 1, a[chunk], b[chunk]))


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each pair's sets in place; ``roots`` maps each element to its set's smallest member."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents
