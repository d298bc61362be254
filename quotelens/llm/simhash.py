"""Near-duplicate detection and removal using SimHash fingerprints.

Texts are read once to compute fingerprints and are not shuffled for the search. Fingerprints are
deduplicated before the search, and document pairs are never generated.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quotelens.llm.batches import map_texts
from quotelens.llm.gray_index import find_spanning_edges
from quotelens.operators.graphs import connected_components
from quotelens.operators.joins import join_skewed, filter_by_keys
from quotelens.sources.scratch import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bits set in more than half of the shingles' XXH64 hashes, as a signed integer.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle
    is counted. A text shorter than one shingle is a single shingle; one with no words returns zero.
    """
    words = text.encode().lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row, ignoring other columns.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    minimum id in the row's connected component. Null and empty texts have fingerprint zero and are
    linked normally. Duplicate rows are preserved. Rows with null ids are also linked;
    ``component_id`` is null only if every id in the component is null.
    """
    fingerprints = docs.select(
        F.col(id_col).alias("doc_id"),
        _simhash_fingerprint(docs, text_col, shingle_words),
    )
    grouped = _with_component(fingerprints, max_distance)
    min_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return join_skewed(grouped, min_ids, ["group"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    The row with the minimum id is kept, with nulls last. Ties, including duplicate rows, are
    broken deterministically by row content.
    """
    keys = ["id_hash", "text_hash"]
    hashes = [
        F.xxhash64(column).alias(key) for column, key in zip((id_col, text_col), keys)
    ]
    fingerprints = docs.select(
        F.col(id_col).alias("doc_id"),
        *hashes,
        _simhash_fingerprint(docs, text_col, shingle_words),
    )
    candidates = (
        _with_component(fingerprints, max_distance)
        .groupBy("group", "doc_id", *keys)
        .count()
    )
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", *keys, "count")
    first_per_group = candidates.groupBy("group").agg(F.min(sort_key).alias("first"))
    canonical_keys = stage(first_per_group.select("first.*"), "survivors")

    rows = docs.select(*hashes, F.struct("*").alias("row"))
    unique_rows = filter_by_keys(rows, canonical_keys.filter(F.col("count") == 1), keys)
    duplicates = filter_by_keys(rows, canonical_keys.filter(F.col("count") > 1), keys)
    deduped = duplicates.groupBy(*keys).agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unique_rows.unionByName(deduped).select("row.*")


def _simhash_fingerprint(docs: DataFrame, text_col: str, shingle_words: int) -> Column:
    hash_fn = partial(simhash, shingle_words=shingle_words)
    return map_texts(docs, text_col, hash_fn, "bigint").alias("fingerprint")


def _with_component(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``group``, the minimum fingerprint in each row's connected component."""
    fingerprints = stage(fingerprints, "fingerprints")
    components = connected_components(find_spanning_edges(fingerprints, max_distance))
    components = components.withColumnRenamed("node", "fingerprint")
    joined = join_skewed(fingerprints, components, ["fingerprint"], "left")
    return joined.select(
        *fingerprints.columns, F.coalesce("root", "fingerprint").alias("group")
    )
