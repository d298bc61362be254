"""Vectorized byte-level BPE encoding and decoding.

The pre-tokenized pieces of a batch are bucketed by length into padded matrices of token ids. Each
iteration merges the leftmost lowest-rank pair in every row, compacts the rows, and removes those
with nothing left to merge. No shuffle is needed; only the vocabulary is shipped to the workers.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from hashlib import sha256
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.llm.batches import (
    limit_arrow_batch_size,
    split_bytes,
    flatten_bytes,
    flatten_lists,
    concat_lists,
    lengths_to_offsets,
    text_or_empty,
)
from quotelens.llm.vocabulary import SPLIT_PATTERN, WordCache

# Sentinel used both as row padding and as the rank of an unmergeable pair.
_BLANK = np.iinfo(np.int32).max
_MATRIX_CELLS = 2**18

# Matrix merging is quadratic in row width, so wider pieces use an equivalent heap-based merge.
MAX_ROW_WIDTH = 2048


class ByteBpe:
    """Byte-level BPE tokenizer. As in tiktoken, a token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 2)
        pairs = {}
        for token, rank in ranks.items():
            tokens[rank] = token
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    pairs[ranks[token[:split]] << 32 | ranks[token[split:]]] = rank
        # The last entry of each lookup table is the fallback for an unknown id or pair.
        self._tokens = pa.array(tokens, pa.binary())
        self._pair_ranks = np.array([*pairs.values(), _BLANK], np.int32)
        self._pair_slots = pd.Index(list(pairs), dtype=np.int64)
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._pattern = regex.compile(SPLIT_PATTERN)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        splits = [self._pattern.findall(text) for text in texts]
        pieces = pa.array(list(chain.from_iterable(splits)), pa.binary())
        return concat_lists(
            self._encode_pieces(pieces), lengths_to_offsets(list(map(len, splits)))
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids, list_offsets = flatten_lists(id_lists)
        unknown_id = len(self._tokens) - 1
        ids = ids.fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, byte_offsets = flatten_bytes(self._tokens.take(ids))
        return split_bytes(data, byte_offsets[list_offsets])

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = self._byte_ids[data]

        vocab_ids = pc.index_in(pieces, value_set=self._tokens)
        is_token = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
        ids[np.repeat(is_token, lengths)] = _BLANK
        ids[starts[is_token]] = vocab_ids.drop_null().to_numpy()

        # Use the next power of two above the length, so that every row ends in padding.
        widths = np.where(is_token, 0, 2 ** np.frexp(lengths)[1].astype(np.int64))
        for width in np.unique(widths[(widths > 0) & (widths <= MAX_ROW_WIDTH)]):
            bucket = np.flatnonzero(widths == width)
            for rows in np.array_split(
                bucket, -(-len(bucket) * width // _MATRIX_CELLS)
            ):
                mask = np.arange(width) < lengths[rows, None]
                positions = (starts[rows, None] + np.arange(width))[mask]
                matrix = np.full(mask.shape, _BLANK, np.int32)
                matrix[mask] = ids[positions]
                ids[positions] = self._merge_rows(matrix)[mask]
        for row in np.flatnonzero(widths > MAX_ROW_WIDTH):
            span = slice(offsets[row], offsets[row + 1])
            ids[span] = self._merge_wide_row(ids[span])

        is_valid = ids != _BLANK
        list_offsets = pa.array(lengths_to_offsets(is_valid)[offsets], pa.int32())
        return pa.ListArray.from_arrays(list_offsets, ids[is_valid])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return self._pair_ranks[self._pair_slots.get_indexer(keys.ravel())].reshape(
            keys.shape
        )

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        merged = np.full_like(ids, _BLANK)
        rows = np.arange(len(ids))
        ranks = self._ranks(ids, np.roll(ids, -1, axis=1))
        while len(rows):
            width = ids.shape[1]
            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(rows)), pos]
            can_merge = min_ranks != _BLANK
            merged[rows[~can_merge], :width] = ids[~can_merge]

            keep_mask = can_merge[:, None] & (np.arange(width) != pos[:, None] + 1)
            rows = rows[can_merge]
            pos = pos[can_merge]
            min_ranks = min_ranks[can_merge]
            shape = (len(rows), width - 1)
            ids = ids[keep_mask].reshape(shape)
            ranks = ranks[keep_mask].reshape(shape)

            # At position 0, pos - 1 wraps to the last column, which is padding and never merges.
            row_idx = np.arange(len(rows))
            ids[row_idx, pos] = min_ranks
            ranks[row_idx, pos] = self._ranks(min_ranks, ids[row_idx, pos + 1])
            ranks[row_idx, pos - 1] = self._ranks(ids[row_idx, pos - 1], min_ranks)
        return merged

    def _merge_wide_row(self, row: np.ndarray) -> list[int]:
        ids = [*row.tolist(), _BLANK]
        ranks = [*self._ranks(row[:-1], row[1:]).tolist(), _BLANK, _BLANK]
        prev_pos = list(range(-1, len(row)))
        next_pos = [*range(1, len(ids)), 0]
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != _BLANK)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            ids[pos], ids[right], ranks[right] = rank, _BLANK, _BLANK
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                key = ids[left] << 32 | ids[next_pos[left]]
                ranks[left] = _BLANK
                if key in self._pair_slots:
                    ranks[left] = int(self._pair_ranks[self._pair_slots.get_loc(key)])
                    heapq.heappush(heap, (ranks[left], left))
        return ids[:-1]


def with_token_ids(
    docs: DataFrame, tokenizer: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids``, matching tiktoken's encoding of the full text without special tokens.

    Null or empty text yields an empty array. All rows are preserved, including duplicates, and
    an existing ``token_ids`` column is replaced.
    """
    limit_arrow_batch_size(docs.sparkSession)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(WordCache(tokenizer.encode).encode, batches)

    return docs.withColumn(
        "token_ids", F.arrow_udf(encode, "array<int>")(text_or_empty(text_col))
    )


def with_decoded(
    docs: DataFrame, tokenizer: ByteBpe, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded``, the bytes decoded from each row's token ids.

    The column is binary because a token sequence may end mid-character. Null lists, null ids and
    out-of-vocabulary ids, such as an end-of-text token, decode to empty bytes.
    """
    limit_arrow_batch_size(docs.sparkSession)

    def decode(id_lists: pa.Array) -> pa.Array:
        return tokenizer.decode(id_lists)

    return docs.withColumn("decoded", F.arrow_udf(decode, "binary")(ids_col))


def with_round_trip(
    docs: DataFrame, tokenizer: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``encoding``, a struct of ``token_ids, ids_sha256, decoded``.

    Combines ``with_token_ids`` and ``with_decoded`` in one UDF, for jobs that verify the encoding
    is lossless. The checksum is computed over the ids as little-endian unsigned 32-bit integers.
    """
    limit_arrow_batch_size(docs.sparkSession)

    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in map(WordCache(tokenizer.encode).encode, batches):
            ids, offsets = flatten_lists(id_lists)
            packed = ids.to_numpy().astype("<u4")
            checksums = [
                sha256(packed[start:end]).hexdigest()
                for start, end in pairwise(offsets)
            ]
            fields = [
                id_lists,
                pa.array(checksums, pa.string()),
                tokenizer.decode(id_lists),
            ]
            yield pa.StructArray.from_arrays(
                fields, ["token_ids", "ids_sha256", "decoded"]
            )

    schema = "struct<token_ids:array<int>,ids_sha256:string,decoded:binary>"
    return docs.withColumn(
        "encoding", F.arrow_udf(round_trip, schema)(text_or_empty(text_col))
    )
