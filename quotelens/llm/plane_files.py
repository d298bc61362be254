"""Binary format for token shards: blocks of ids, split into byte planes and compressed.

    magic | compressed planes | chunk index | documents | trailer

All numbers are little-endian. A chunk holds ``block_ids`` consecutive ids; the last may hold fewer.
Plane 0 holds the least significant byte of every id, plane 1 the next, and so on. Each plane is one
zstandard frame, because high bytes vary little and compress much better separately. The chunk
index stores each plane's file offset and the final end offset, allowing random access to any range.
"""

from __future__ import annotations

import os
import struct
from typing import BinaryIO

import numpy as np
import zstandard

MAGIC = b"QLPLANE1"
N_PLANES = 4
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

# Trailer fields: chunk index offset, ids per block, chunk count and document count.
_TRAILER_FORMAT = "<4Q"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)


class ShardWriter:
    """Appends documents to an open file, buffering one block, the chunk index and document table."""

    def __init__(self, file: BinaryIO, block_ids: int, level: int = 1):
        self._file = file
        self._block_ids = block_ids
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = np.empty(0, "<u4")
        self._offsets = [file.write(MAGIC)]
        self._documents: list[np.ndarray] = []
        self.n_docs = self.n_tokens = 0

    def append(self, documents: np.ndarray, token_ids: np.ndarray) -> None:
        """Append ``DOCUMENT_DTYPE`` records and their concatenated token ids."""
        self._documents.append(documents)
        self.n_docs += len(documents)
        self.n_tokens += len(token_ids)
        self._pending = np.concatenate([self._pending, token_ids.astype("<u4")])
        while len(self._pending) >= self._block_ids:
            self._write_chunk()

    def finish(self) -> None:
        """Flush the last chunk and write the footer metadata, which is required to read the file."""
        if len(self._pending):
            self._write_chunk()
        self._file.write(np.array(self._offsets, "<u8").tobytes())
        for documents in self._documents:
            self._file.write(documents.tobytes())
        n_chunks = len(self._offsets) // N_PLANES
        trailer = (self._offsets[-1], self._block_ids, n_chunks, self.n_docs)
        self._file.write(struct.pack(_TRAILER_FORMAT, *trailer))

    def _write_chunk(self) -> None:
        block, self._pending = np.split(self._pending, [self._block_ids])
        for plane in block.view(np.uint8).reshape(-1, N_PLANES).T:
            bytes_written = self._file.write(
                self._compressor.compress(np.ascontiguousarray(plane))
            )
            self._offsets.append(self._offsets[-1] + bytes_written)


class ShardReader:
    """Random-access reader for an open shard. ``documents`` lists its documents in storage order."""

    def __init__(self, file: BinaryIO):
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError("this file is not a token shard")
        file.seek(-_TRAILER_BYTES, os.SEEK_END)
        trailer = struct.unpack(_TRAILER_FORMAT, file.read(_TRAILER_BYTES))
        index_offset, self.block_ids, n_chunks, n_docs = trailer
        file.seek(index_offset)
        self._offsets = np.frombuffer(
            file.read(8 * (n_chunks * N_PLANES + 1)), "<u8"
        ).tolist()
        self.documents = np.frombuffer(
            file.read(n_docs * DOCUMENT_DTYPE.itemsize), DOCUMENT_DTYPE
        )
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``, decompressing only their chunks."""
        first_chunk, offset = divmod(start, self.block_ids)
        chunks = map(self._read_chunk, range(first_chunk, -(-stop // self.block_ids)))
        return np.concatenate([np.empty(0, "<u4"), *chunks])[offset:][: stop - start]

    def _read_chunk(self, chunk_id: int) -> np.ndarray:
        offsets = self._offsets[chunk_id * N_PLANES :][: N_PLANES + 1]
        self._file.seek(offsets[0])
        compressed = np.frombuffer(self._file.read(offsets[-1] - offsets[0]), np.uint8)
        frames = np.split(compressed, np.subtract(offsets[1:-1], offsets[0]))
        planes = [
            np.frombuffer(self._decompressor.decompress(frame), np.uint8)
            for frame in frames
        ]
        return np.column_stack(planes).view("<u4").ravel()
