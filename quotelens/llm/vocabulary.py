"""Read tokenizer files and cache encodings so each word is tokenized once per partition."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from quotelens.llm.batches import split_bytes, flatten_bytes, concat_lists

FOLDER_SETTING = "TOKENIZER_DIR"
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

# Pre-tokenization pattern that byte-level BPE uses to split text before applying merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_LISTS = pa.list_(pa.int32())
CACHE_BYTES = 32 * 2**20

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[FOLDER_SETTING], name)


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a tiktoken rank file into a token-to-rank mapping. Ranks are also the token ids."""
    lines = Path(path or tokenizer_path(RANK_FILE)).read_bytes().splitlines()
    entries = (line.split() for line in lines if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class WordCache:
    """Encodes texts word by word, caching up to ``max_bytes`` of words and their token ids.

    Texts are split only where a ``SPLIT_PATTERN`` match must end, so the result is the same as
    encoding the full text for any tokenizer that uses this pattern.
    """

    def __init__(
        self, encode: Callable[[list[str]], pa.ListArray], max_bytes: int = CACHE_BYTES
    ):
        self._encode_words = encode
        self._max_bytes = max_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        data, offsets = flatten_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        n_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, split_bytes(data, boundaries)]
        ).dictionary_encode()
        new_words = encoded.dictionary[n_cached:].cast(pa.string()).to_pylist()
        self._words = encoded.dictionary
        if new_words:
            self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        return concat_lists(
            self._ids.take(encoded.indices[n_cached:]),
            np.searchsorted(boundaries, offsets),
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array([], ID_LISTS)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find boundaries before each word's leading space and between a letter and ASCII non-letter."""
    starts_word = data > ord(" ")
    for lead_byte in _SPACE_LEAD_BYTES:
        starts_word &= data != lead_byte
    lower = data | 0x20
    is_letter = (lower >= ord("a")) & (lower <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & starts_word[1:]
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
