"""Document fingerprints from Lempel-Ziv phrases, approximating compression-based similarity.

Two texts that compress well together share many dictionary phrases. A fingerprint holds the
smallest hashes of a text's phrase set (a bottom-k sketch), used to estimate Jaccard similarity
between sets (Raff and Nicholas, "An Alternative to NCD for Large Sequences", 2017).
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from quotelens.llm.batches import map_texts

SIGNATURE_SIZE = 128


def with_phrase_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Add or replace ``output_col`` with the ``size`` smallest 32-bit phrase hashes per full text.

    The result is an ascending ``array<int>``, shorter if the text has fewer phrases and empty for
    null or empty text. All rows are preserved, and identical texts get identical fingerprints.
    No shuffle is required.
    """
    signature = map_texts(
        docs, text_col, partial(_compute_signature, size=size), "array<int>"
    )
    return docs.withColumn(output_col, signature)


def estimate_jaccard_similarity(
    left: Column, right: Column, size: int = SIGNATURE_SIZE
) -> Column:
    """Return the fraction of the union's ``size`` smallest hashes that occur in both fingerprints.

    This is the exact Jaccard similarity if the texts have at most ``size`` distinct phrases
    combined. Two empty texts have similarity 1, and a null fingerprint yields null.
    """
    bottom_k = F.slice(F.sort_array(F.array_union(left, right)), 1, size)
    n_shared = F.array_size(F.array_intersect(bottom_k, F.array_intersect(left, right)))
    return F.when(left == right, 1.0).otherwise(
        F.try_divide(n_shared, F.array_size(bottom_k))
    )


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a string with eight lowercase hex digits per hash."""

    def format_hash(value: Column) -> Column:
        return F.lpad(F.hex(value.bitwiseAND(2**32 - 1)), 8, "0")

    return F.lower(F.array_join(F.transform(fingerprint, format_hash), ""))


def phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary by adding each shortest unseen substring, left to right."""
    dictionary: set[str] = set()
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def _compute_signature(text: str, size: int) -> np.ndarray:
    lz_phrases = phrases(text)
    hashes = np.fromiter(
        map(xxh32_intdigest, map(str.encode, lz_phrases)), np.uint32, len(lz_phrases)
    )
    sorted_hashes = np.sort(hashes.view(np.int32))
    is_first_occurrence = np.ones(len(sorted_hashes), bool)
    is_first_occurrence[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return sorted_hashes[is_first_occurrence][:size]
