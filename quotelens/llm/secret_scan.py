"""Detect credentials in text using regex patterns and tokenization efficiency.

A vocabulary trained on natural text encodes words in few tokens but needs nearly one per character
for a random string, which exposes keys of any format. Digests and identifiers also tokenize poorly
but are not secret, so they are filtered out first. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.llm.batches import map_texts
from quotelens.llm.vocabulary import SPLIT_PATTERN

PLACEHOLDER = "[REDACTED]"
MIN_RANDOM_LENGTH = 20

# With a 50,000-token vocabulary, base64 averages about 1.4 characters per token and English 4.
MAX_CHARS_PER_TOKEN = 2.0

# Patterns flagged regardless of tokenization: credential assignments, access keys and long hex.
_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f][0-9a-f]{15,}")

# Patterns that look random but are not secret: hex digests, integrity hashes and UUIDs.
_DIGEST = re.compile(r"(?:0x)?(?:[0-9a-f]+|[0-9A-F]+)")
_DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
_INTEGRITY_HASH = re.compile(r"sha(?:1|256|384|512)-")
_UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")

# An identifier or path segment: a single-case or camelCase word with an optional numeric suffix.
_NAME_PART = re.compile(r"(?:[a-z]++|[A-Z]+)?(?:[A-Z][a-z]++)*+[0-9]*+")
_SEPARATOR = re.compile(r"[_/+-]")


class Span(NamedTuple):
    """A detected secret. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class SecretScanner:
    """Detects four kinds of secret spans, each matched independently.

    - ``assign``: a name such as ``password`` and its assigned value of 12 or more characters.
    - ``access``: an ``AKIA`` access key of 18 or more characters.
    - ``hex``: 16 or more lowercase hex digits.
    - ``random``: ``min_length`` or more base64 characters with fewer than ``max_chars_per_token``
      characters per token, excluding digests, UUIDs, identifiers and plain words.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        min_length: int = MIN_RANDOM_LENGTH,
        max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
    ):
        self._vocabulary = tiktoken.Encoding(
            "secret-scan",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=dict(ranks),
            special_tokens={},
        )
        self._candidate = re.compile(
            rf"(?<![\w+/-])[\w+/-]{{{min_length},}}={{0,2}}", re.ASCII
        )
        self._max_chars_per_token = max_chars_per_token

    def spans(self, text: str) -> list[Span]:
        """Return all findings, sorted by start offset and then by kind in the order listed above."""
        assignments = _ASSIGNMENT.finditer(text) if "=" in text or ":" in text else ()
        matches = {
            "assign": (
                match for match in assignments if len(match[2]) >= _MIN_ASSIGNED_LENGTH
            ),
            "access": _ACCESS_KEY.finditer(text),
            "hex": _HEX.finditer(text),
            "random": filter(self._is_random, self._candidate.finditer(text)),
        }
        findings = [
            Span(kind, *match.span()) for kind in matches for match in matches[kind]
        ]
        return sorted(findings, key=lambda span: span.start)

    def chars_per_token(self, candidate: str, window: int = 512) -> float:
        """Return the mean characters per token, encoding in windows to keep the runtime linear."""
        parts = (
            candidate[start : start + window]
            for start in range(0, len(candidate), window)
        )
        return len(candidate) / sum(
            len(self._vocabulary.encode_ordinary(part)) for part in parts
        )

    def _is_random(self, candidate: re.Match) -> bool:
        if _is_non_secret(candidate[0].rstrip("=")):
            return False
        return self.chars_per_token(candidate[0]) < self._max_chars_per_token


def with_secret_spans(
    docs: DataFrame, scanner: SecretScanner, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``secret_spans`` with the ``kind, start, end`` findings for each full text.

    Null or empty text has no findings. All rows are preserved, including duplicates.
    """
    spans = map_texts(
        docs, text_col, scanner.spans, "array<struct<kind:string,start:int,end:int>>"
    )
    return docs.withColumn("secret_spans", spans)


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    text_col: str = "text",
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each detected secret with ``placeholder``, merging overlapping spans.

    Texts with no findings (including nulls) and all other columns are unchanged.
    """

    def redact(text: str) -> str | None:
        parts, position = [], 0
        for span in scanner.spans(text):
            if span.start >= position:
                parts += [text[position : span.start], placeholder]
            position = max(position, span.end)
        return "".join([*parts, text[position:]]) if parts else None

    return docs.withColumn(
        text_col, F.coalesce(map_texts(docs, text_col, redact, "string"), text_col)
    )


def _is_non_secret(candidate: str) -> bool:
    """Return whether a string consists only of digests, UUIDs, words and numbers."""
    if _INTEGRITY_HASH.match(candidate):
        return True
    parts = _SEPARATOR.split(_UUID.sub("-", candidate))
    return all(_NAME_PART.fullmatch(part) or _is_digest(part) for part in parts)


def _is_digest(part: str) -> bool:
    return len(part.removeprefix("0x")) in _DIGEST_LENGTHS and bool(
        _DIGEST.fullmatch(part)
    )
