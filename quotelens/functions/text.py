"""Name normalization, missing-value handling, transcript formatting and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder stored in the mart for an optional field that the call did not mention.
MISSING = "NONE"

WORD_CHARACTERS = r"\p{L}\p{Nd}"


def normalize_name(text: Column | str) -> Column:
    """Normalize a name for comparison: lowercase it and trim spaces (U+0020 only)."""
    return F.lower(F.trim(text))


def is_missing(text: Column | str) -> Column:
    """Return whether a model output field is null, blank or "none" (case-insensitive)."""
    # Lowercasing is expensive, and the length check alone rules out nearly every name.
    is_short = F.octet_length(F.trim(text)) <= len(MISSING)
    return F.coalesce(
        is_short & normalize_name(text).isin("", MISSING.lower()), F.lit(True)
    )


def fill_missing(text: Column) -> Column:
    """Replace missing values with the mart's ``MISSING`` placeholder."""
    return F.when(is_missing(text), MISSING).otherwise(text)


def is_present(text: Column) -> Column:
    """Return whether a stored mart field has a value other than null, '' or ``MISSING``."""
    return text.isNotNull() & ~text.isin("", MISSING)


def format_speaker_line(speaker: Column | str, text: Column | str) -> Column:
    """Format a transcript line as ``speaker: text``; return null if either part is null."""
    return F.concat(speaker, F.lit(": "), text)


def is_client(speaker: Column | str) -> Column:
    """Return whether the speaker is the client, ignoring the recorder's inconsistent casing."""
    return F.upper(speaker) == "CLIENT"


def extract_words(text: Column | str) -> Column:
    """Extract sequences of Unicode letters and digits, in order of appearance."""
    return F.regexp_extract_all(text, F.lit(f"[{WORD_CHARACTERS}]+"), 0)


def terms(text: Column | str) -> Column:
    """Tokenize text into lowercase words, percent signs and question marks for ML features."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+|[%?]"), 0)
