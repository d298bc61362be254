"""Extract JSON from free-form model replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker that the prompt tells the model to return for an empty result ("no data found").
NO_DATA = "Данные не найдены"

# Markdown code fence that wraps the JSON in the prompt's examples.
FENCE_OPEN = "```json\n"
FENCE_CLOSE = "\n```"


def contains_no_data_marker(reply: Column) -> Column:
    """Return whether the reply contains the no-data marker, even alongside valid JSON."""
    return reply.contains(NO_DATA)


def extract_fenced_json(reply: Column) -> Column:
    """Extract the body of the first fenced JSON block, or null if it is missing or unclosed."""
    fence_start = F.instr(reply, FENCE_OPEN)
    remainder = F.substr(reply, fence_start + len(FENCE_OPEN))
    is_fenced = reply.contains(FENCE_OPEN) & remainder.contains(FENCE_CLOSE)
    return F.when(is_fenced, F.substring_index(remainder, FENCE_CLOSE, 1))


def extract_bracket_span(reply: Column) -> Column:
    """Extract the text from the first '[' through the last ']' on the first line with a ']'.

    Return null if the brackets are missing or out of order.
    """
    prefix = F.regexp_extract(reply, r"\A[^\]]*+[^\n]*\]", 0)
    return F.get(F.regexp_extract_all(prefix, F.lit(r"(?s)\[.*"), 0), 0)
