"""Recovering records from replies with malformed JSON."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.functions.replies import FENCE_CLOSE, FENCE_OPEN
from quotelens.operators.replies import parse_replies

_SALVAGE_COLUMNS = ["n_elements", "n_objects", "salvaged"]
_SALVAGE_TYPE = "n_elements int, n_objects int, salvaged string"

_BEFORE_FIRST = re.compile(r"[ \t\r\n]*")
_BEFORE_NEXT = re.compile(r"[ \t\r\n]*,[ \t\r\n]*")


def salvage_replies(replies: DataFrame) -> DataFrame:
    """Return the unparsed replies, each with the valid prefix of its first array as ``salvaged``.

    ``n_elements`` and ``n_objects`` count what was recovered. A truncated element is dropped,
    never completed.
    """
    salvage_udf = F.pandas_udf(_salvage_batch, _SALVAGE_TYPE)
    unparsed = parse_replies(replies).filter(F.col("status") == "unparsed")
    return unparsed.withColumn("_won", salvage_udf("reply")).select(
        *replies.columns, "_won.*"
    )


def repair_replies(replies: DataFrame) -> DataFrame:
    """Return all replies, replacing each unparsed one with a fenced array of recovered elements."""
    salvage_udf = F.pandas_udf(_salvage_batch, _SALVAGE_TYPE)
    is_unparsed = F.col("status") == "unparsed"
    reply = F.col("reply")
    salvaged = salvage_udf(F.when(is_unparsed, reply).otherwise(""))["salvaged"]
    repaired = F.when(
        is_unparsed, F.concat(F.lit(FENCE_OPEN), salvaged, F.lit(FENCE_CLOSE))
    )
    parsed = parse_replies(replies)
    return parsed.withColumn("reply", F.coalesce(repaired, reply)).select(
        replies.columns
    )


def _salvage_batch(replies: pd.Series) -> pd.DataFrame:
    # Spark's JSON parsers don't report the offset where they stopped, so this step runs in Python.
    decoder = json.JSONDecoder(
        parse_constant=_reject_json_constant, parse_int=str, parse_float=str
    )
    rows = []
    for reply in replies:
        elements = _parse_leading_elements(reply.partition("[")[2], decoder)
        n_objects = sum(element.startswith("{") for element in elements)
        rows.append((len(elements), n_objects, f"[{','.join(elements)}]"))
    return pd.DataFrame(rows, columns=_SALVAGE_COLUMNS)


def _parse_leading_elements(text: str, decoder: json.JSONDecoder) -> list[str]:
    elements = []
    separator = _BEFORE_FIRST.match(text)
    while separator:
        try:
            _, end = decoder.raw_decode(text, separator.end())
        except (ValueError, RecursionError):
            break
        elements.append(text[separator.end() : end])
        separator = _BEFORE_NEXT.match(text, end)
    return elements


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not standard JSON")
