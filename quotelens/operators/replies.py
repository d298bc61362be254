"""Parsing model replies into one row per record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.functions.replies import (
    extract_bracket_span,
    extract_fenced_json,
    contains_no_data_marker,
)
from quotelens.functions.variants import as_array, as_object, as_text
from quotelens.operators.picks import last_per_key
from quotelens.operators.strict_json import with_json
from quotelens.schemas import MART_COLUMNS, QUOTE_FIELDS

# Sort order for a call's logged replies; IDs are assigned on arrival and only break ties.
REPLY_ORDER = ("asked_at", "reply_id")


def deduplicate_replies(replies: DataFrame) -> DataFrame:
    """Return one row per ``reply_id``; rows that share an ID are exact duplicates."""
    return replies.distinct()


def successful_replies(replies: DataFrame) -> DataFrame:
    """Filter out failed model requests, which have a null ``reply``."""
    return replies.filter(F.isnotnull("reply"))


def replies_with_data(replies: DataFrame) -> DataFrame:
    """Return the distinct replies that may contain records, filtering before the shuffle."""
    return deduplicate_replies(replies.filter(~contains_no_data_marker(F.col("reply"))))


def latest_replies(replies: DataFrame) -> DataFrame:
    """Return the latest reply log row for each call."""
    return last_per_key(replies, ["dialog_id"], REPLY_ORDER)


def with_reply_value(replies: DataFrame, reply_col: str = "reply") -> DataFrame:
    """Add the reply's parsed JSON as ``value``, and ``is_fenced`` to flag a code fence source.

    The code fence is tried first. Any value there other than ``null`` is used, even an object or
    an empty array; otherwise parsing falls back to the bracket span.
    """
    fenced = with_json(
        replies, "_fenced", extract_fenced_json(F.col(reply_col))
    ).withColumn("is_fenced", F.isnotnull("_fenced") & ~F.is_variant_null("_fenced"))
    parsed = with_json(
        fenced,
        "_span",
        F.when(~F.col("is_fenced"), extract_bracket_span(F.col(reply_col))),
    )
    value = F.when(F.col("is_fenced"), F.col("_fenced")).otherwise(F.col("_span"))
    return parsed.withColumn("value", value).drop("_fenced", "_span")


def parse_replies(replies: DataFrame) -> DataFrame:
    """Add ``status``, ``parse_method``, ``n_records`` and the JSON ``elements`` of each reply.

    The status is 'model_error' for a null reply, 'no_data' if it contains the no-data marker, 'ok'
    for a non-empty array and 'unparsed' for anything else.
    """
    reply = F.col("reply")
    parse_input = replies.withColumn(
        "_reply", F.when(~contains_no_data_marker(reply), reply)
    )
    parsed = (
        with_reply_value(parse_input, "_reply")
        .withColumn("elements", as_array("value"))
        .withColumn("n_records", F.coalesce(F.array_size("elements"), F.lit(0)))
    )
    has_records = F.col("n_records") > 0
    status = (
        F.when(reply.isNull(), "model_error")
        .when(contains_no_data_marker(reply), "no_data")
        .when(has_records, "ok")
        .otherwise("unparsed")
    )
    method = (
        F.when(~has_records, "none").when(F.col("is_fenced"), "fence").otherwise("span")
    )
    return parsed.select(
        *replies.columns,
        status.alias("status"),
        method.alias("parse_method"),
        "n_records",
        "elements",
    )


def reply_elements(replies: DataFrame) -> DataFrame:
    """Explode each reply's array into rows with a 0-based ``pos`` and the JSON ``element``."""
    passthrough_cols = [column for column in replies.columns if column != "reply"]
    # An inner explode would add a size filter that converts every array a second time.
    exploded = parse_replies(replies).select(
        *passthrough_cols, F.posexplode_outer("elements").alias("pos", "element")
    )
    return exploded.filter(F.isnotnull("pos"))


def reply_records(replies: DataFrame) -> DataFrame:
    """Return ``reply_elements`` plus ``is_object``, ``echoed_id`` and the quote fields as strings.

    The ``fields`` struct holds the same keys with their original JSON types.
    """
    elements = reply_elements(replies).withColumn(
        "fields", as_object("element", MART_COLUMNS)
    )
    # Seven copies of the conversion would make a generated method too large for the JIT compiler.
    string_values = F.transform(F.array("fields.*"), as_text)
    field_names = ("echoed_id", *QUOTE_FIELDS)
    return elements.withColumn("_texts", string_values).select(
        *elements.columns,
        F.isnotnull("fields").alias("is_object"),
        *(F.get("_texts", index).alias(name) for index, name in enumerate(field_names)),
    )
