"""Select calls and retrieve their phrases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.functions.times import timestamp_ntz_lit
from quotelens.operators.joins import filter_by_keys
from quotelens.operators.ordering import with_running_total
from quotelens.settings import CallSelection

# Chronological order. Speaker and text break timestamp ties to keep the order deterministic.
PHRASE_ORDER = ("phrase_time", "speakertype", "text")


def is_selected(selection: CallSelection) -> Column:
    """Build the dialog filter predicate; nulls in a filtered segment or start time propagate."""
    predicate = F.lit(True)
    if selection.segment is not None:
        predicate &= F.col("split_entityid") == selection.segment
    if selection.start is not None:
        predicate &= F.col("startedat") >= timestamp_ntz_lit(selection.start)
    if selection.end is not None:
        predicate &= F.col("startedat") < timestamp_ntz_lit(selection.end)
    return predicate


def select_calls(
    dialogs: DataFrame, selection: CallSelection = CallSelection()
) -> DataFrame:
    """Filter the dialog table by ``selection`` and rename its id column to ``dialog_id``."""
    return dialogs.filter(is_selected(selection)).withColumnRenamed(
        "object_id", "dialog_id"
    )


def normalize_phrase_columns(phrases: DataFrame) -> DataFrame:
    """Rename the source columns to ``phrase_id``, ``dialog_id`` and ``phrase_time``."""
    renames = {
        "object_id": "phrase_id",
        "dialog_entityid": "dialog_id",
        "startedat": "phrase_time",
    }
    return phrases.withColumnsRenamed(renames)


def phrases_with_text(phrases: DataFrame) -> DataFrame:
    """Return the phrases with non-null text, including empty strings."""
    return normalize_phrase_columns(phrases).filter(F.isnotnull("text"))


def transcript_lines(phrases: DataFrame) -> DataFrame:
    """Return the phrases usable in a transcript: those with non-null text, call id and speaker."""
    return phrases_with_text(phrases).filter(
        F.isnotnull("dialog_id") & F.isnotnull("speakertype")
    )


def filter_by_calls(df: DataFrame, calls: DataFrame) -> DataFrame:
    """Keep the rows that belong to the given calls, dropping the rest before any grouping."""
    return filter_by_keys(df, calls, ["dialog_id"])


def call_phrases(
    calls: DataFrame, phrases: DataFrame, keep_silent: bool = False
) -> DataFrame:
    """Return ``dialog_id, phrase_time, speakertype, text`` for the calls' phrases that have text.

    With ``keep_silent``, a call with no such phrases yields one null-padded row.
    """
    spoken = filter_by_calls(phrases_with_text(phrases), calls).select(
        "dialog_id", *PHRASE_ORDER
    )
    if not keep_silent:
        return spoken
    # Use a union because Spark cannot split a hot key on the right side of a left join.
    calls_with_speech = spoken.select("dialog_id").distinct()
    silent_calls = calls.select("dialog_id").join(
        calls_with_speech, "dialog_id", "left_anti"
    )
    return spoken.unionByName(silent_calls, allowMissingColumns=True)


def padded_phrases(calls: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the calls' phrases, with or without text, plus one empty ``is_padding`` row per call.

    The padding lets aggregations and windows include silent calls without an extra join.
    """
    matched = filter_by_calls(normalize_phrase_columns(phrases), calls).select(
        "dialog_id", *PHRASE_ORDER
    )
    padding = calls.select("dialog_id", F.lit(True).alias("is_padding"))
    return matched.unionByName(padding, allowMissingColumns=True)


def number_phrases(
    calls: DataFrame, phrases: DataFrame, keep_silent: bool = False
) -> DataFrame:
    """Return ``call_phrases`` with ``phrase_order``, a 1-based chronological index per call."""
    # Drop null-text rows afterwards so that hot key detection only has to read ids.
    padded = padded_phrases(calls, phrases)
    has_text = F.isnotnull("text")
    numbered = with_running_total(
        padded,
        ["dialog_id"],
        PHRASE_ORDER,
        has_text.cast("int"),
        "n_so_far",
        group_total="n_in_call",
    )
    is_silent_placeholder = F.col("is_padding") & (F.col("n_in_call") == 0)
    filtered = numbered.filter(
        has_text | is_silent_placeholder if keep_silent else has_text
    )
    phrase_order = F.greatest("n_so_far", F.lit(1)).cast("int")
    return filtered.select(
        "dialog_id", *PHRASE_ORDER, phrase_order.alias("phrase_order")
    )
