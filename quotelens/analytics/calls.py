"""Descriptive statistics for recorded calls, computed without a model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.functions.text import normalize_name, is_client
from quotelens.operators.dialogs import (
    phrases_with_text,
    transcript_lines,
    normalize_phrase_columns,
)
from quotelens.operators.frequent import frequent_values
from quotelens.operators.mentions import SpellingDictionary
from quotelens.operators.ordering import with_previous
from quotelens.operators.quantiles import estimated_percentiles
from quotelens.operators.transcripts import LINE_BREAK, line_width


def compute_conversation_stats(phrases: DataFrame) -> DataFrame:
    """Compute each call's length, client line count and number of speaker changes.

    Helps detect one-sided or abnormally long recordings before they incur model costs.
    """
    phrase_lengths = (
        normalize_phrase_columns(phrases)
        .filter(F.isnotnull("dialog_id") & F.isnotnull("speakertype"))
        .select(
            "dialog_id", "phrase_time", "speakertype", F.length("text").alias("chars")
        )
    )
    # Filter out null texts afterwards so that hot key detection does not read the text column.
    has_text = F.isnotnull("chars")
    speaker = F.when(has_text, F.upper("speakertype"))
    turns = with_previous(
        phrase_lengths,
        ["dialog_id"],
        ["phrase_time", "speakertype"],
        {"previous_speaker": speaker},
    ).filter(has_text)
    return turns.groupBy("dialog_id").agg(
        F.count("*").alias("n_lines"),
        F.count_if(is_client("speakertype")).alias("n_client_lines"),
        F.sum("chars").alias("text_chars"),
        F.min("phrase_time").alias("first_at"),
        F.max("phrase_time").alias("last_at"),
        F.count_if(speaker != F.col("previous_speaker")).alias("n_speaker_changes"),
    )


def compute_transcript_size_stats(calls: DataFrame, phrases: DataFrame) -> DataFrame:
    """Compute transcript length statistics per segment without assembling the transcripts.

    Count, sum and maximum are exact; percentiles are approximate.
    """
    size = (F.sum(line_width()) - len(LINE_BREAK)).alias("chars")
    sizes = transcript_lines(phrases).groupBy("dialog_id").agg(size)
    calls_with_segment = calls.filter(F.isnotnull("split_entityid"))
    percentiles = estimated_percentiles("chars", (50, 90, 95))
    return (
        calls_with_segment.join(sizes, "dialog_id", "left")
        .fillna({"chars": 0})
        .groupBy("split_entityid")
        .agg(
            F.count("*").alias("n_dialogs"),
            F.sum("chars").alias("total_chars"),
            F.max("chars").alias("max_chars"),
            *(
                estimate.alias(f"{name}_chars")
                for name, estimate in percentiles.items()
            ),
        )
    )


def find_frequent_phrases(
    phrases: DataFrame, min_share: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Find normalized phrases that each account for at least ``min_share`` of non-blank phrases.

    These are typically greetings, fillers and announcements.
    """
    non_blank_phrases = phrases.filter(F.trim("text") != "")
    frequent = frequent_values(
        non_blank_phrases, normalize_name("text"), min_share, error
    )
    return frequent.withColumnRenamed("value", "folded_text")


def count_competitor_mentions(
    phrases: DataFrame, competitors: SpellingDictionary
) -> DataFrame:
    """Return total and client phrase counts and the first mention time per call and competitor."""
    valid_phrases = phrases_with_text(phrases).filter(F.isnotnull("dialog_id"))
    mentions = competitors.search(
        valid_phrases.select(
            "dialog_id", "phrase_id", "phrase_time", "speakertype", "text"
        )
    )
    per_phrase = (
        mentions.withColumn("competitor_bank", F.explode("labels"))
        .groupBy("dialog_id", "competitor_bank", "phrase_id")
        .agg(
            F.bool_or(is_client("speakertype")).alias("by_client"),
            F.min("phrase_time").alias("first_at"),
        )
    )
    return per_phrase.groupBy("dialog_id", "competitor_bank").agg(
        F.count("*").alias("n_phrases"),
        F.count_if("by_client").alias("n_client_phrases"),
        F.min("first_at").alias("first_at"),
    )
