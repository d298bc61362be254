"""Queries for parsing logged model replies and evaluating their quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelens.analytics import model_quality
from quotelens.operators import replies
from quotelens.operators.salvage import salvage_replies
from quotelens.queries.context import MARKET, read_calls, table
from quotelens.schemas import QUOTE_FIELDS


def reply_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reply and report its JSON recovery method and record count."""
    reply_log = table(spark, data_dir, "replies").select(
        "reply_id", "dialog_id", "reply"
    )
    return model_quality.get_reply_outcomes(reply_log)


def reply_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each reply into one row per array element, with unvalidated string fields."""
    records = replies.reply_records(
        replies.replies_with_data(table(spark, data_dir, "replies"))
    )
    return records.select(
        "reply_id", "pos", "dialog_id", "is_object", "echoed_id", *QUOTE_FIELDS
    )


def reply_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the valid prefix of truncated or malformed JSON arrays."""
    salvaged = salvage_replies(
        replies.replies_with_data(table(spark, data_dir, "replies"))
    )
    return salvaged.select(
        "reply_id", "dialog_id", "n_elements", "n_objects", "salvaged"
    )


def extraction_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replies, calls and records by day, model and outcome."""
    return model_quality.summarize_outcomes(table(spark, data_dir, "replies"))


def reply_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the keys and JSON types each model returns with the expected schema."""
    return model_quality.detect_schema_drift(table(spark, data_dir, "replies"))


def answer_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often repeated model requests for a call return the same quotes."""
    return model_quality.compute_answer_stability(table(spark, data_dir, "replies"))


def extraction_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls at each stage from source tables to extracted records, by segment and day."""
    phrases = table(spark, data_dir, "phrases")
    reply_log = table(spark, data_dir, "replies")
    return model_quality.build_extraction_funnel(
        read_calls(spark, data_dir), phrases, reply_log
    )


def model_vs_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model against human labels of whether a call contains a quote."""
    labels = model_quality.build_call_labels(table(spark, data_dir, "dialog_labels"))
    return model_quality.score_against_labels(table(spark, data_dir, "replies"), labels)


def missed_quote_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls with a "no data" reply but a phrase with a competitor, country and percentage."""
    reply_log = table(spark, data_dir, "replies")
    phrases = table(spark, data_dir, "phrases")
    return model_quality.find_missed_quotes(
        reply_log, phrases, table(spark, data_dir, "aliases"), MARKET
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible daily sample of each model's replies for manual review, with weights."""
    return model_quality.sample_daily_replies(table(spark, data_dir, "replies"))
