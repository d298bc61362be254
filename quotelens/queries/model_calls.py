"""Queries for prompts, chat requests and model service traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.analytics.model_traffic import (
    get_pending_calls,
    compute_daily_usage,
    count_repeated_requests,
)
from quotelens.inference.calls import MAX_RETRIES, CallPolicy
from quotelens.inference.reask import retry_until_parsed
from quotelens.inference.replay import SuccessiveReplayModel, replay_exchanges
from quotelens.operators.chat import request_failed, parse_chat_responses
from quotelens.operators.prompts import with_each_prompt
from quotelens.operators.transcripts import call_transcripts
from quotelens.plans.chat_batches import REQUESTS, write_request_batches
from quotelens.queries.context import (
    LAST_WEEK,
    MODEL_NAME,
    SINCE_INITIAL_DATE,
    read_calls,
    table,
)
from quotelens.sources.frames import create_empty_df
from quotelens.sources.scratch import make_scratch_path
from quotelens.sources.templates import find_template


def prompt_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every prompt template for each of last week's calls."""
    calls = read_calls(spark, data_dir, LAST_WEEK)
    phrases = table(spark, data_dir, "phrases")
    templates = table(spark, data_dir, "prompt_templates")
    return with_each_prompt(call_transcripts(calls, phrases), templates)


def chat_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the chat request for each of last week's calls, in batches of 1,000."""
    template = find_template(table(spark, data_dir, "prompt_templates"))
    if template is None:
        return create_empty_df(spark, REQUESTS)
    return write_request_batches(
        read_calls(spark, data_dir, LAST_WEEK),
        table(spark, data_dir, "phrases"),
        template,
        MODEL_NAME,
        make_scratch_path(spark, "requests"),
    )


def chat_response_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse HTTP responses into reply text or an error, so failures are not treated as replies."""
    return parse_chat_responses(table(spark, data_dir, "http_exchanges")).select(
        "exchange_id", "dialog_id", "outcome", "reply", "finish_reason", "error_text"
    )


def model_call_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded HTTP exchanges for each call, with up to three retries."""
    results = replay_exchanges(table(spark, data_dir, "http_exchanges"), CallPolicy())
    succeeded = ~request_failed(F.col("status_code"))
    body = F.col("body")
    return results.select(
        "dialog_id",
        "attempts",
        succeeded.alias("succeeded"),
        F.col("status_code").alias("last_status"),
        F.when(succeeded, body).alias("response_body"),
        F.when(~succeeded, body).alias("error_text"),
        "total_latency_ms",
    )


def model_reask_until_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the replay model until each call's reply parses, with up to three retries."""
    model = SuccessiveReplayModel(table(spark, data_dir, "replies"), MAX_RETRIES + 1)
    answers = retry_until_parsed(model.known_calls(), model).withColumnRenamed(
        "attempt", "attempts"
    )
    return answers.select("dialog_id", "attempts", "reply_id", "status", "n_records")


def model_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily chat service requests, failures, tokens and latency for cost planning."""
    return compute_daily_usage(table(spark, data_dir, "http_exchanges"))


def dialogs_to_ask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls with no model request, only failed requests, or a stale reply."""
    phrases = table(spark, data_dir, "phrases")
    replies = table(spark, data_dir, "replies")
    return get_pending_calls(
        read_calls(spark, data_dir, SINCE_INITIAL_DATE), phrases, replies
    )


def repeated_call_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily redundant model requests for calls already answered and unchanged since."""
    return count_repeated_requests(
        table(spark, data_dir, "replies"), table(spark, data_dir, "phrases")
    )
