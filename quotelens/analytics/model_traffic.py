"""Model usage metrics and selection of the calls that still need processing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.operators.chat import RATE_LIMITED, request_failed, parse_chat_responses
from quotelens.operators.dialogs import transcript_lines
from quotelens.operators.joins import join_skewed
from quotelens.operators.ordering import with_previous
from quotelens.operators.quantiles import describe
from quotelens.sources.scratch import stage


def compute_daily_usage(request_log: DataFrame) -> DataFrame:
    """Compute daily chat request, failure and token counts, plus latency of successful requests."""
    request_log = request_log.withColumn("call_date", F.to_date("sent_at"))
    status_code = F.col("status_code")
    token_totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("prompt_tokens", "completion_tokens")
    ]
    usage = (
        parse_chat_responses(request_log)
        .groupBy("call_date")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_distinct("dialog_id").alias("n_dialogs"),
            F.count_if(request_failed(status_code)).alias("n_failed"),
            F.count_if(status_code == RATE_LIMITED).alias("n_rate_limited"),
            *token_totals,
        )
    )
    successes = request_log.filter(~request_failed(status_code))
    latency = describe(successes, ["call_date"], "latency_ms", (50, 95)).select(
        "call_date",
        F.col("p50").alias("p50_latency_ms"),
        F.col("p95").alias("p95_latency_ms"),
    )
    return usage.join(latency, "call_date", "left")


def get_pending_calls(
    calls: DataFrame, phrases: DataFrame, replies: DataFrame
) -> DataFrame:
    """Return calls with speech but no up-to-date answer, for an incremental run to process.

    ``reason`` is 'never_asked' if no request was made, 'failed' if no request returned a reply, or
    'stale' if a transcript line was loaded after the last successful request.
    """
    latest_loads = (
        transcript_lines(phrases)
        .groupBy("dialog_id")
        .agg(F.max("loadedat").alias("last_loadedat"))
    )
    request_stats = replies.groupBy("dialog_id").agg(
        F.count_distinct("reply_id").alias("n_calls"),
        F.max(F.when(F.isnotnull("reply"), F.col("asked_at"))).alias(
            "last_answered_at"
        ),
    )
    reason = (
        F.when(F.col("n_calls") == 0, "never_asked")
        .when(F.isnull("last_answered_at"), "failed")
        .when(F.col("last_loadedat") > F.col("last_answered_at"), "stale")
    )
    return (
        calls.join(latest_loads, "dialog_id")
        .join(request_stats, "dialog_id", "left")
        .fillna({"n_calls": 0})
        .select(
            "dialog_id",
            reason.alias("reason"),
            "n_calls",
            "last_loadedat",
            "last_answered_at",
        )
        .filter(F.isnotnull("reason"))
    )


def count_repeated_requests(replies: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count total, repeated and redundant model requests per day.

    A request is repeated if its call was already answered, and redundant if no line has arrived
    since the last answer. Line arrivals and requests are unioned into one timeline per call, so
    the check looks back at previous events instead of using a range join.
    """
    requests = replies.select(
        "dialog_id",
        F.col("asked_at").alias("at"),
        "reply_id",
        F.isnotnull("reply").alias("is_answer"),
    ).distinct()
    is_request = F.isnotnull("reply_id")
    event_time = F.col("at")
    # An arrival has a null reply id, so it sorts before a request with the same timestamp.
    timeline = with_previous(
        requests.unionByName(
            _get_arrivals_between_requests(replies, phrases), allowMissingColumns=True
        ),
        ["dialog_id"],
        ["at", "reply_id"],
        {
            "answered_at": F.when(F.col("is_answer"), event_time),
            "arrived_at": F.when(~is_request, event_time),
        },
    )
    answered_at = F.col("answered_at")
    return (
        timeline.filter(is_request)
        .groupBy(F.to_date(event_time).alias("ask_date"))
        .agg(
            F.count("*").alias("n_calls"),
            F.count(answered_at).alias("n_repeated"),
            F.count_if(F.coalesce("arrived_at", answered_at) <= answered_at).alias(
                "n_needless"
            ),
        )
    )


def _get_arrivals_between_requests(replies: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the line arrivals (usually few) between each call's first and last model request."""
    request_ranges = replies.groupBy("dialog_id").agg(
        F.min("asked_at").alias("first_ask"), F.max("asked_at").alias("last_ask")
    )
    first_request_at = F.col("first_ask")
    last_request_at = F.col("last_ask")
    loaded_at = F.col("loadedat")
    # Add the day to the join key to spread a call that spans months across many tasks.
    days = F.explode(
        F.sequence(F.to_date(first_request_at), F.to_date(last_request_at))
    )
    arrivals = join_skewed(
        transcript_lines(phrases).withColumn("day", F.to_date(loaded_at)),
        request_ranges.filter(first_request_at < last_request_at).withColumn(
            "day", days
        ),
        ["dialog_id", "day"],
    ).filter((loaded_at > first_request_at) & (loaded_at <= last_request_at))
    return stage(arrivals.select("dialog_id", loaded_at.alias("at")), "arrivals")
