"""Streaming jobs that monitor the model service."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.functions.times import interval
from quotelens.operators.chat import RATE_LIMITED, request_failed
from quotelens.operators.dialogs import filter_by_calls
from quotelens.operators.joins import join_skewed
from quotelens.operators.picks import first_per_key
from quotelens.operators.replies import REPLY_ORDER, successful_replies
from quotelens.sources.commits import AppendTable, UpsertTable
from quotelens.streaming.base import StreamJob

log = logging.getLogger(__name__)

ALARM_MIN_REQUESTS = 5
ANSWER_DEADLINE = timedelta(hours=24)


class ModelHealth(StreamJob):
    """Aggregates hourly HTTP request metrics and flags hours in which most requests fail."""

    output_mode = "update"

    _HOURS = (
        "hour_start timestamp_ntz, n_requests bigint, n_failed bigint, n_timeouts bigint, "
        "n_rate_limited bigint, mean_latency_ms double, is_alarm boolean"
    )

    def __init__(
        self, spark: SparkSession, folder: str, min_requests: int = ALARM_MIN_REQUESTS
    ):
        super().__init__(spark, folder)
        self.min_requests = min_requests
        self.hours = UpsertTable(spark, f"{folder}/hours", self._HOURS, ["hour_start"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        status_code = F.col("status_code")
        n_requests = F.count("*")
        n_failed = F.count_if(request_failed(status_code))
        hourly_metrics = stream_df.groupBy(F.window("sent_at", "1 hour")).agg(
            n_requests.alias("n_requests"),
            n_failed.alias("n_failed"),
            F.count_if(status_code.isNull()).alias("n_timeouts"),
            F.count_if(status_code == RATE_LIMITED).alias("n_rate_limited"),
            F.avg("latency_ms").alias("mean_latency_ms"),
            ((n_requests >= self.min_requests) & (2 * n_failed > n_requests)).alias(
                "is_alarm"
            ),
        )
        return hourly_metrics.withColumn("hour_start", F.col("window.start"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.hours.ends_with(batch_id):
            # Spark commits aggregation state only when a batch is consumed, even on replay.
            batch_df.write.format("noop").mode("append").save()
        n_alarms = self.hours.upsert(batch_df, batch_id).filter("is_alarm").count()
        if n_alarms:
            log.warning(
                "most requests failed in %d hours of batch %d", n_alarms, batch_id
            )

    def result(self) -> DataFrame:
        return self.hours.read()


class UnansweredCalls(StreamJob):
    """Matches each call to its first answer within ``deadline``, regardless of arrival order.

    Consumes the output of ``union_calls_and_answers``. A stream-stream outer join would require a
    watermark, which would drop late answers and delay the latest calls. Wall-clock time is not used
    either: ``is_overdue`` is true from a call's arrival until an on-time answer arrives.
    """

    _EVENTS = "dialog_id bigint, startedat timestamp_ntz, asked_at timestamp_ntz, reply_id bigint"
    _MATCHES = (
        "dialog_id bigint, startedat timestamp_ntz, reply_id bigint, answered_at timestamp_ntz, "
        "is_overdue boolean"
    )

    def __init__(
        self, spark: SparkSession, folder: str, deadline: timedelta = ANSWER_DEADLINE
    ):
        super().__init__(spark, folder)
        self.deadline = deadline
        self.events = AppendTable(spark, f"{folder}/events", self._EVENTS)
        self.matches = UpsertTable(
            spark, f"{folder}/matches", self._MATCHES, ["dialog_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        events = self.events.append(batch_df, batch_id)
        if batch_id > 0:
            events = filter_by_calls(self.events.read(), events)
        started_at = F.col("startedat")
        calls = (
            events.filter(started_at.isNotNull())
            .select("dialog_id", started_at)
            .distinct()
        )
        answers = events.filter(started_at.isNull()).select("dialog_id", *REPLY_ORDER)
        on_time_answers = join_skewed(answers, calls, ["dialog_id"]).filter(
            F.col("asked_at").between(started_at, started_at + interval(self.deadline))
        )
        first_answers = first_per_key(
            on_time_answers.drop("startedat"), ["dialog_id"], REPLY_ORDER
        )
        matches = calls.join(first_answers, "dialog_id", "left").withColumns(
            {"answered_at": F.col("asked_at"), "is_overdue": F.isnull("reply_id")}
        )
        self.matches.upsert(matches, batch_id)

    def result(self) -> DataFrame:
        return self.matches.read()


def union_calls_and_answers(calls: DataFrame, replies: DataFrame) -> DataFrame:
    """Union calls with successful model replies, keeping only the columns needed for matching."""
    call_starts = calls.filter(F.isnotnull("startedat")).select(
        "dialog_id", "startedat"
    )
    answers = successful_replies(replies).select("dialog_id", *REPLY_ORDER)
    return call_starts.unionByName(answers, allowMissingColumns=True)
