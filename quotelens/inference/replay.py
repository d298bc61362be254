"""Replay of logged model responses, to reproduce results without paying for inference again.

The logs grow with call volume, so they are joined to the requests rather than broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.inference.calls import CallPolicy, Client, Response, send_requests
from quotelens.operators.picks import first_per_key, top_per_key
from quotelens.operators.replies import REPLY_ORDER, deduplicate_replies, latest_replies
from quotelens.sources.scratch import stage

_ANSWER_COLUMNS = ("dialog_id", "reply_id", "reply", "error_text")


@dataclass(frozen=True)
class ReplayModel:
    """Replays ``replies``, which holds one row per call; calls without a matching row fail."""

    replies: DataFrame

    @classmethod
    def latest(cls, reply_log: DataFrame) -> ReplayModel:
        """Create a model that replays the latest logged reply for each call."""
        return cls(latest_replies(reply_log.select(*_ANSWER_COLUMNS, "asked_at")))

    @classmethod
    def earliest(cls, reply_log: DataFrame) -> ReplayModel:
        """Create a model that replays the earliest logged reply for each call."""
        answers = reply_log.select(*_ANSWER_COLUMNS, "asked_at")
        return cls(first_per_key(answers, ["dialog_id"], REPLY_ORDER))

    def answer(self, prompts: DataFrame) -> DataFrame:
        """Join prompts to logged replies. The log covers whole calls, so parts after the first fail."""
        logged_replies = self.replies.select(
            *_ANSWER_COLUMNS, F.lit(0).alias("char_offset")
        )
        answers = prompts.drop("prompt").join(
            logged_replies, ["dialog_id", "char_offset"], "left"
        )
        error = F.when(F.isnull("reply_id"), "no logged reply").otherwise(
            F.col("error_text")
        )
        return answers.withColumn("error_text", error)


class SuccessiveReplayModel:
    """Replays a call's n-th logged reply, if any, on its n-th ``attempt``."""

    def __init__(self, reply_log: DataFrame, max_attempts: int):
        ranked_replies = top_per_key(
            deduplicate_replies(reply_log),
            ["dialog_id"],
            REPLY_ORDER,
            max_attempts,
            "attempt",
        )
        self._turns = stage(ranked_replies.select("attempt", *_ANSWER_COLUMNS), "turns")

    def known_calls(self) -> DataFrame:
        """Return the ids of calls with at least one logged answer."""
        return self._turns.filter(F.col("attempt") == 1).select("dialog_id")

    def answer(self, prompts: DataFrame) -> DataFrame:
        """Join prompts to the log on ``dialog_id`` and ``attempt``, dropping unmatched prompts."""
        return prompts.drop("prompt").join(self._turns, ["dialog_id", "attempt"])


def replay_exchanges(exchanges: DataFrame, policy: CallPolicy) -> DataFrame:
    """Replay logged HTTP exchanges through ``send_requests`` under ``policy``.

    Each call's attempts consume its exchanges in the order sent; retries stop when none remain.
    """
    order_by = ["sent_at", "exchange_id"]
    attempts = top_per_key(
        exchanges, ["dialog_id"], order_by, policy.max_retries + 1, "attempt"
    )
    logged_exchanges = F.collect_list(
        F.struct("attempt", "status_code", "body", "latency_ms")
    )
    requests = attempts.groupBy("dialog_id").agg(
        F.sort_array(logged_exchanges).alias("request")
    )
    return send_requests(requests, _create_replay_client, policy)


def _create_replay_client() -> Client:
    """Create an offline client that reads each attempt's response from the request payload."""

    def replay(logged_exchanges: Sequence[dict], attempt: int) -> Response:
        exchange = logged_exchanges[attempt - 1]
        has_more = attempt < len(logged_exchanges)
        return Response(
            exchange["status_code"], exchange["body"], exchange["latency_ms"], has_more
        )

    return replay
