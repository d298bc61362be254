"""Retry logic for prompts with failed or unparseable replies."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.inference.calls import MAX_RETRIES, CallPolicy
from quotelens.inference.models import Model, get_call_policy
from quotelens.operators.replies import parse_replies
from quotelens.sources.scratch import stage

TERMINAL_STATUSES = ("ok", "no_data")


@dataclass(frozen=True)
class RetryingModel:
    """Wraps a model to retry failed or unparseable replies, as in ``retry_until_parsed``."""

    model: Model
    max_retries: int = MAX_RETRIES

    @property
    def policy(self) -> CallPolicy:
        """The wrapped model's call policy."""
        return get_call_policy(self.model)

    def answer(self, prompts: DataFrame) -> DataFrame:
        """Run all attempts eagerly, preferring the last non-null reply since it may be repairable."""
        answers = _run_attempts(stage(prompts, "prompts"), self.model, self.max_retries)
        last_reply_attempt = F.max(F.when(F.isnotnull("reply"), F.col("attempt")))
        selected = _select_attempt(
            answers, prompts, F.coalesce(last_reply_attempt, F.max("attempt"))
        )
        return selected.drop("attempt", "status", "parse_method", "n_records")


def retry_until_parsed(
    prompts: DataFrame, model: Model, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Return each call's latest answer, with its ``attempt`` number, ``status`` and ``n_records``.

    A prompt is retried up to ``max_retries`` times while its request fails or its reply cannot be
    parsed; if a retry returns no row, the previous answer is kept. Every attempt is materialized,
    so completed prompts are never resent. ``prompts`` is read once per attempt, and its columns
    other than ``prompt`` must form a unique key.
    """
    return _select_attempt(
        _run_attempts(prompts, model, max_retries), prompts, F.max("attempt")
    )


def _run_attempts(prompts: DataFrame, model: Model, max_retries: int) -> DataFrame:
    attempt_results = []
    pending = prompts
    for attempt in range(1, max_retries + 2):
        answers = parse_replies(
            model.answer(pending.withColumn("attempt", F.lit(attempt)))
        )
        attempt_results.append(stage(answers.drop("elements"), "answers"))
        retryable = attempt_results[-1].filter(
            ~F.col("status").isin(*TERMINAL_STATUSES)
        )
        if attempt > max_retries or retryable.isEmpty():
            break
        pending = prompts.join(retryable, prompts.drop("prompt").columns, "left_semi")
    return reduce(DataFrame.unionByName, attempt_results)


def _select_attempt(
    answers: DataFrame, prompts: DataFrame, attempt_agg: Column
) -> DataFrame:
    """Return each prompt's answer from the attempt selected by the aggregate ``attempt_agg``."""
    keys = prompts.drop("prompt").columns
    return answers.join(
        answers.groupBy(keys).agg(attempt_agg.alias("attempt")), [*keys, "attempt"]
    )
