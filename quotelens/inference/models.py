"""The interface between the jobs and a language model."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from http import HTTPStatus
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.inference.calls import CallPolicy, Client, Response, send_requests
from quotelens.operators.chat import request_failed


class Model(Protocol):
    """Protocol for running inference on a DataFrame of prompts."""

    def answer(self, prompts: DataFrame) -> DataFrame:
        """Replace ``prompt`` with ``reply`` and ``error_text``, preserving the other columns.

        A failed request yields a null reply instead of raising. Models that assign ids to their
        replies return them as ``reply_id``.
        """


def get_call_policy(model: Model) -> CallPolicy:
    """Return the model's ``policy``, or a default policy with no task limit."""
    return getattr(model, "policy", CallPolicy())


@dataclass(frozen=True)
class FunctionModel:
    """Wraps a Python prompt-to-reply function, such as a vendor's client, as a model.

    ``connect`` returns that function. It must be picklable and runs once per task.
    """

    connect: Callable[[], Callable[[str], str]]
    policy: CallPolicy = CallPolicy()

    def answer(self, prompts: DataFrame) -> DataFrame:
        """Call the function for every prompt, retrying on exceptions."""
        requests = prompts.withColumnRenamed("prompt", "request")
        responses = send_requests(
            requests, partial(_as_client, self.connect), self.policy
        )
        is_failed = request_failed(F.col("status_code"))
        body = F.col("body")
        return responses.select(
            *prompts.drop("prompt").columns,
            F.when(~is_failed, body).alias("reply"),
            F.when(is_failed, body).alias("error_text"),
        )


def _as_client(connect: Callable[[], Callable[[str], str]]) -> Client:
    generate_reply = connect()

    def client(prompt: str, attempt: int) -> Response:
        reply = generate_reply(prompt)
        if not isinstance(reply, str):
            raise TypeError(f"the model returned {type(reply).__name__}, not text")
        return Response(HTTPStatus.OK.value, reply)

    return client
