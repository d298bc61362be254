"""Parse responses from a chat-completion service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.functions.variants import as_integer, as_string, get_path
from quotelens.operators.strict_json import with_json

# HTTP status codes.
FIRST_ERROR_STATUS = 400
RATE_LIMITED = 429

_MAX_TOKEN_COUNT = 2**31 - 1


def request_failed(status_code: Column) -> Column:
    """Return whether a request received an error status or no response."""
    return status_code.isNull() | (status_code >= FIRST_ERROR_STATUS)


def parse_chat_responses(responses: DataFrame) -> DataFrame:
    """Classify responses as successful or failed based on ``status_code`` and ``body``.

    Adds ``outcome`` ('ok', 'no_response', 'http_error' or 'bad_body'), ``reply`` and
    ``finish_reason`` on success, the response body as ``error_text`` on failure, and the
    ``prompt_tokens`` and ``completion_tokens`` reported by the service.
    """
    status_code = F.col("status_code")
    parsed = with_json(
        responses, "_body", F.when(~request_failed(status_code), F.col("body"))
    )
    parsed = parsed.withColumn(
        "reply", as_string(get_path("_body", "$.choices[0].message.content"))
    )
    is_ok = F.isnotnull("reply")
    outcome = (
        F.when(status_code.isNull(), "no_response")
        .when(request_failed(status_code), "http_error")
        .when(is_ok, "ok")
        .otherwise("bad_body")
    )
    return parsed.withColumns(
        {
            "outcome": outcome,
            "finish_reason": F.when(
                is_ok, as_string(get_path("_body", "$.choices[0].finish_reason"))
            ),
            "error_text": F.when(~is_ok, F.col("body")),
            "prompt_tokens": _parse_token_count(
                get_path("_body", "$.usage.prompt_tokens")
            ),
            "completion_tokens": _parse_token_count(
                get_path("_body", "$.usage.completion_tokens")
            ),
        }
    ).drop("_body")


def _parse_token_count(value: Column) -> Column:
    count = as_integer(value)
    return F.when(count.between(0, _MAX_TOKEN_COUNT), count)
