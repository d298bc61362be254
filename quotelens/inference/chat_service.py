"""Model implementation backed by a chat-completions HTTP endpoint."""

from __future__ import annotations

import os
import ssl
import time
from dataclasses import dataclass
from http import HTTPStatus
from urllib.request import Request

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.errors import CredentialsError
from quotelens.functions.prompts import chat_request
from quotelens.inference.calls import CallPolicy, Client, Response, send_requests
from quotelens.inference.transport import HttpReply, KeepAliveTransport, Transport
from quotelens.operators.chat import parse_chat_responses

TOKEN_ENV_VAR = "QUOTELENS_CHAT_TOKEN"

LIVE_POLICY = CallPolicy(tasks=8, calls_per_task=4, backoff_seconds=1.0)

_RETRYABLE_CLIENT_ERRORS = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)


@dataclass(frozen=True)
class ChatEndpoint:
    """Connection and authentication settings for the chat service.

    The bearer token is read on each executor from the environment variable ``token_variable``, so
    it never appears in a query plan or a log; ``None`` sends no token. The certificate files, for
    a private CA and for mutual TLS, are paths on the executors. An HTTP 401 fails the job.
    """

    url: str
    token_variable: str | None = TOKEN_ENV_VAR
    timeout_seconds: float = 60.0
    ca_file: str | None = None
    cert_file: str | None = None
    key_file: str | None = None
    transport: Transport | None = None

    def connect(self) -> Client:
        """Load the credentials and return a client that posts request bodies."""
        url = f"{self.url.rstrip('/')}/chat/completions"
        token = self._token()
        transport = self.transport or KeepAliveTransport()
        ssl_context = ssl.create_default_context(cafile=self.ca_file)
        if self.cert_file:
            ssl_context.load_cert_chain(self.cert_file, self.key_file)

        def post(body: str, attempt: int) -> Response:
            request = Request(url, body.encode(), {"Content-Type": "application/json"})
            if token:
                request.add_unredirected_header("Authorization", f"Bearer {token}")
            start_time = time.monotonic()
            reply = HttpReply(*transport(request, self.timeout_seconds, ssl_context))
            latency_ms = int((time.monotonic() - start_time) * 1000)
            status = reply.status
            content = reply.body.decode(errors="replace")
            if status == HTTPStatus.UNAUTHORIZED:
                raise CredentialsError(
                    "the chat service refused the executor's credentials"
                )
            return Response(
                status, content, latency_ms, _is_retryable(status), reply.wait_seconds()
            )

        return post

    def _token(self) -> str | None:
        if self.token_variable is None:
            return None
        token = os.environ.get(self.token_variable, "").strip()
        # Validate here: the HTTP library would leak a malformed token in its error, which is persisted.
        if not (token and token.isascii() and token.isprintable()):
            raise ValueError(
                f"{self.token_variable} holds no usable token on the executor"
            )
        return token


@dataclass(frozen=True)
class ChatModel:
    """Sends each prompt as one chat request. Only the HTTP call itself runs in Python."""

    endpoint: ChatEndpoint
    model_name: str
    policy: CallPolicy = LIVE_POLICY

    def answer(self, prompts: DataFrame) -> DataFrame:
        """Send the prompts to the service; an error status or missing content yields a null reply."""
        request = chat_request(F.col("prompt"), self.model_name)
        requests = prompts.withColumn("request", request).drop("prompt")
        responses = parse_chat_responses(
            send_requests(requests, self.endpoint.connect, self.policy)
        )
        return responses.select(*prompts.drop("prompt").columns, "reply", "error_text")


def _is_retryable(status: int) -> bool:
    """Return whether the HTTP status indicates a potentially transient failure."""
    return (
        status >= HTTPStatus.INTERNAL_SERVER_ERROR or status in _RETRYABLE_CLIENT_ERRORS
    )
