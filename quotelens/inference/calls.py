"""Send one request per row to an external service from the executors."""

from __future__ import annotations

import random
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from quotelens.errors import CredentialsError
from quotelens.operators.chat import FIRST_ERROR_STATUS

# Default retry limit per request and number of requests per batch.
MAX_RETRIES = 3
BATCH_SIZE = 1000

_RESULT_SCHEMA = pa.schema(
    {
        "attempts": pa.int32(),
        "status_code": pa.int32(),
        "body": pa.string(),
        "total_latency_ms": pa.int64(),
    }
)


@dataclass(frozen=True)
class Response:
    """Result of one attempt; ``status_code`` is ``None`` if the service did not respond.

    ``wait_seconds`` is the delay requested by the service before the next attempt.
    """

    status_code: int | None
    body: str | None
    latency_ms: int | None = None
    retryable: bool = True
    wait_seconds: float = 0.0

    @property
    def succeeded(self) -> bool:
        """Whether the service returned a non-error status, regardless of the response body."""
        return self.status_code is not None and self.status_code < FIRST_ERROR_STATUS


# A client takes a request and the 1-based attempt number.
Client = Callable[[Any, int], Response]


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency, batching and retry settings for a service.

    At most ``tasks * calls_per_task`` requests are in flight; if ``tasks`` is unset, the input keeps
    its partitioning. Each task submits ``batch_size`` requests at a time to its thread pool.
    Retries use exponential backoff with jitter: retry k waits 50-100% of
    ``backoff_seconds * 2 ** (k - 1)``, or longer if the service requests it. A request fails if
    the service-requested delay exceeds ``max_wait_seconds``.
    """

    max_retries: int = MAX_RETRIES
    batch_size: int = BATCH_SIZE
    tasks: int | None = None
    calls_per_task: int = 1
    backoff_seconds: float = 0.0
    max_wait_seconds: float = 600.0

    def __post_init__(self) -> None:
        sizes = (
            self.batch_size,
            self.calls_per_task,
            1 if self.tasks is None else self.tasks,
        )
        if min(sizes) < 1 or min(self.max_retries, self.backoff_seconds) < 0:
            raise ValueError(
                f"sizes must be positive, retries and backoff not negative: {self}"
            )


def send_requests(
    requests: DataFrame,
    connect: Callable[[], Client],
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Send each ``request`` and replace it with ``attempts, status_code, body, total_latency_ms``.

    Status and body come from the last attempt. Each task calls ``connect`` once, and a failure
    there fails the job, since it would affect every row; so does a ``CredentialsError``. Any other
    client exception counts as a failed attempt, with the error as its body.

    Requests are never shuffled: the input is coalesced to at most ``policy.tasks`` partitions.
    Delivery is at-least-once, because Spark resends requests when it retries a lost task.
    Materialize the result before reusing it.
    """
    if policy.tasks is not None:
        requests = requests.coalesce(policy.tasks)
    schema = StructType(
        [*requests.drop("request").schema, *from_arrow_schema(_RESULT_SCHEMA)]
    )
    return requests.mapInArrow(
        partial(_send_partition_requests, connect=connect, policy=policy), schema
    )


def _send_partition_requests(
    batches: Iterator[pa.RecordBatch], connect: Callable[[], Client], policy: CallPolicy
) -> Iterator[pa.RecordBatch]:
    send = partial(_send_with_retries, connect(), policy)
    with ThreadPoolExecutor(policy.calls_per_task) as pool:
        map_func = pool.map if policy.calls_per_task > 1 else map
        for batch in batches:
            for start in range(0, batch.num_rows, policy.batch_size):
                rows = batch.slice(start, policy.batch_size)
                results = list(map_func(send, rows["request"].to_pylist()))
                passthrough = rows.drop_columns("request")
                columns = [
                    *passthrough.columns,
                    *pa.array(results, pa.struct(_RESULT_SCHEMA)).flatten(),
                ]
                yield pa.record_batch(
                    columns, [*passthrough.schema.names, *_RESULT_SCHEMA.names]
                )


def _send_with_retries(client: Client, policy: CallPolicy, request: Any) -> tuple:
    total_latency_ms = 0
    for attempt in range(1, policy.max_retries + 2):
        try:
            response = client(request, attempt)
        except CredentialsError:
            raise
        except Exception as error:
            response = Response(None, f"{type(error).__name__}: {error}")
        total_latency_ms += response.latency_ms or 0
        can_retry = (
            response.retryable and response.wait_seconds <= policy.max_wait_seconds
        )
        if response.succeeded or not can_retry or attempt > policy.max_retries:
            break
        backoff = policy.backoff_seconds * 2 ** (attempt - 1) * random.uniform(0.5, 1.0)
        if delay := max(backoff, response.wait_seconds):
            time.sleep(delay)
    # An unpaired surrogate in one response must not fail the Arrow conversion of the whole batch.
    body = None if response.body is None else response.body.encode(errors="replace")
    return attempt, response.status_code, body, total_latency_ms
