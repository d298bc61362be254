"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotelens.queries import (
    learning,
    marts,
    model_calls,
    prices,
    records,
    replies,
    steps,
    streams,
    transcripts,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    marts,
    transcripts,
    model_calls,
    replies,
    records,
    prices,
    streams,
    learning,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
