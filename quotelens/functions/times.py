"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; plain ``F.lit`` would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def interval(duration: timedelta) -> Column:
    """Return a day-time interval literal."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def time_bucket(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the timestamp's time bucket; ``duration`` is in whole seconds."""
    seconds = (timestamp - timestamp_ntz_lit(datetime.min)).cast("bigint")
    return F.call_function("div", seconds, F.lit(int(duration.total_seconds())))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return F.trunc(F.to_date(timestamp), "week")
