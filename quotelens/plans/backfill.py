"""Backfilling the quote mart in non-overlapping date windows."""

from __future__ import annotations

import logging
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.operators.dialogs import padded_phrases, select_calls
from quotelens.operators.joins import join_skewed
from quotelens.plans.quote_mart import QuoteMartJob
from quotelens.settings import LOOKBACK_DAYS, CallSelection
from quotelens.sources.scratch import make_scratch_path, scratch_scope
from quotelens.sources.sinks import write_parquet
from quotelens.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)


def backfill(
    spark: SparkSession,
    job: QuoteMartJob,
    segment: str,
    start: date,
    end: date,
    window_days: int = LOOKBACK_DAYS,
    repeat: bool = False,
) -> SnapshotTable:
    """Extract quotes from the calls in ``[start, end)`` and publish one snapshot per window.

    Each call belongs to exactly one window, identified by its first day in ``window_start``.
    Published windows are skipped unless they have a failed call in the job's work directory or
    ``repeat`` is set, so an interrupted backfill resumes. A window without quotes writes nothing.

    The phrases are scanned once for all windows. Each window is then sent to the model and
    published before the next one starts.
    """
    dialogs, phrases = job.sources.read(spark)
    table = job.snapshot_table(select_calls(dialogs), "window_start")
    published = table.snapshots()
    _validate_windows(start, end, window_days, published)

    def select_window_calls(windows: list[date]) -> DataFrame:
        time_range = _midnight(windows[0]), _midnight(
            windows[-1] + timedelta(window_days)
        )
        return (
            select_calls(dialogs, CallSelection(segment, *time_range))
            .select("dialog_id", _window_start(start, window_days))
            .filter(F.col("window_start").isin(windows))
        )

    pending = [
        start + timedelta(days) for days in range(0, (end - start).days, window_days)
    ]
    if published and not repeat:
        failed = (
            job.failed_calls(select_window_calls(pending))
            .select("window_start")
            .distinct()
        )
        completed = published - {row.window_start for row in failed.collect()}
        pending = [window for window in pending if window not in completed]
    log.info("%d windows to fill", len(pending))
    if not pending:
        return table

    with scratch_scope(spark):
        calls = select_window_calls(pending)
        transcripts = job.extractor.assemble(padded_phrases(calls, phrases))
        windowed = join_skewed(transcripts, calls, ["dialog_id"])
        staged = write_parquet(
            windowed, make_scratch_path(spark, "transcripts"), ["window_start"]
        )
        for window in pending:
            in_window = F.col("window_start") == window
            window_transcripts = staged.filter(in_window).drop("window_start")
            get_transcripts = partial(
                join_skewed, window_transcripts, keys=["dialog_id"], how="left_semi"
            )
            job.publish(
                job.ask_about(calls.filter(in_window), get_transcripts), table, window
            )
    return table


def _validate_windows(
    start: date, end: date, window_days: int, published: set[date]
) -> None:
    # A partial window would count as complete, and its remaining days would never be processed.
    if end <= start or (end - start).days % window_days:
        raise ValueError(
            f"{start} to {end} is not a whole number of {window_days}-day windows"
        )
    if any((day - start).days % window_days for day in published):
        raise ValueError(
            f"windows from {start} are out of step with those already published"
        )


def _window_start(origin: date, window_days: int) -> Column:
    day = F.to_date("startedat")
    days_into_window = F.datediff(day, F.lit(origin)) % window_days
    return F.date_sub(day, days_into_window).alias("window_start")


def _midnight(day: date) -> datetime:
    return datetime.combine(day, time.min)
