"""Jobs that extract, write and refresh call transcripts."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.functions.times import timestamp_ntz_lit
from quotelens.operators.dialogs import filter_by_calls, select_calls, transcript_lines
from quotelens.operators.joins import splitting_hot_keys
from quotelens.operators.transcripts import call_transcripts, dated_transcripts
from quotelens.plans.etl import EtlRun, run_etl
from quotelens.settings import LOOKBACK_DAYS, CallSelection
from quotelens.sources.catalog import CallTables, extracting
from quotelens.sources.commits import UpsertTable
from quotelens.sources.scratch import stage
from quotelens.sources.sinks import write_parquet

# Optional environment variable with SQL that overrides the default extraction.
EXTRACTION_SQL_SETTING = "DIALOG_EXTRACTION_SQL"

DATED_TRANSCRIPTS = (
    "dialog_id bigint, full_dialog_text string, n_lines bigint, "
    "first_loadedat timestamp_ntz, last_loadedat timestamp_ntz"
)


def get_extraction_sql() -> str:
    """Return the extraction SQL from the environment, or an empty string if unset."""
    return os.environ.get(EXTRACTION_SQL_SETTING, "").strip()


def extract_transcripts(
    spark: SparkSession,
    sources: CallTables,
    selection: CallSelection,
    query: str | None = None,
) -> DataFrame:
    """Run the extraction and return its staged result.

    Uses ``query`` if given, otherwise the SQL in ``EXTRACTION_SQL_SETTING``. If neither is set,
    builds transcripts for the selected calls that contain speech. A query can reference the tables
    as ``dialogs`` and ``phrases``, and the selection as the string parameters
    ``:segment, :start, :end``.
    """
    query = query or get_extraction_sql()
    with extracting("the calls"), splitting_hot_keys(spark):
        if query:
            start, end = (
                bound and bound.isoformat()
                for bound in (selection.start, selection.end)
            )
            extracted_df = sources.query(
                spark, query, segment=selection.segment, start=start, end=end
            )
        else:
            dialogs, phrases = sources.read(spark)
            extracted_df = call_transcripts(
                select_calls(dialogs, selection), phrases, keep_silent=False
            )
        return stage(extracted_df, "extracted")


def write_recent_transcripts(
    spark: SparkSession,
    sources: CallTables,
    segment: str,
    run_time: datetime,
    output_path: str,
    lookback_days: int = LOOKBACK_DAYS,
    query: str | None = None,
) -> EtlRun:
    """Write the last ``lookback_days`` * 24 hours of transcripts to a new directory in ID order."""
    selection = CallSelection.rolling_lookback(segment, run_time, lookback_days)
    return run_etl(
        extract=lambda: extract_transcripts(spark, sources, selection, query),
        transform=lambda transcripts: transcripts.orderBy("dialog_id"),
        load=lambda transcripts: write_parquet(transcripts, output_path),
    )


def transcript_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table that stores the current transcript of each call."""
    return UpsertTable(spark, path, DATED_TRANSCRIPTS, ["dialog_id"])


def refresh_transcripts(
    table: UpsertTable,
    calls: DataFrame,
    phrases: DataFrame,
    since: datetime | None = None,
) -> DataFrame:
    """Rebuild and upsert the transcripts of calls with a line loaded at or after ``since``.

    If ``since`` is None, all calls are refreshed. ``phrases`` must be the full table, because a
    late-arriving line has to be sorted among the existing lines rather than appended. Returns the
    rebuilt transcripts. The refresh is idempotent.
    """
    lines = transcript_lines(phrases)
    if since is not None:
        changed_ids = (
            lines.filter(F.col("loadedat") >= timestamp_ntz_lit(since))
            .select("dialog_id")
            .distinct()
        )
        calls = stage(
            calls.select("dialog_id").join(changed_ids, "dialog_id"), "touched"
        )
    return table.upsert(dated_transcripts(filter_by_calls(lines, calls)))


def with_change_type(transcripts: DataFrame, since: datetime) -> DataFrame:
    """Add ``change_kind``: 'inserted', 'updated' or 'unchanged' by loads at or after ``since``."""
    cutoff = timestamp_ntz_lit(since)
    change_type = (
        F.when(F.col("first_loadedat") >= cutoff, "inserted")
        .when(F.col("last_loadedat") >= cutoff, "updated")
        .otherwise("unchanged")
    )
    return transcripts.withColumn("change_kind", change_type)
