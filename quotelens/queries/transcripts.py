"""Queries that build transcripts and report on the source calls."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotelens.analytics import calls as profiles
from quotelens.analytics.source_quality import build_quality_report
from quotelens.functions.text import format_speaker_line
from quotelens.operators import transcripts
from quotelens.operators.dialogs import (
    call_phrases,
    number_phrases,
    padded_phrases,
    select_calls,
)
from quotelens.operators.mentions import competitor_dictionary
from quotelens.plans.etl import run_etl, size_report, validate_stage
from quotelens.plans.merges import merge_phrases, phrase_table
from quotelens.plans.transcripts import (
    extract_transcripts,
    refresh_transcripts,
    write_recent_transcripts,
    transcript_table,
    with_change_type,
)
from quotelens.queries.context import (
    LAST_WEEK,
    MARKET,
    PART_CHARS,
    RUN_TIME,
    SEGMENT,
    SINCE_INITIAL_DATE,
    WHOLE_SEGMENT,
    read_calls,
    loaded_before,
    register_calls,
    create_scratch_database,
    table,
)
from quotelens.sources.scratch import make_scratch_path, stage
from quotelens.sources.sinks import write_parquet

PHRASES_FIRST_STORED = datetime(2026, 1, 1)
TRANSCRIPTS_FIRST_STORED = datetime(2026, 1, 8)

CLIENT_LINES_STATEMENT = r"""
SELECT p.dialog_entityid AS dialog_id,
       array_join(
           sort_array(collect_list(struct(p.startedat, 'CLIENT: ' || p.text AS line))).line, '\n'
       ) AS full_dialog_text
FROM phrases p
LEFT SEMI JOIN dialogs d
  ON d.object_id = p.dialog_entityid
 AND d.split_entityid = :segment
 AND d.startedat >= CAST(:start AS TIMESTAMP_NTZ)
WHERE p.speakertype = 'CLIENT' AND p.text IS NOT NULL
GROUP BY p.dialog_entityid
"""


def transcripts_calendar_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a transcript per call since midnight a week ago, including silent calls, in ID order."""
    dialogs_df, phrases_df = register_calls(
        spark, data_dir, create_scratch_database(spark)
    ).read(spark)
    transcripts_df = transcripts.call_transcripts(
        select_calls(dialogs_df, LAST_WEEK), phrases_df
    )
    return transcripts_df.orderBy("dialog_id")


def transcripts_rolling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, validate and write transcripts for calls with speech from the last 168 hours."""
    sources = register_calls(spark, data_dir, create_scratch_database(spark))
    output_path = make_scratch_path(spark, "transcripts")
    return write_recent_transcripts(
        spark, sources, SEGMENT, RUN_TIME, output_path
    ).loaded


def custom_sql_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override the default extraction with custom SQL that selects only client phrases."""
    sources = register_calls(spark, data_dir, create_scratch_database(spark))
    extracted_df = extract_transcripts(
        spark, sources, SINCE_INITIAL_DATE, CLIENT_LINES_STATEMENT
    )
    validate_stage("raw_data", extracted_df)
    return extracted_df


def validated_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all calls' transcript lines in a validated ETL run and report each stage's size."""
    line = format_speaker_line("speakertype", "text").alias("line")

    def extract() -> DataFrame:
        phrases_df = call_phrases(
            read_calls(spark, data_dir), table(spark, data_dir, "phrases")
        )
        return stage(phrases_df, "extracted")

    def format_lines(phrases_df: DataFrame) -> DataFrame:
        return phrases_df.dropna(subset="speakertype").select(
            "dialog_id", "phrase_time", line
        )

    etl_result = run_etl(
        extract=extract,
        transform=format_lines,
        load=lambda lines_df: write_parquet(
            lines_df, make_scratch_path(spark, "lines")
        ),
    )
    return size_report(spark, etl_result.sizes)


def phrases_merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert redelivered and corrected phrases, keeping the latest version of each."""
    deliveries_df = table(spark, data_dir, "phrases")
    target_table = phrase_table(spark, make_scratch_path(spark, "phrases"))
    merge_phrases(
        target_table, deliveries_df.filter(loaded_before(PHRASES_FIRST_STORED))
    )
    merge_phrases(
        target_table, deliveries_df.filter(~loaded_before(PHRASES_FIRST_STORED))
    )
    return target_table.read()


def transcripts_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stored transcripts with late-arriving phrases, rebuilding only the affected calls."""
    calls_df = read_calls(spark, data_dir, WHOLE_SEGMENT)
    phrases_df = table(spark, data_dir, "phrases")
    target_table = transcript_table(spark, make_scratch_path(spark, "transcripts"))
    refresh_transcripts(
        target_table,
        calls_df,
        phrases_df.filter(loaded_before(TRANSCRIPTS_FIRST_STORED)),
    )
    refresh_transcripts(
        target_table, calls_df, phrases_df, since=TRANSCRIPTS_FIRST_STORED
    )
    refreshed_df = with_change_type(target_table.read(), TRANSCRIPTS_FIRST_STORED)
    return refreshed_df.drop("first_loadedat", "last_loadedat")


def transcript_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk every transcript, including the catch-all recording's, to fit the model's context."""
    phrases_df = padded_phrases(
        read_calls(spark, data_dir), table(spark, data_dir, "phrases")
    )
    return transcripts.transcript_parts(phrases_df, PART_CHARS)


def conversation_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build transcripts from a separate conversation log ordered by turn instead of timestamp."""
    conversations_df = table(spark, data_dir, "conversations")
    return transcripts.conversation_log_transcripts(
        conversations_df, "conv_id", "turn", "role", "text"
    )


def ordered_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each call's phrases chronologically; a silent call gets one null-padded row."""
    phrases_df = table(spark, data_dir, "phrases")
    return number_phrases(read_calls(spark, data_dir), phrases_df, keep_silent=True)


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quality issues in both source tables that drop, duplicate or reorder transcript lines."""
    return build_quality_report(
        table(spark, data_dir, "dialogs"), table(spark, data_dir, "phrases")
    )


def dialog_talk_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each call's length, client line count and number of speaker changes."""
    return profiles.compute_conversation_stats(table(spark, data_dir, "phrases"))


def competitor_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count competitor mentions per call by dictionary lookup, without a model."""
    competitors_df = competitor_dictionary(table(spark, data_dir, "aliases"), MARKET)
    return profiles.count_competitor_mentions(
        table(spark, data_dir, "phrases"), competitors_df
    )


def approx_transcript_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transcript lengths per segment to estimate context size and extraction cost."""
    return profiles.compute_transcript_size_stats(
        read_calls(spark, data_dir), table(spark, data_dir, "phrases")
    )


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent phrases: greetings, fillers and announcements that inflate prompts."""
    return profiles.find_frequent_phrases(table(spark, data_dir, "phrases"))
