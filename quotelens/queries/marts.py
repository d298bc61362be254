"""Variants of the quote mart job, and maintenance queries for its target table."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.analytics.quotes import get_latest_run_rows
from quotelens.analytics.snapshots import count_rule_violations, diff_snapshots
from quotelens.functions.times import timestamp_ntz_lit
from quotelens.inference.chat_service import ChatEndpoint, ChatModel
from quotelens.inference.extractor import Extractor
from quotelens.inference.replay import ReplayModel
from quotelens.inference.rule_based import build_offline_extractor
from quotelens.operators.dialogs import filter_by_calls
from quotelens.operators.rules import QuoteRules, RecordCheck, check_types
from quotelens.plans.backfill import backfill
from quotelens.plans.merges import current_mart, merge_runs
from quotelens.plans.quote_mart import QuoteMartJob
from quotelens.queries.context import (
    ALL_CALLS,
    INITIAL_DATE,
    LAST_WEEK,
    MARKET,
    MODEL_NAME,
    PART_CHARS,
    RUN_TIME,
    SEGMENT,
    SINCE_INITIAL_DATE,
    read_calls,
    register_calls,
    create_scratch_database,
    table,
    template,
)
from quotelens.schemas import MART, MART_COLUMNS
from quotelens.settings import CallSelection
from quotelens.sources.frames import create_empty_df
from quotelens.sources.scratch import make_scratch_path, stage

# The environment variable that holds the base URL of the chat service.
CHAT_URL_SETTING = "QUOTELENS_CHAT_URL"

RUN_STOPPED_AT = datetime(2026, 1, 9)
FIRST_MERGED_RUN = date(2026, 1, 5)

CORRECTED_SPEECH_STATEMENT = r"""
WITH chosen AS (
    SELECT object_id AS dialog_id FROM dialogs WHERE startedat >= CAST(:start AS TIMESTAMP_NTZ)
), versions AS (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY loadedat DESC) AS age FROM phrases
), entries AS (
    SELECT dialog_entityid AS dialog_id,
           struct(startedat, speakertype, speakertype || ': ' || text AS line) AS entry
    FROM versions LEFT SEMI JOIN chosen ON dialog_entityid = dialog_id
    WHERE age = 1 AND speakertype IS NOT NULL AND text IS NOT NULL
    UNION ALL SELECT dialog_id, NULL FROM chosen
)
SELECT dialog_id, array_join(sort_array(collect_list(entry)).line, '\n') AS full_dialog_text
FROM entries GROUP BY dialog_id
"""


def quote_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quote mart from last week's calls by replaying logged model replies."""
    return _run_job(
        spark, data_dir, _build_replay_extractor(spark, data_dir, LAST_WEEK)
    )


def quote_mart_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quote mart, validating every record against the prompt's rules."""
    rules = QuoteRules(MARKET, table(spark, data_dir, "aliases"))
    return _run_job(
        spark, data_dir, _build_replay_extractor(spark, data_dir, LAST_WEEK, rules)
    )


def quote_mart_with_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quote mart, recovering complete records from truncated or malformed replies."""
    return _run_job(
        spark,
        data_dir,
        replace(_build_replay_extractor(spark, data_dir, LAST_WEEK), salvage=True),
    )


def quote_mart_offline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quote mart directly from the transcripts with the rule-based offline model."""
    return _run_job(spark, data_dir, _build_offline_extractor(spark, data_dir))


def quote_mart_live_model(
    spark: SparkSession, data_dir: str, model: ChatModel | None = None
) -> DataFrame:
    """Build the quote mart with a chat-completion service, by default at QUOTELENS_CHAT_URL."""
    if model is None:
        url = os.environ.get(CHAT_URL_SETTING)
        if not url:
            raise ValueError(
                f"set {CHAT_URL_SETTING} to the base URL of the chat service"
            )
        model = ChatModel(ChatEndpoint(url), MODEL_NAME)
    return _run_job(
        spark, data_dir, Extractor(template(spark, data_dir), model), waves=None
    )


def quote_mart_all_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract quotes from all calls with the offline model, chunking long transcripts."""
    job = _build_job(
        spark,
        data_dir,
        replace(_build_offline_extractor(spark, data_dir), part_chars=PART_CHARS),
    )
    job.mine(spark, ALL_CALLS, RUN_TIME.date())
    return _read_target_table(spark, job, MART)


def quote_mart_from_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the offline model on corrected transcripts for all segments, built with custom SQL."""
    job = _build_job(spark, data_dir, _build_offline_extractor(spark, data_dir))
    selection = CallSelection(start=INITIAL_DATE)
    job.mine_statement(spark, selection, RUN_TIME.date(), CORRECTED_SPEECH_STATEMENT)
    return _read_target_table(spark, job, MART)


def quote_mart_into_existing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert quotes from calls before the run date into a Parquet table of existing quotes."""
    selection = CallSelection(
        SEGMENT, INITIAL_DATE, datetime.combine(RUN_TIME, time.min)
    )
    job = _build_job(
        spark, data_dir, _build_replay_extractor(spark, data_dir, selection)
    )
    existing_quotes = get_latest_run_rows(table(spark, data_dir, "quote_history"))
    existing_quotes.select(*MART_COLUMNS).write.saveAsTable(job.target, "parquet")
    job.update(spark, selection)
    return spark.table(job.target)


def quote_mart_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the mart from the initial date in weekly windows, so no call is counted twice."""
    extractor = _build_replay_extractor(spark, data_dir, SINCE_INITIAL_DATE)
    staged_replay_model = ReplayModel(stage(extractor.model.replies, "replies"))
    job = _build_job(spark, data_dir, replace(extractor, model=staged_replay_model))
    backfill(spark, job, SEGMENT, INITIAL_DATE.date(), RUN_TIME.date())
    return _read_target_table(spark, job, f"window_start date, {MART}")


def quote_mart_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a run interrupted before publishing, and report the origin of each call's reply."""
    calls = read_calls(spark, data_dir, LAST_WEEK)
    reply_log = filter_by_calls(table(spark, data_dir, "replies"), calls)
    is_before_stop = F.col("asked_at") < timestamp_ntz_lit(RUN_STOPPED_AT)

    initial_extractor = Extractor(
        template(spark, data_dir), ReplayModel.latest(reply_log.filter(is_before_stop))
    )
    interrupted_job = _build_job(spark, data_dir, initial_extractor, waves=None)
    interrupted_job.ask(calls, table(spark, data_dir, "phrases"))

    resume_extractor = replace(
        initial_extractor, model=ReplayModel.earliest(reply_log.filter(~is_before_stop))
    )
    answers = (
        replace(interrupted_job, extractor=resume_extractor)
        .run(spark, SEGMENT, RUN_TIME)
        .answers
    )
    was_staged = F.col("was_staged")
    has_reply = F.isnotnull("reply")
    return answers.select(
        "dialog_id",
        F.when(was_staged, "staged")
        .when(has_reply, "asked")
        .otherwise("failed")
        .alias("origin"),
        F.when(has_reply, F.col("reply_id")).alias("reply_id"),
        "reply",
        (~was_staged).cast("int").alias("calls_after_restart"),
    )


def mart_upsert_by_dialog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert overlapping runs into one table, keeping only quotes from each call's latest run."""
    history = table(spark, data_dir, "quote_history")
    mart = current_mart(spark, make_scratch_path(spark, "mart"))
    is_initial_load = F.col("run_date") < FIRST_MERGED_RUN
    merge_runs(mart, history.filter(is_initial_load))
    merge_runs(mart, history.filter(~is_initial_load))
    return mart.read()


def mart_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes added, removed or changed when a later run reprocessed the same call."""
    return diff_snapshots(table(spark, data_dir, "quote_history"))


def mart_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each published run's violations of rules stated in the prompt but not enforced."""
    history = table(spark, data_dir, "quote_history")
    aliases = table(spark, data_dir, "aliases")
    return count_rule_violations(history, aliases, read_calls(spark, data_dir), MARKET)


def _build_replay_extractor(
    spark: SparkSession,
    data_dir: str,
    selection: CallSelection,
    check: RecordCheck = check_types,
) -> Extractor:
    reply_log = filter_by_calls(
        table(spark, data_dir, "replies"), read_calls(spark, data_dir, selection)
    )
    return Extractor(template(spark, data_dir), ReplayModel.latest(reply_log), check)


def _build_offline_extractor(spark: SparkSession, data_dir: str) -> Extractor:
    return build_offline_extractor(
        template(spark, data_dir), table(spark, data_dir, "aliases"), MARKET
    )


def _build_job(
    spark: SparkSession, data_dir: str, extractor: Extractor, waves: int | None = 1
) -> QuoteMartJob:
    """Build a job over the calls in ``data_dir``.

    Defaults to a single wave because the replay and offline models have no inference cost.
    """
    database = create_scratch_database(spark)
    sources = register_calls(spark, data_dir, database)
    return QuoteMartJob(
        sources, f"{database}.quotes", make_scratch_path(spark, "run"), extractor, waves
    )


def _run_job(
    spark: SparkSession, data_dir: str, extractor: Extractor, waves: int | None = 1
) -> DataFrame:
    job = _build_job(spark, data_dir, extractor, waves)
    job.run(spark, SEGMENT, RUN_TIME)
    return _read_target_table(spark, job, MART)


def _read_target_table(
    spark: SparkSession, job: QuoteMartJob, schema: str
) -> DataFrame:
    """Read the job's target table, or return an empty DataFrame if it does not exist.

    A job that extracts no quotes does not create the table.
    """
    empty_df = create_empty_df(spark, schema)
    if not spark.catalog.tableExists(job.target):
        return empty_df
    return spark.table(job.target).select(empty_df.columns)
