"""Streaming jobs, each run until it has processed all available input files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotelens.inference.rule_based import build_offline_extractor
from quotelens.operators.dialogs import select_calls
from quotelens.operators.mentions import competitor_dictionary
from quotelens.queries.context import (
    MARKET,
    WHOLE_SEGMENT,
    read_table_stream,
    table,
    template,
)
from quotelens.schemas import DIALOGS, HTTP_EXCHANGES, PHRASES, QUOTE_HISTORY, REPLIES
from quotelens.sources.scratch import make_scratch_path
from quotelens.streaming.monitors import (
    ModelHealth,
    UnansweredCalls,
    union_calls_and_answers,
)
from quotelens.streaming.phrases import (
    CallSessions,
    LiveTranscripts,
    PhraseIngest,
    SlidingWindowMentions,
)
from quotelens.streaming.quotes import CallsToQuotes, LatestPrices, RepliesToQuotes


def stream_phrase_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the phrase stream, deduplicating deliveries and quarantining invalid rows."""
    return PhraseIngest(spark, _folder(spark)).catch_up(
        _read_phrase_stream(spark, data_dir)
    )


def stream_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each call's transcript as its phrases arrive."""
    read_dialogs = partial(table, spark, data_dir, "dialogs")
    job = LiveTranscripts(spark, _folder(spark), read_dialogs, WHOLE_SEGMENT)
    return job.catch_up(_read_phrase_stream(spark, data_dir))


def stream_call_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each call's phrases, splitting on gaps longer than two minutes."""
    return CallSessions(spark, _folder(spark)).catch_up(
        _read_phrase_stream(spark, data_dir)
    )


def stream_trailing_week_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions of each competitor over a seven-day sliding window as phrases arrive."""
    competitors_df = competitor_dictionary(table(spark, data_dir, "aliases"), MARKET)
    return SlidingWindowMentions(spark, _folder(spark), competitors_df).catch_up(
        _read_phrase_stream(spark, data_dir)
    )


def stream_calls_to_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job as a stream, from incoming phrases through the offline model to the mart."""
    aliases_df = table(spark, data_dir, "aliases")
    extractor = build_offline_extractor(template(spark, data_dir), aliases_df, MARKET)
    read_dialogs = partial(table, spark, data_dir, "dialogs")
    job = CallsToQuotes(spark, _folder(spark), read_dialogs, WHOLE_SEGMENT, extractor)
    return job.catch_up(_read_phrase_stream(spark, data_dir))


def stream_quote_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the mart as replies arrive; a call's latest answer replaces its previous quotes."""
    replies_df = read_table_stream(spark, data_dir, "replies", REPLIES)
    return RepliesToQuotes(spark, _folder(spark)).catch_up(replies_df)


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest price per bank and destination from the quote history stream."""
    history_df = read_table_stream(spark, data_dir, "quote_history", QUOTE_HISTORY)
    return LatestPrices(spark, _folder(spark)).catch_up(history_df)


def stream_model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly chat service health metrics, flagging hours in which most requests fail."""
    exchanges_df = read_table_stream(spark, data_dir, "http_exchanges", HTTP_EXCHANGES)
    return ModelHealth(spark, _folder(spark)).catch_up(exchanges_df)


def stream_unanswered_dialogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming calls to incoming replies and flag calls not answered within 24 hours."""
    calls_df = select_calls(
        read_table_stream(spark, data_dir, "dialogs", DIALOGS), WHOLE_SEGMENT
    )
    events_df = union_calls_and_answers(
        calls_df, read_table_stream(spark, data_dir, "replies", REPLIES)
    )
    return UnansweredCalls(spark, _folder(spark)).catch_up(events_df)


def _read_phrase_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "phrases", PHRASES)


def _folder(spark: SparkSession) -> str:
    return make_scratch_path(spark, "stream")
