"""Standalone queries for each step of the main job, for inspecting intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from quotelens.analytics.model_quality import get_reply_outcomes
from quotelens.functions.numbers import parse_commission_percent
from quotelens.functions.prompts import chat_request
from quotelens.functions.replies import extract_bracket_span, extract_fenced_json
from quotelens.functions.text import format_speaker_line
from quotelens.functions.variants import as_array, json_type
from quotelens.inference.calls import CallPolicy
from quotelens.inference.replay import replay_exchanges
from quotelens.inference.rule_based import RuleBasedModel
from quotelens.operators import replies, rules
from quotelens.operators.chat import parse_chat_responses
from quotelens.operators.dialogs import (
    PHRASE_ORDER,
    call_phrases,
    number_phrases,
    phrases_with_text,
)
from quotelens.operators.names import NAME_KINDS, with_canonical_names
from quotelens.operators.prompts import with_prompt
from quotelens.operators.strict_json import with_json
from quotelens.operators.transcripts import ordered_lines, transcript
from quotelens.plans.etl import size_report, validate_stage
from quotelens.plans.transcripts import extract_transcripts
from quotelens.queries.context import (
    INITIAL_DATE,
    MARKET,
    MODEL_NAME,
    RUN_TIME,
    SINCE_INITIAL_DATE,
    WHOLE_SEGMENT,
    read_calls,
    register_calls,
    create_scratch_database,
    table,
    template,
)
from quotelens.queries.transcripts import transcript_parts
from quotelens.schemas import OPTIONAL_FIELDS, QUOTE_HISTORY
from quotelens.settings import CallSelection
from quotelens.sources.catalog import read_table
from quotelens.sources.frames import create_empty_df
from quotelens.sources.snapshots import SnapshotTable

_RECORD_KEY = ("reply_id", "pos")
_TURN_COLUMNS = ("turn", "role", "text")


def scan_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the phrases table from the catalog by its qualified name."""
    return read_table(
        spark, register_calls(spark, data_dir, create_scratch_database(spark)).phrases
    )


def source_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL in DIALOG_EXTRACTION_SQL, or the default extraction since the initial date."""
    sources = register_calls(spark, data_dir, create_scratch_database(spark))
    return extract_transcripts(spark, sources, SINCE_INITIAL_DATE)


def filter_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls in the target segment."""
    return read_calls(spark, data_dir, WHOLE_SEGMENT)


def filter_lookback_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls since midnight seven days before the run."""
    return read_calls(spark, data_dir, CallSelection.calendar_lookback(None, RUN_TIME))


def filter_lookback_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls since 168 hours before the run."""
    return read_calls(spark, data_dir, CallSelection.rolling_lookback(None, RUN_TIME))


def filter_run_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls from the initial date (inclusive) to the run time (exclusive)."""
    return read_calls(spark, data_dir, CallSelection(None, INITIAL_DATE, RUN_TIME))


def filter_text_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phrases with non-null text, including empty strings."""
    return phrases_with_text(table(spark, data_dir, "phrases"))


def project_dialog_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four phrase columns used to build transcripts."""
    return phrases_with_text(table(spark, data_dir, "phrases")).select(
        "dialog_id", *PHRASE_ORDER
    )


def join_keep_empty_dialogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join calls to phrases; a call without speech gets one row with null phrase columns."""
    return call_phrases(
        read_calls(spark, data_dir), table(spark, data_dir, "phrases"), keep_silent=True
    )


def join_drop_empty_dialogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join calls to phrases, dropping calls without speech."""
    return call_phrases(read_calls(spark, data_dir), table(spark, data_dir, "phrases"))


def window_phrase_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each call's phrases chronologically, dropping calls without speech."""
    return number_phrases(
        read_calls(spark, data_dir), table(spark, data_dir, "phrases")
    )


def str_speaker_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each phrase as a transcript line, or null if the speaker or text is null."""
    line = format_speaker_line("speakertype", "text").alias("line")
    return table(spark, data_dir, "phrases").select("object_id", "loadedat", line)


def agg_ordered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each logged conversation's lines into an array ordered by turn."""
    lines = ordered_lines(*_TURN_COLUMNS).alias("lines")
    return _group_conversations(spark, data_dir).agg(lines)


def str_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each logged conversation's lines into a transcript."""
    return _group_conversations(spark, data_dir).agg(transcript(*_TURN_COLUMNS))


def sort_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the transcripts of all logged conversations by ascending ``dialog_id``."""
    return str_transcript(spark, data_dir).orderBy("dialog_id")


def str_render_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the default prompt for each transcript chunk."""
    chunks_df = transcript_parts(spark, data_dir).drop("n_lines")
    return with_prompt(chunks_df, template(spark, data_dir))


def json_chat_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chat request body for each transcript chunk."""
    request = chat_request(F.col("prompt"), MODEL_NAME).alias("request")
    return str_render_prompt(spark, data_dir).select(
        "dialog_id", "char_offset", request
    )


def model_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the offline rule-based model on the prompt for each transcript chunk."""
    model = RuleBasedModel(template(spark, data_dir), table(spark, data_dir, "aliases"))
    return model.answer(str_render_prompt(spark, data_dir).drop("prompt_chars"))


def model_isolate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded responses without retries, isolating each failure to its own call."""
    return _replay_recorded_responses(spark, data_dir, CallPolicy(max_retries=0))


def model_batch_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded responses in batches, retrying failed requests."""
    return _replay_recorded_responses(spark, data_dir, CallPolicy())


def json_chat_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the reply or error and the token usage from each HTTP response."""
    return parse_chat_responses(table(spark, data_dir, "http_exchanges")).select(
        "exchange_id", "reply", "error_text", "prompt_tokens", "completion_tokens"
    )


def filter_no_data_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out "no data found" replies."""
    return _read_replies_with_data(spark, data_dir).select(
        "reply_id", "dialog_id", "reply"
    )


def str_fenced_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first fenced JSON block from each logged reply."""
    fenced_json = extract_fenced_json(F.col("reply")).alias("fenced")
    return table(spark, data_dir, "replies").select("reply_id", fenced_json)


def str_bracket_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each logged reply's bracketed text, the fallback when no fenced JSON parses."""
    span = extract_bracket_span(F.col("reply")).alias("span")
    return table(spark, data_dir, "replies").select("reply_id", span)


def json_parse_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON type of each logged reply's fenced block, or null if strict parsing fails."""
    parsed_df = with_json(
        table(spark, data_dir, "replies"), "value", extract_fenced_json(F.col("reply"))
    )
    return parsed_df.select("reply_id", json_type(F.col("value")).alias("json_type"))


def json_recover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the JSON parsed from each reply's fenced block or fallback bracketed text."""
    return replies.with_reply_value(table(spark, data_dir, "replies")).select(
        "reply_id",
        "is_fenced",
        json_type(F.col("value")).alias("json_type"),
        F.array_size(as_array("value")).alias("n_elements"),
    )


def filter_nonempty_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replies that parse to a non-empty JSON array."""
    parsed_df = replies.parse_replies(_read_replies_with_data(spark, data_dir))
    return parsed_df.filter(F.col("status") == "ok").select(
        "reply_id", "dialog_id", "n_records"
    )


def agg_extraction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls and records by status and parse method across the whole reply log."""
    outcomes_df = get_reply_outcomes(table(spark, data_dir, "replies"))
    return outcomes_df.groupBy("status", "parse_method").agg(
        F.count_distinct("dialog_id").alias("n_dialogs"),
        F.sum("n_records").alias("n_records"),
    )


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each reply's array into one row per element, with its JSON type."""
    elements_df = replies.reply_elements(_read_replies_with_data(spark, data_dir))
    element_type = json_type(F.col("element")).alias("json_type")
    return elements_df.select(*_RECORD_KEY, "dialog_id", element_type)


def rule_dialog_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reply records where the ID echoed by the model does not match the call's ID."""
    id_mismatch = rules.has_id_mismatch().alias("wrong_echo")
    return _read_reply_records(spark, data_dir).select(
        *_RECORD_KEY, "dialog_id", "echoed_id", id_mismatch
    )


def rule_commission_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reply record's raw commission and its parsed percentage."""
    percent = parse_commission_percent(F.col("transfer_commission")).alias(
        "commission_percent"
    )
    return _read_reply_records(spark, data_dir).select(
        *_RECORD_KEY, "transfer_commission", percent
    )


def rule_canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each reply record's country, bank and currency to their canonical names."""
    normalized_df = with_canonical_names(
        _read_reply_records(spark, data_dir), table(spark, data_dir, "aliases")
    )
    return normalized_df.select(*_RECORD_KEY, *NAME_KINDS)


def rule_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's reject reason for a missing bank, country or commission, or null."""
    percent = parse_commission_percent(F.col("transfer_commission"))
    records_df = _read_reply_records(spark, data_dir).withColumn(
        "transfer_commission", percent
    )
    return records_df.select(
        *_RECORD_KEY, rules.missing_field_reason().alias("reject_reason")
    )


def rule_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's reject reason for an own-bank or domestic quote, or null."""
    reason = rules.exclusion_reason(MARKET).alias("reject_reason")
    return rule_canonical_names(spark, data_dir).select(*_RECORD_KEY, reason)


def rule_optional_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each reply record's missing optional fields with the default placeholder."""
    return rules.with_defaults(_read_reply_records(spark, data_dir)).select(
        *_RECORD_KEY, *OPTIONAL_FIELDS
    )


def project_typed_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reply records that conform to the mart's seven-column schema."""
    return rules.accepted_records(
        rules.judge_replies(_read_replies_with_data(spark, data_dir))
    )


def agg_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reply records that conform to the mart schema."""
    return project_typed_mart(spark, data_dir).agg(F.count("*").alias("n_records"))


def agg_validate_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and column counts for the job's three inputs, warning if any is empty."""
    table_names = ("dialogs", "phrases", "replies")
    sizes = [validate_stage(name, table(spark, data_dir, name)) for name in table_names]
    return size_report(spark, sizes)


def sink_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the quote history as a catalog table with one partition per run, and read it back."""
    mart = SnapshotTable(spark, f"{create_scratch_database(spark)}.quotes")
    history_df = table(spark, data_dir, "quote_history")
    return (
        mart.read()
        if mart.publish(history_df)
        else create_empty_df(spark, QUOTE_HISTORY)
    )


def sink_skip_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history through the run date, then any later runs; an empty batch is a no-op."""
    mart = SnapshotTable(spark, f"{create_scratch_database(spark)}.quotes")
    history_df = table(spark, data_dir, "quote_history")
    is_later_run = F.col("run_date") > RUN_TIME.date()
    n_published = mart.publish(history_df.filter(~is_later_run)) + mart.publish(
        history_df.filter(is_later_run)
    )
    return mart.read() if n_published else create_empty_df(spark, QUOTE_HISTORY)


def _group_conversations(spark: SparkSession, data_dir: str) -> GroupedData:
    return table(spark, data_dir, "conversations").groupBy(
        F.col("conv_id").alias("dialog_id")
    )


def _read_replies_with_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return replies.replies_with_data(table(spark, data_dir, "replies"))


def _read_reply_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return replies.reply_records(_read_replies_with_data(spark, data_dir)).filter(
        "is_object"
    )


def _replay_recorded_responses(
    spark: SparkSession, data_dir: str, policy: CallPolicy
) -> DataFrame:
    responses_df = replay_exchanges(table(spark, data_dir, "http_exchanges"), policy)
    return parse_chat_responses(responses_df).select(
        "dialog_id", "attempts", "reply", "error_text"
    )
