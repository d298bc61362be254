"""Queries for validating extracted records and maintaining the alias dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.analytics.dictionary_upkeep import (
    cluster_bank_spellings,
    resolve_successor_names,
    find_unknown_names,
)
from quotelens.analytics.record_audits import check_grounding, find_echoed_id_mismatches
from quotelens.functions.numbers import (
    parse_fee_amount,
    parse_fee_percent,
    extract_percentages,
)
from quotelens.operators.names import NAME_KINDS, with_canonical_names
from quotelens.operators.rules import QuoteRules, with_defaults
from quotelens.plans.records import route_records
from quotelens.queries.context import MARKET, read_calls, table
from quotelens.schemas import OPTIONAL_FIELDS
from quotelens.sources.scratch import make_scratch_path


def records_commission_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each commission as a percentage and label it 'single', 'range' or 'unreadable'."""
    percentages = extract_percentages(F.col("transfer_commission")).alias("found")
    first = F.get("found", 0)
    second = F.get("found", 1)
    percent = F.coalesce((first + second) / 2, first).alias("commission_percent")
    value_kind = F.when(second.isNotNull(), "range").when(first.isNotNull(), "single")
    parsed_df = _read_staged_records(spark, data_dir).select("record_id", percentages)
    return parsed_df.select(
        "record_id", percent, value_kind.otherwise("unreadable").alias("reading")
    )


def records_canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each record's country, bank and currency with their canonical names."""
    canonical_df = with_canonical_names(
        _read_staged_records(spark, data_dir), table(spark, data_dir, "aliases")
    )
    return canonical_df.select("record_id", *NAME_KINDS, "n_matched")


def records_accept_or_reject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records as accepted quotes or rejects, and return each record's validation verdict."""
    rules = QuoteRules(MARKET, table(spark, data_dir, "aliases"))
    routed_records = route_records(
        _read_staged_records(spark, data_dir),
        rules,
        make_scratch_path(spark, "records"),
    )
    return routed_records.judged.select("record_id", "dialog_id", "verdict")


def records_optional_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill optional fields with defaults and parse the FX control fee's percentage and amount."""
    fee = F.col("fx_control_cost")
    return with_defaults(_read_staged_records(spark, data_dir)).select(
        "record_id",
        *OPTIONAL_FIELDS,
        parse_fee_percent(fee).alias("fee_percent"),
        parse_fee_amount(fee).alias("fee_amount"),
    )


def records_id_echo_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records where the model echoed the wrong call ID, and any call that ID refers to."""
    return find_echoed_id_mismatches(
        _read_staged_records(spark, data_dir), read_calls(spark, data_dir)
    )


def records_grounding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hallucinations by checking each record's bank and country against its transcript."""
    phrases = table(spark, data_dir, "phrases")
    aliases = table(spark, data_dir, "aliases")
    return check_grounding(_read_staged_records(spark, data_dir), phrases, aliases)


def unknown_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names missing from the alias dictionary and suggest the closest match for each."""
    return find_unknown_names(
        _read_staged_records(spark, data_dir), table(spark, data_dir, "aliases")
    )


def bank_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster bank name spellings to discover competitors missing from the alias dictionary."""
    return cluster_bank_spellings(_read_staged_records(spark, data_dir))


def bank_successor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve renames and mergers to map historical quotes to each bank's current name."""
    history = table(spark, data_dir, "quote_history")
    aliases = table(spark, data_dir, "aliases")
    return resolve_successor_names(history, aliases)


def _read_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "staged_records")
