"""Data quality checks for source issues that drop, duplicate or reorder transcript lines."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.functions.times import interval
from quotelens.schemas import DIALOGS, PHRASES, validate_columns

LATE_ARRIVAL_THRESHOLD = timedelta(hours=1)


def build_quality_report(dialogs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return ``check_name, n_failed, n_checked`` for eleven checks; a row may fail several.

    Raises ``SchemaError`` if a required column is missing or has the wrong type.
    """
    validate_columns(dialogs, DIALOGS, "dialogs")
    validate_columns(phrases, PHRASES, "phrases")
    conditions = _phrase_failure_conditions()
    calls = dialogs.join(
        _count_failures_per_call(phrases, conditions),
        F.col("object_id") == F.col("dialog_entityid"),
        "full",
    )
    has_dialog = F.isnotnull("object_id")
    failure_counts = {
        "dialog_null_segment": F.count_if(has_dialog & F.isnull("split_entityid")),
        "dialog_null_start": F.count_if(has_dialog & F.isnull("startedat")),
        "dialog_no_text": F.count_if(
            has_dialog & F.col("n").eqNullSafe(F.col("phrase_null_text"))
        ),
        "phrase_no_dialog": F.sum(F.when(~has_dialog, F.col("n"))),
        **{name: F.sum(name) for name in conditions},
        "phrase_redelivered": F.sum("n") - F.sum("n_phrase_ids"),
        "phrase_tied_time": F.sum("n_tied"),
    }
    checks = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.coalesce(n_failed, F.lit(0)).alias("n_failed"),
            _total_row_count(name).alias("n_checked"),
        )
        for name, n_failed in failure_counts.items()
    ]
    phrase_id_count = phrases.agg(F.count_distinct("object_id").alias("n_phrase_ids"))
    totals = calls.unionByName(phrase_id_count, allowMissingColumns=True)
    return totals.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))


def compute_daily_load_totals(phrases: DataFrame) -> DataFrame:
    """Compute control totals per load date for reconciliation with the recorder's export."""
    return phrases.groupBy(F.to_date("loadedat").alias("load_date")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("dialog_entityid").alias("n_dialogs"),
        F.count_if(F.isnull("text")).alias("n_null_text"),
        F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("text_chars"),
        F.min("startedat").alias("first_started"),
        F.max("startedat").alias("last_started"),
    )


def _phrase_failure_conditions() -> dict[str, Column]:
    """Return the row-level failure conditions for phrases, keyed by check name."""
    return {
        "phrase_null_text": F.isnull("text"),
        "phrase_blank_text": F.trim("text") == "",
        "phrase_null_speaker": F.isnull("speakertype"),
        "phrase_null_time": F.isnull("startedat"),
        "phrase_late": F.col("loadedat")
        > F.col("startedat") + interval(LATE_ARRIVAL_THRESHOLD),
    }


def _count_failures_per_call(
    phrases: DataFrame, conditions: dict[str, Column]
) -> DataFrame:
    per_timestamp = phrases.groupBy("dialog_entityid", "startedat").agg(
        F.count("*").alias("n"),
        (F.min("object_id") != F.max("object_id")).alias("is_shared"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    is_tied = (
        F.col("is_shared") & F.isnotnull("dialog_entityid") & F.isnotnull("startedat")
    )
    return per_timestamp.groupBy("dialog_entityid").agg(
        F.sum(F.when(is_tied, F.col("n"))).alias("n_tied"),
        *(F.sum(name).alias(name) for name in ("n", *conditions)),
    )


def _total_row_count(check_name: str) -> Column:
    if check_name.startswith("dialog_"):
        return F.count("object_id")
    return F.coalesce(F.sum("n"), F.lit(0))
