"""Select and prepare the input quotes for the pricing reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.operators.joins import join_skewed

BANK = "competitor_bank"
COUNTRY = "transfer_country"
COMMISSION = "transfer_commission"
OFFER_KEYS = (BANK, COUNTRY)

MIN_PERCENT, MAX_PERCENT = 0.0, 100.0


def is_plausible_commission() -> Column:
    """Check whether the commission is in the valid percentage range; false for NaN."""
    return F.col(COMMISSION).between(MIN_PERCENT, MAX_PERCENT)


def get_latest_run_rows(history: DataFrame) -> DataFrame:
    """Return the rows from each call's latest run, so overlapping runs do not double count it."""
    latest = history.groupBy("dialog_id").agg(F.max("run_date").alias("run_date"))
    return join_skewed(history, latest, ["dialog_id", "run_date"], "left_semi")


def get_current_quotes(history: DataFrame) -> DataFrame:
    """Return the rows from ``get_latest_run_rows`` that have a plausible commission."""
    return get_latest_run_rows(history).filter(is_plausible_commission())


def with_call_time(quotes: DataFrame, dialogs: DataFrame) -> DataFrame:
    """Add the call start time as ``quoted_at``, dropping quotes that have none."""
    start_times = dialogs.filter(F.isnotnull("startedat")).select(
        F.col("object_id").alias("dialog_id"), F.col("startedat").alias("quoted_at")
    )
    return join_skewed(quotes, start_times, ["dialog_id"])
