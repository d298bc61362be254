"""Audits of the quote mart's published snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelens.analytics.quotes import (
    BANK,
    COMMISSION,
    COUNTRY,
    OFFER_KEYS,
    is_plausible_commission,
)
from quotelens.functions.numbers import is_finite
from quotelens.functions.text import is_missing
from quotelens.operators.joins import join_skewed
from quotelens.operators.names import with_canonical_names
from quotelens.settings import Market

# A sketch retains 2 ** 14 hashes: counts are exact up to that, with a 0.8% standard error above.
REACH_SKETCH_BITS = 14


def diff_snapshots(history: DataFrame) -> DataFrame:
    """Return the offers that were 'added', 'removed' or 'changed' when a call was reprocessed.

    Each offer's row count and minimum finite commission are compared with the previous run that
    included the same call.
    """
    run_window = Window.partitionBy("dialog_id").orderBy("run_date")
    adjacent_runs = (
        history.select("dialog_id", "run_date")
        .distinct()
        .withColumn("previous", F.lag("run_date").over(run_window))
        .withColumn("next", F.lead("run_date").over(run_window))
    )

    # Each row is used twice: as the new side of its run's diff and the old side of the next run's.
    def build_diff_side(is_new: bool, run_col: str, previous_run_col: str) -> Column:
        return F.struct(
            F.lit(is_new).alias("is_new"),
            F.col(run_col).alias("run_date"),
            F.col(previous_run_col).alias("previous_run_date"),
        )

    diff_sides = F.array(
        build_diff_side(True, "run_date", "previous"),
        build_diff_side(False, "next", "run_date"),
    )
    is_new = F.col("is_new")
    commission = F.col(COMMISSION)
    grouped = (
        join_skewed(
            history.filter(is_finite(commission)),
            adjacent_runs,
            ["dialog_id", "run_date"],
        )
        .select("dialog_id", *OFFER_KEYS, COMMISSION, F.inline(diff_sides))
        .dropna(subset=["run_date", "previous_run_date"])
        .groupBy("dialog_id", "run_date", *OFFER_KEYS, "previous_run_date")
    )
    old_count = F.count_if(~is_new)
    new_count = F.count_if(is_new)
    old_min = F.min(F.when(~is_new, commission))
    new_min = F.min(F.when(is_new, commission))
    change_kind = (
        F.when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .when((old_count != new_count) | (old_min != new_min), "changed")
    )
    return grouped.agg(
        change_kind.alias("change_kind"),
        old_count.alias("old_count"),
        new_count.alias("new_count"),
        old_min.alias("old_min"),
        new_min.alias("new_min"),
    ).filter(F.isnotnull("change_kind"))


def count_rule_violations(
    history: DataFrame, aliases: DataFrame, calls: DataFrame, market: Market
) -> DataFrame:
    """Count the rows per run that violate each rule stated in the prompt but not enforced."""

    def weighted_count_if(condition: Column, weight_col: str) -> Column:
        return F.sum(F.when(condition, F.col(weight_col)).otherwise(0))

    distinct_rows = history.groupBy(history.columns).count().drop("transfer_currency")
    canonicalized = with_canonical_names(
        distinct_rows.withColumn("lacks_name", is_missing(BANK) | is_missing(COUNTRY)),
        aliases,
    )
    violation_counts = {
        "n_repeats": F.sum(F.col("count") - 1),
        "n_missing_name": weighted_count_if(F.col("lacks_name"), "count"),
        "n_own_bank": weighted_count_if(F.col(BANK) == market.own_bank, "count"),
        "n_domestic": weighted_count_if(F.col(COUNTRY) == market.home_country, "count"),
        "n_bad_commission": weighted_count_if(~is_plausible_commission(), "count"),
    }
    per_call = canonicalized.groupBy("run_date", "dialog_id").agg(
        F.sum("count").alias("n_rows"),
        *(total.alias(name) for name, total in violation_counts.items()),
    )
    known_calls = calls.select("dialog_id", F.lit(True).alias("is_known"))
    return (
        per_call.join(known_calls, "dialog_id", "left")
        .groupBy("run_date")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_dialogs"),
            *(F.sum(name).alias(name) for name in violation_counts),
            weighted_count_if(F.isnull("is_known"), "n_rows").alias("n_unknown_dialog"),
        )
    )


def estimate_competitor_reach(history: DataFrame) -> DataFrame:
    """Estimate the number of distinct calls that quote each bank, per run and cumulatively.

    Runs overlap, so their theta sketches are merged instead of summing their counts. Unlike
    HyperLogLog, a theta sketch gives an estimate that does not depend on row order.
    """
    run_sketches = history.groupBy(BANK, "run_date").agg(
        F.count("*").alias("n_rows"),
        F.theta_sketch_agg("dialog_id", REACH_SKETCH_BITS).alias("calls"),
    )
    cumulative_window = Window.partitionBy(BANK).orderBy("run_date")
    cumulative_sketch = F.theta_union_agg("calls", REACH_SKETCH_BITS).over(
        cumulative_window
    )
    return run_sketches.select(
        BANK,
        "run_date",
        "n_rows",
        F.theta_sketch_estimate("calls").alias("dialogs_in_run"),
        F.theta_sketch_estimate(cumulative_sketch).alias("dialogs_to_date"),
    )
