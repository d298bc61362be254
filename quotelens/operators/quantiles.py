"""Exact and approximate order statistics per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.operators.ordering import HOT_ROWS, with_running_total
from quotelens.sources.scratch import stage

# The relative rank error of an approximate percentile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def describe(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int] = (50,),
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Compute ``n``, ``min``, ``mean``, ``max`` and exact percentiles (e.g. ``p50``) per group.

    Uses the nearest-rank method: percentile p is the value at rank ceil(p% of n), so it is always
    an observed value. Nulls are ignored. Only the counts of distinct values are shuffled, and
    unlike with the built-in exact percentile, no task has to hold a group's entire histogram.
    """
    counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_n"))
    )
    ranked = with_running_total(
        stage(counts, "histogram"),
        keys,
        [value_col],
        F.col("_n"),
        "_rank",
        "_size",
        hot_rows,
    )
    percentile_cols = [
        F.min(
            F.when(F.col("_rank") * 100 >= F.col("_size") * p, F.col(value_col))
        ).alias(f"p{p}")
        for p in percentiles
    ]
    return ranked.groupBy(*keys).agg(
        F.sum("_n").alias("n"),
        F.min(value_col).alias("min"),
        (F.sum(F.col(value_col) * F.col("_n")) / F.sum("_n")).alias("mean"),
        F.max(value_col).alias("max"),
        *percentile_cols,
    )


def estimated_percentiles(
    value_col: str, percentiles: Sequence[int]
) -> dict[str, Column]:
    """Return approximate percentile aggregates, keyed by names such as ``p50``.

    All share one bounded-size sketch. Results are observed values, non-decreasing in percentile.
    """
    estimates = F.percentile_approx(
        value_col, [p / 100 for p in percentiles], SKETCH_ACCURACY
    )
    return {f"p{p}": estimates[index] for index, p in enumerate(percentiles)}
