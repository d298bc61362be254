"""Find a column's most frequent values in a single pass, without shuffling the column."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The sketch's error is bounded by this factor times (row count / number of tracked items).
_SKETCH_ERROR_FACTOR = 3.5


def frequent_values(
    df: DataFrame, value: Column, support: float, error: float
) -> DataFrame:
    """Return ``value, approx_count, n_total`` for values with relative frequency >= ``support``.

    Nulls are excluded. Counts never underestimate, and overestimate by at most ``error`` times the
    exact ``n_total``; no value with a frequency below ``support - error`` is returned. ``error``
    must be less than half of ``support``. Each task builds a Spark frequent-items sketch, and the
    sketches are then merged.
    """
    sizes = F.lit(math.ceil(1 / (support - error))), F.lit(
        math.ceil(_SKETCH_ERROR_FACTOR / error)
    )
    top_k = F.call_function("approx_top_k", "value", *sizes).alias("top")
    summary = (
        df.select(value.alias("value"))
        .dropna()
        .agg(top_k, F.count("*").alias("n_total"))
    )
    candidates = summary.select(
        F.inline("top").alias("value", "approx_count"), "n_total"
    )
    return candidates.filter(
        F.col("approx_count") >= F.floor(support * F.col("n_total"))
    )
