"""First, last and top-N rows per key, reduced map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted ascending by the ``order`` columns."""
    return _select_per_key(df, keys, order, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key, sorted ascending by the ``order`` columns."""
    return _select_per_key(df, keys, order, F.max_by)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    For ``n`` up to 1,000 Spark applies the limit on both sides of the shuffle, so a hot key sends
    only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in keys]
    selected_row = agg_func(F.struct(*value_cols), F.struct(*order)).alias("_picked")
    return df.groupBy(*keys).agg(selected_row).select(*keys, "_picked.*")
