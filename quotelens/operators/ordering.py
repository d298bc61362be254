"""Skew-tolerant window functions: row numbers, running totals and previous values.

A standard window sends each group to one task. Here a first pass over the keys counts the rows per
group. Regular groups use a standard window. Hot groups are range-partitioned into consecutive
slices; each slice is windowed independently and combined with an aggregate of the preceding slices.

``order`` always sorts ascending, with nulls first.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelens.sources.scratch import stage

# Row count above which a group is treated as hot. Slices are a few times smaller than this, since
# several of them may hash to the same task.
HOT_ROWS = 100_000
_SLICES_PER_HOT_ROWS = 4

# Caps the number of slices and of sliced groups, which bounds the broadcast summary. Past the cap,
# slices get larger, and any unsliced group holds less than 1/20,000 of the rows.
MAX_SLICES = 20_000


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Add a 1-based row number per group, or a global one if ``keys`` is empty."""
    return with_running_total(df, keys, order, F.lit(1), output_col, hot_rows=hot_rows)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weight: Column,
    output_col: str,
    group_total: str | None = None,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Add the inclusive cumulative sum of ``weight`` per group, and optionally the group total."""
    groups = _SlicedGroups(df, keys, order, hot_rows)

    def summarize_slices(hot_df: DataFrame) -> DataFrame:
        slices = hot_df.groupBy(*groups.slice_key).agg(F.sum(weight).alias("_sum"))
        preceding_sum = F.sum("_sum").over(groups.earlier_slices)
        other_sum = F.sum("_sum").over(groups.all_slices) - F.col("_sum")
        return slices.withColumns(
            {"_before": preceding_sum, "_others": other_sum}
        ).drop("_sum")

    def add_offset(local_sum: Column, offset_col: str) -> Column:
        return (
            local_sum + F.coalesce(offset_col, F.lit(0))
            if groups.any_hot
            else local_sum
        )

    running_window = groups.in_slice.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    new_cols = {output_col: add_offset(F.sum(weight).over(running_window), "_before")}
    if group_total:
        full_window = groups.in_slice.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        new_cols[group_total] = add_offset(F.sum(weight).over(full_window), "_others")
    return (
        groups.rows(summarize_slices)
        .withColumns(new_cols)
        .select(*df.columns, *new_cols)
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    exprs: Mapping[str, Column],
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Add each named expression's last non-null value over the group's preceding rows.

    Rows that tie on ``order`` must have the same values for these expressions.
    """
    groups = _SlicedGroups(df, keys, order, hot_rows)
    fallback_cols = {name: f"_carried_{name}" for name in exprs}

    def summarize_slices(hot_df: DataFrame) -> DataFrame:
        last_values = [
            F.max_by(expr, F.when(expr.isNotNull(), F.struct(*order))).alias(
                fallback_cols[name]
            )
            for name, expr in exprs.items()
        ]
        slices = hot_df.groupBy(*groups.slice_key).agg(*last_values)
        return slices.withColumns(
            {
                name: F.last(name, True).over(groups.earlier_slices)
                for name in fallback_cols.values()
            }
        )

    preceding_window = groups.in_slice.rowsBetween(Window.unboundedPreceding, -1)
    new_cols = {
        name: F.last(expr, True).over(preceding_window) for name, expr in exprs.items()
    }
    if groups.any_hot:
        new_cols = {
            name: F.coalesce(expr, fallback_cols[name])
            for name, expr in new_cols.items()
        }
    return (
        groups.rows(summarize_slices)
        .withColumns(new_cols)
        .select(*df.columns, *new_cols)
    )


class _SlicedGroups:
    """A DataFrame split into regular groups and sliced hot groups; no keys means one hot group."""

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str], hot_rows: int
    ):
        self.slice_key = ["_group", *keys, "_slice"]
        window = Window.partitionBy("_group", *keys).orderBy("_slice")
        self.earlier_slices = window.rowsBetween(Window.unboundedPreceding, -1)
        self.all_slices = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        # Identify groups by hash: a collision only causes an extra group to be sliced.
        group_hash = F.xxhash64(F.lit(0), *keys)
        sizes = df.groupBy(group_hash.alias("_group")).count()
        hot_groups = sizes.filter(F.col("count") > (hot_rows if keys else 0)).orderBy(
            F.desc("count")
        )
        hot_sizes = dict(hot_groups.limit(MAX_SLICES).collect())
        self.any_hot = bool(hot_sizes)

        self._ordinary = df
        self.in_slice = Window.partitionBy(*keys).orderBy(*order)
        if self.any_hot:
            is_hot = group_hash.isin(list(hot_sizes))
            n_slices = (
                math.ceil(sum(hot_sizes.values()) / hot_rows) * _SLICES_PER_HOT_ROWS
            )
            self._ordinary = df.filter(~is_hot).withColumn("_slice", F.lit(0))
            hot_df = df.filter(is_hot).withColumn("_group", group_hash)
            self._hot = _split_into_slices(
                hot_df, [*keys, *order], min(n_slices, MAX_SLICES)
            )
            self.in_slice = self.in_slice.partitionBy(*keys, "_slice")

    def rows(self, summarize_slices: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return all rows, adding ``_slice`` if any group is hot and summaries to the hot rows."""
        if not self.any_hot:
            return self._ordinary
        # A struct join key is null-safe: null keys compare as equal, as they do in a window.
        join_key = F.struct(*self.slice_key)
        summary = (
            summarize_slices(self._hot)
            .withColumn("_id", join_key)
            .drop(*self.slice_key)
        )
        hot_df = self._hot.withColumn("_id", join_key).join(F.broadcast(summary), "_id")
        return self._ordinary.unionByName(hot_df, allowMissingColumns=True)


def _split_into_slices(df: DataFrame, order: Sequence[str], n_slices: int) -> DataFrame:
    # Break ties by input partition ID so that even many identical rows are spread across slices.
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        n_slices, *order, "_origin"
    )
    # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
    return stage(
        partitioned.withColumn("_slice", F.spark_partition_id()).drop("_origin"),
        "slices",
    )
