"""Join helpers that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.functions.times import timestamp_ntz_lit
from quotelens.sources.frames import quote_column_names

MAX_BROADCAST_BYTES = 32 * 2**20

_ROW_OVERHEAD_BYTES = 16
_FORCE_SPLIT_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join where ``rows`` may have hot keys.

    Adaptive query execution (AQE) splits a hot key across tasks, but only if both inputs come
    directly from a shuffle and no downstream step relies on the join's partitioning. That excludes
    the two most common cases: a lookup aggregated by the join key, and a subsequent grouping by
    that key. Also joining on a copy of the key forces dedicated shuffles, so the join can always
    be split. A lookup under the session's broadcast threshold is still broadcast.
    """
    key_copy = F.col(keys[0])
    return (
        rows.withColumn("_key_copy", key_copy)
        .join(lookup.withColumn("_key_copy", key_copy), [*keys, "_key_copy"], how)
        .drop("_key_copy")
    )


@contextmanager
def splitting_hot_keys(spark: SparkSession) -> Iterator[None]:
    """Force AQE skew join optimization for joins run in this context, including in user SQL."""
    previous_value = spark.conf.get(_FORCE_SPLIT_SETTING)
    spark.conf.set(_FORCE_SPLIT_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_FORCE_SPLIT_SETTING, previous_value)


def filter_by_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Filter a large table to the rows whose keys appear in ``keys_df`` (a left semi join).

    ``keys_df`` is scanned first for statistics, so it should be cheap to read. The range of its
    first key is pushed down to the scan: if ids increase over time, a weekly run skips the files
    of earlier weeks. The keys are broadcast if they fit in ``max_broadcast_bytes``; otherwise a
    shuffle join is used.
    """
    keys_df = keys_df.select(*keys)
    row_bytes = F.octet_length(F.concat_ws("", *keys)) + _ROW_OVERHEAD_BYTES
    size, min_key, max_key = keys_df.agg(
        F.sum(row_bytes), F.min(keys[0]), F.max(keys[0])
    ).first()
    if min_key is None:
        return rows.limit(0)
    if dict(keys_df.dtypes)[keys[0]] == "timestamp_ntz":
        min_key = timestamp_ntz_lit(min_key)
        max_key = timestamp_ntz_lit(max_key)
    in_range = rows.filter(F.col(keys[0]).between(min_key, max_key))
    if size <= max_broadcast_bytes:
        matched = in_range.join(F.broadcast(keys_df), list(keys), "left_semi")
    else:
        matched = join_skewed(in_range, keys_df.distinct(), keys, "left_semi")
    return matched.select(quote_column_names(rows))
