"""Price trend analytics. All functions take quotes with the call timestamp, ``quoted_at``.

Window functions run over pre-aggregated days, weeks or hours, so partition size is bounded by the
date range and is not skewed by a popular bank or destination.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotelens.analytics.quotes import COMMISSION, COUNTRY, OFFER_KEYS
from quotelens.functions.times import interval, week_start, time_bucket
from quotelens.operators.joins import join_skewed
from quotelens.operators.quantiles import describe
from quotelens.sources.scratch import stage

_HOUR = timedelta(hours=1)
_DAYS_PER_WEEK = 7
_MARKET_WINDOW_PARTS = ("first_hour", "whole_hours", "own_hour")


def compute_weekly_trend(quotes: DataFrame) -> DataFrame:
    """Compute each offer's weekly mean commission, with the previous-week and market means."""
    weekly_totals = quotes.groupBy(
        *OFFER_KEYS, week_start("quoted_at").alias("week_start")
    ).agg(F.count("*").alias("n_quotes"), F.sum(COMMISSION).alias("total"))
    weekly_totals = stage(weekly_totals, "weeks")
    market_means = weekly_totals.groupBy(COUNTRY, "week_start").agg(
        (F.sum("total") / F.sum("n_quotes")).alias("market_mean")
    )
    offer_window = Window.partitionBy(*OFFER_KEYS).orderBy(F.unix_date("week_start"))
    previous_week_window = offer_window.rangeBetween(-_DAYS_PER_WEEK, -_DAYS_PER_WEEK)
    mean = F.col("total") / F.col("n_quotes")
    return join_skewed(weekly_totals, market_means, [COUNTRY, "week_start"]).select(
        *OFFER_KEYS,
        "week_start",
        "n_quotes",
        mean.alias("mean_commission"),
        F.max(mean).over(previous_week_window).alias("previous_mean"),
        "market_mean",
    )


def build_tariff_periods(quotes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each offer's daily median commission.

    The latest period has a null ``valid_to``. Days without quotes do not end a period.
    """
    daily_stats = describe(
        quotes.withColumn("day", F.to_date("quoted_at")),
        [*OFFER_KEYS, "day"],
        COMMISSION,
    )
    offer_window = Window.partitionBy(*OFFER_KEYS).orderBy("day")
    is_change = ~F.col("p50").eqNullSafe(F.lag("p50").over(offer_window))
    periods = (
        daily_stats.withColumn("is_change", is_change)
        .withColumn("period", F.count_if("is_change").over(offer_window))
        .groupBy(*OFFER_KEYS, "period")
        .agg(
            F.min("day").alias("valid_from"),
            F.min("p50").alias("commission"),
            F.sum("n").alias("n_quotes"),
        )
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy(*OFFER_KEYS).orderBy("period")
    )
    return periods.select(
        *OFFER_KEYS, "valid_from", valid_to.alias("valid_to"), "commission", "n_quotes"
    )


def with_trailing_market(quotes: DataFrame, hours: int = 168) -> DataFrame:
    """Add trailing ``n_market``, ``market_mean`` and ``market_min`` for each quote's destination.

    The trailing window is ``[quoted_at - hours, quoted_at)``. A range window would put a whole
    destination into one task, and a range join would produce a row per pair of quotes. Instead,
    three partial aggregates are combined: the end of the window's first clock hour, the whole hours
    in between, and the start of the quote's own hour. No partition spans more than an hour's calls.
    """
    if hours < 2:
        raise ValueError("the market must span at least two hours")
    input_columns = quotes.columns
    quotes = stage(
        quotes.withColumn("hour", time_bucket(F.col("quoted_at"), _HOUR)), "quotes"
    )
    whole_hours_window = (
        Window.partitionBy(COUNTRY).orderBy("hour").rangeBetween(1 - hours, -1)
    )
    whole_hour_aggs = _aggregate_commissions(quotes, "hour").select(
        COUNTRY,
        "hour",
        _window_totals(whole_hours_window, F.lit(True)).alias("whole_hours"),
    )
    partial_aggs = join_skewed(
        _aggregate_partial_hours(quotes, hours), whole_hour_aggs, ["hour", COUNTRY]
    )

    def sum_parts(field: str) -> Column:
        return sum(
            F.coalesce(F.col(part)[field], F.lit(0)) for part in _MARKET_WINDOW_PARTS
        )

    market_stats = partial_aggs.select(
        COUNTRY,
        "quoted_at",
        sum_parts("n").alias("n_market"),
        F.try_divide(sum_parts("total"), sum_parts("n")).alias("market_mean"),
        F.least(*(F.col(part)["least"] for part in _MARKET_WINDOW_PARTS)).alias(
            "market_min"
        ),
    )
    enriched_quotes = join_skewed(quotes, market_stats, ["quoted_at", COUNTRY])
    return enriched_quotes.select(
        *input_columns, "n_market", "market_mean", "market_min"
    )


def _aggregate_partial_hours(quotes: DataFrame, hours: int) -> DataFrame:
    """Compute the ``first_hour`` and ``own_hour`` aggregates per destination and timestamp."""
    # Emit a second event for each timestamp at the time it expires from the trailing window. That
    # event shares an hour bucket with the quotes whose window starts in the original event's hour.
    is_expiry = F.col("leaves")
    offset_hours = F.when(is_expiry, hours).otherwise(0)
    events = (
        _aggregate_commissions(quotes, "hour", "quoted_at")
        .withColumn("leaves", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("hour", F.col("hour") + offset_hours)
        .withColumn("quoted_at", F.col("quoted_at") + interval(_HOUR) * offset_hours)
    )
    hour_window = Window.partitionBy(COUNTRY, "hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding = hour_window.orderBy("quoted_at", "leaves")
    following = hour_window.orderBy(F.desc("quoted_at"), F.desc("leaves"))
    partial_aggs = {
        "own_hour": _window_totals(preceding, ~is_expiry),
        "first_hour": _window_totals(following, is_expiry),
    }
    return events.withColumns(partial_aggs).filter(~is_expiry)


def _aggregate_commissions(quotes: DataFrame, *keys: str) -> DataFrame:
    return quotes.groupBy(COUNTRY, *keys).agg(
        F.count("*").alias("n"),
        F.sum(COMMISSION).alias("total"),
        F.min(COMMISSION).alias("least"),
    )


def _window_totals(window: WindowSpec, condition: Column) -> Column:
    """Aggregate the window's rows that match ``condition`` into a struct of count, sum and min."""
    agg_funcs = {"n": F.sum, "total": F.sum, "least": F.min}
    return F.struct(
        *(
            agg_func(F.when(condition, F.col(field))).over(window).alias(field)
            for field, agg_func in agg_funcs.items()
        )
    )
