"""Competitor price reports built on the quote mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelens.analytics import prices, trends
from quotelens.analytics.quotes import (
    COMMISSION,
    OFFER_KEYS,
    get_current_quotes,
    get_latest_run_rows,
    with_call_time,
)
from quotelens.analytics.snapshots import estimate_competitor_reach
from quotelens.queries.context import MARKET, read_calls, table
from quotelens.sources.commits import UpsertTable
from quotelens.sources.scratch import make_scratch_path


def competitor_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commission statistics and the most common terms per bank and destination."""
    return prices.build_price_list(_read_current_quotes(spark, data_dir))


def cheapest_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cheapest competitors for each foreign destination."""
    return prices.find_cheapest_banks(_read_current_quotes(spark, data_dir), MARKET)


def commission_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commissions far from the destination median, such as flat fees read as percentages."""
    return prices.find_outliers(
        get_latest_run_rows(table(spark, data_dir, "quote_history"))
    )


def price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quotes by every combination of bank, destination and currency, with subtotals."""
    return prices.price_cube(_read_current_quotes(spark, data_dir))


def competitor_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices for each pair of banks quoted in the same call."""
    return prices.compare_banks_pairwise(_read_current_quotes(spark, data_dir))


def dialog_quote_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one row of competitor quote features per call into a feature table."""
    features = prices.build_call_features(
        read_calls(spark, data_dir), _read_current_quotes(spark, data_dir)
    )
    feature_table = UpsertTable(
        spark, make_scratch_path(spark, "features"), features.schema, ["dialog_id"]
    )
    return feature_table.upsert(features)


def weekly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week price trend per bank and destination."""
    return trends.compute_weekly_trend(_read_quotes_with_call_time(spark, data_dir))


def tariff_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each competitor's tariff history, with a validity interval for each price."""
    return trends.build_tariff_periods(_read_quotes_with_call_time(spark, data_dir))


def quote_vs_trailing_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each quote with its destination's market price over the week before the call."""
    return trends.with_trailing_market(_read_quotes_with_call_time(spark, data_dir))


def approx_commission_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate commission quantiles for each destination."""
    return prices.compute_market_quantiles(_read_current_quotes(spark, data_dir))


def approx_competitor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct calls quoting each bank, per run and cumulatively."""
    return estimate_competitor_reach(table(spark, data_dir, "quote_history"))


def _read_current_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_quotes(table(spark, data_dir, "quote_history"))


def _read_quotes_with_call_time(spark: SparkSession, data_dir: str) -> DataFrame:
    quotes = _read_current_quotes(spark, data_dir).select(
        "dialog_id", *OFFER_KEYS, COMMISSION
    )
    return with_call_time(quotes, table(spark, data_dir, "dialogs"))
