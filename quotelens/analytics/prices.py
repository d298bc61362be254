"""Competitor pricing reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.analytics.quotes import BANK, COMMISSION, COUNTRY, OFFER_KEYS
from quotelens.functions.numbers import is_finite
from quotelens.functions.text import MISSING, is_present
from quotelens.operators.joins import join_skewed
from quotelens.operators.picks import top_per_key
from quotelens.operators.quantiles import describe, estimated_percentiles
from quotelens.settings import Market
from quotelens.sources.scratch import stage

# Approximate number of banks on each side of a tile in the self-join per call and destination.
TILE_BANKS = 64

_MODAL_TERM_COLUMNS = {
    "transfer_currency": "usual_currency",
    "exchange_rate": "usual_rate",
}


def build_price_list(quotes: DataFrame) -> DataFrame:
    """Summarize quote counts, commissions and most frequent terms per bank and destination."""
    quotes = stage(
        quotes.select("dialog_id", *OFFER_KEYS, COMMISSION, *_MODAL_TERM_COLUMNS),
        "quotes",
    )
    call_counts = quotes.groupBy(*OFFER_KEYS).agg(
        F.count_distinct("dialog_id").alias("n_dialogs")
    )
    offers = describe(quotes, OFFER_KEYS, COMMISSION).join(
        call_counts, list(OFFER_KEYS)
    )
    return offers.join(_get_modal_terms(quotes), list(OFFER_KEYS), "left").select(
        *OFFER_KEYS,
        F.col("n").alias("n_quotes"),
        "n_dialogs",
        F.col("min").alias("min_commission"),
        F.col("p50").alias("median_commission"),
        F.col("mean").alias("mean_commission"),
        F.col("max").alias("max_commission"),
        *(
            F.coalesce(name, F.lit(MISSING)).alias(name)
            for name in _MODAL_TERM_COLUMNS.values()
        ),
    )


def find_cheapest_banks(
    quotes: DataFrame, market: Market, n: int = 3, min_quotes: int = 2
) -> DataFrame:
    """Return the ``n`` competitors with the lowest median price for each foreign destination.

    A bank needs at least ``min_quotes`` quotes to qualify. Ties go to the bank with more quotes.
    """
    is_foreign_offer = (F.col(BANK) != market.own_bank) & (
        F.col(COUNTRY) != market.home_country
    )
    offers = describe(
        _filter_with_bank_and_country(quotes).filter(is_foreign_offer),
        OFFER_KEYS,
        COMMISSION,
    )
    eligible = offers.filter(F.col("n") >= min_quotes)
    return top_per_key(
        eligible, [COUNTRY], ["p50", F.desc("n"), BANK], n, "price_rank"
    ).select(
        COUNTRY,
        "price_rank",
        BANK,
        F.col("p50").alias("median_commission"),
        F.col("n").alias("n_quotes"),
    )


def find_outliers(df: DataFrame, factor: float = 8.0, min_rows: int = 5) -> DataFrame:
    """Find rows whose commission is more than ``factor`` times above or below the country median.

    These are mostly flat fees and fractions misread as percentages. A country is checked only if it
    has at least ``min_rows`` finite commissions and a positive median.
    """
    commission = F.col(COMMISSION)
    median = F.col("country_median")
    finite = df.filter(is_finite(commission)).select(
        "dialog_id", *OFFER_KEYS, COMMISSION
    )
    country_stats = describe(finite, [COUNTRY], COMMISSION).withColumnRenamed(
        "p50", "country_median"
    )
    eligible = country_stats.filter((F.col("n") >= min_rows) & (median > 0))
    direction = F.when(commission > median * factor, "high").when(
        commission < median / factor, "low"
    )
    compared = join_skewed(finite, eligible, [COUNTRY]).withColumn("side", direction)
    return compared.filter(F.isnotnull("side")).select(*finite.columns, median, "side")


def price_cube(quotes: DataFrame) -> DataFrame:
    """Aggregate quotes over a cube of bank, destination and currency.

    ``rolled_up`` is the grouping id bitmask: 4 for all banks, 2 for all destinations and 1 for all
    currencies.
    """
    cube = quotes.fillna({"transfer_currency": MISSING}).cube(
        *OFFER_KEYS, "transfer_currency"
    )
    totals = cube.agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.count("*").alias("n_quotes"),
        F.count_distinct("dialog_id").alias("n_dialogs"),
        F.avg(COMMISSION).alias("mean_commission"),
        F.min(COMMISSION).alias("min_commission"),
        F.max(COMMISSION).alias("max_commission"),
    )
    return totals.select("rolled_up", *totals.drop("rolled_up").columns)


def compute_market_quantiles(quotes: DataFrame) -> DataFrame:
    """Compute approximate ``p10``, ``p50`` and ``p90`` commissions per destination."""
    percentiles = estimated_percentiles(COMMISSION, (10, 50, 90))
    return quotes.groupBy(COUNTRY).agg(
        F.count("*").alias("n_quotes"),
        *(estimate.alias(name) for name, estimate in percentiles.items()),
    )


def build_call_features(calls: DataFrame, quotes: DataFrame) -> DataFrame:
    """Build one row of competitor offer features per call for downstream models."""
    offers = quotes.groupBy("dialog_id").agg(
        F.count("*").alias("n_quotes"),
        F.count_distinct(BANK).alias("n_banks"),
        F.count_distinct(COUNTRY).alias("n_countries"),
        F.min(F.struct(COMMISSION, BANK, COUNTRY)).alias("best"),
        F.bool_or(is_present(F.col("fx_control_cost"))).alias("names_fee"),
    )
    count_columns = ("n_quotes", "n_banks", "n_countries")
    return calls.join(offers, "dialog_id", "left").select(
        "dialog_id",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in count_columns),
        F.col("best")[COMMISSION].alias("best_commission"),
        F.col("best")[BANK].alias("best_bank"),
        F.col("best")[COUNTRY].alias("best_country"),
        F.coalesce("names_fee", F.lit(False)).alias("names_fee"),
    )


def compare_banks_pairwise(
    quotes: DataFrame, tile_banks: int = TILE_BANKS
) -> DataFrame:
    """Count how often each bank in a pair was cheaper for the same call and destination.

    Quotes are first aggregated to each bank's minimum price, so only distinct banks are paired and
    the pairs per call and destination never exceed the report's row count. To limit skew, a call
    with many banks has them hashed into buckets. Each bucket pair forms a tile of the self-join,
    and the tiles are distributed across tasks.
    """
    group_keys = ["dialog_id", COUNTRY]
    prices = (
        _filter_with_bank_and_country(quotes)
        .groupBy(*group_keys, BANK)
        .agg(F.min(COMMISSION).alias("price"))
    )
    prices = stage(prices, "prices")
    bank_counts = prices.groupBy(group_keys).count().filter(F.col("count") > 1)
    candidates = join_skewed(prices, bank_counts, group_keys)
    n_buckets = F.ceil(F.col("count") / tile_banks)
    bucket = F.pmod(F.xxhash64(BANK), n_buckets)
    tile_keys = [*group_keys, "row", "column"]
    # Tiles are small but produce many pairs, so partitions must not be coalesced by input size.
    n_partitions = int(quotes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def build_join_side(name: str, tile_row: Column, tile_column: Column) -> DataFrame:
        offer = F.struct(F.col(BANK).alias("bank"), "price").alias(name)
        tiled = candidates.select(
            *group_keys, offer, tile_row.alias("row"), tile_column.alias("column")
        )
        return tiled.repartition(n_partitions, *tile_keys)

    left = build_join_side("x", bucket, F.explode(F.sequence(bucket, n_buckets - 1)))
    right = build_join_side("y", F.explode(F.sequence(F.lit(0), bucket)), bucket)
    is_unique_pair = (F.col("row") < F.col("column")) | (
        F.col("x.bank") < F.col("y.bank")
    )
    offer_a = F.least("x", "y")
    offer_b = F.greatest("x", "y")
    price_a = offer_a["price"]
    price_b = offer_b["price"]
    return (
        left.join(right, tile_keys)
        .filter(is_unique_pair)
        .groupBy(offer_a["bank"].alias("bank_a"), offer_b["bank"].alias("bank_b"))
        .agg(
            F.count("*").alias("n_comparisons"),
            F.count_distinct("dialog_id").alias("n_dialogs"),
            F.count_if(price_a < price_b).alias("a_cheaper"),
            F.count_if(price_b < price_a).alias("b_cheaper"),
            F.count_if(price_a == price_b).alias("n_equal"),
        )
    )


def _filter_with_bank_and_country(quotes: DataFrame) -> DataFrame:
    return quotes.filter(is_present(F.col(BANK)) & is_present(F.col(COUNTRY)))


def _get_modal_terms(quotes: DataFrame) -> DataFrame:
    """Return each term's most frequent non-missing value per offer; ties go to the lowest value."""
    terms = quotes.unpivot(list(OFFER_KEYS), list(_MODAL_TERM_COLUMNS), "term", "value")
    counts = (
        terms.filter(is_present(F.col("value")))
        .groupBy(*OFFER_KEYS, "term", "value")
        .count()
    )

    def get_mode(term: str) -> Column:
        return F.min(F.when(F.col("term") == term, F.struct(-F.col("count"), "value")))[
            "value"
        ]

    return counts.groupBy(*OFFER_KEYS).agg(
        *(get_mode(term).alias(name) for term, name in _MODAL_TERM_COLUMNS.items())
    )
