"""Additive commission model: market mean plus a bank effect and a destination effect."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.analytics.quotes import (
    BANK,
    COMMISSION,
    COUNTRY,
    MAX_PERCENT,
    MIN_PERCENT,
    OFFER_KEYS,
)
from quotelens.learning import ridge
from quotelens.operators.joins import join_skewed
from quotelens.operators.quantiles import describe
from quotelens.sources.scratch import stage

# Ridge penalties: each effect shrinks towards zero as if it had this many extra quotes at the market mean.
COMPARISON_PENALTY = 5.0
ESTIMATE_PENALTY = 1.0

# Weight of the additive model in a blended estimate, as an equivalent number of the offer's quotes.
MODEL_WEIGHT = 1.0

_EFFECT_COLUMNS = {"bank": BANK, "country": COUNTRY}


class PriceModel(NamedTuple):
    """Market mean (``None`` without quotes) and effects: ``kind, party_name, n_quotes, effect``."""

    mean: float | None
    effects: DataFrame


def fit_effects(
    offers: DataFrame, penalty: float, max_local_bytes: int = ridge.MAX_LOCAL_BYTES
) -> PriceModel:
    """Fit the effects by ridge regression on offers with a ``price`` and a quote count ``n``."""
    n = F.col("n")
    mean = offers.agg(F.sum(n * F.col("price")) / F.sum(n)).first()[0]

    def build_node_id(kind: str) -> Column:
        return F.concat(F.lit(f"{kind}:"), _EFFECT_COLUMNS[kind])

    def build_edge(kind: str, other_kind: str) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.col(_EFFECT_COLUMNS[kind]).alias("party_name"),
            build_node_id(kind).alias("node"),
            build_node_id(other_kind).alias("other"),
        )

    edge_pair = F.array(build_edge("bank", "country"), build_edge("country", "bank"))
    edges = offers.select(n, "price", F.inline(edge_pair))
    nodes = edges.groupBy("node", "kind", "party_name").agg(
        F.sum(n).alias("n_quotes"),
        (F.sum(n) + penalty).alias("diagonal"),
        F.sum(n * (F.col("price") - F.lit(mean))).alias("rhs"),
    )
    couplings = edges.select("node", "other", n.alias("weight"))
    solution = nodes.join(
        ridge.solve(nodes, couplings, penalty, max_local_bytes), "node"
    )
    return PriceModel(
        mean,
        solution.select(
            "kind", "party_name", "n_quotes", F.col("value").alias("effect")
        ),
    )


def compute_adjusted_prices(
    quotes: DataFrame, penalty: float = COMPARISON_PENALTY
) -> DataFrame:
    """Compute each bank's price for an average destination, and each destination's at an average bank.

    Unadjusted means would overstate the price of a bank quoted mostly for expensive destinations.
    """
    offers = quotes.groupBy(*OFFER_KEYS).agg(
        F.count("*").alias("n"), F.avg(COMMISSION).alias("price")
    )
    mean, effects = fit_effects(stage(offers, "offers"), penalty)
    return effects.withColumn(
        "adjusted_commission", F.col("effect") + F.lit(mean)
    ).drop("effect")


def estimate_commissions(training: DataFrame, targets: DataFrame) -> DataFrame:
    """Estimate the commission for each bank-destination pair in ``targets``, including unseen pairs.

    The additive model is fitted to per-offer medians, which are robust to outliers. The more
    quotes an offer has, the more weight its own median gets relative to the model.
    """
    offers = describe(training, OFFER_KEYS, COMMISSION).select(
        *OFFER_KEYS, "n", F.col("p50").alias("price")
    )
    offers = stage(offers, "offers")
    mean, effects = fit_effects(offers, ESTIMATE_PENALTY)

    pairs = (
        targets.select(*OFFER_KEYS).distinct().join(offers, list(OFFER_KEYS), "left")
    )
    for kind, column in _EFFECT_COLUMNS.items():
        kind_effects = effects.filter(F.col("kind") == kind).select(
            F.col("party_name").alias(column), F.col("effect").alias(f"{kind}_effect")
        )
        pairs = join_skewed(pairs, kind_effects, [column], "left")
    n = F.col("n")
    prediction = F.col("bank_effect") + F.col("country_effect") + F.lit(mean)
    weighted_avg = (n * F.col("price") + MODEL_WEIGHT * prediction) / (n + MODEL_WEIGHT)
    estimate = (
        F.when(weighted_avg < MIN_PERCENT, MIN_PERCENT)
        .when(weighted_avg > MAX_PERCENT, MAX_PERCENT)
        .otherwise(weighted_avg)
    )
    return pairs.fillna(0).select(
        *OFFER_KEYS, n.alias("n_training"), estimate.alias("estimated_commission")
    )
