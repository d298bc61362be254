"""A pair of character-level language models, stored and evaluated as DataFrames.

Each model predicts a character from up to ``order`` preceding characters. Orders are interpolated
with Witten-Bell smoothing, and the order is variable: a context is used only if it meets a minimum
count. All counts stay distributed, so the models can scale with the training data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.operators.joins import join_skewed
from quotelens.sources.scratch import stage

ORDER = 4
MIN_CONTEXT_COUNT = 2

# Broadcast tables of up to this many short n-grams; larger tables use a shuffle join.
MAX_BROADCAST_NGRAMS = 500_000

_MODELS = ("accepted", "rejected")
_START, _END = "\x02", "\x03"
_UNSEEN_PROBABILITY = 1 / 256

# Log ratios are summed as integer multiples of this so the result is independent of row order.
_RESOLUTION = 1e-9


@dataclass(frozen=True)
class MarkovModelPair:
    """``counts`` holds ``suffix, accepted, rejected`` for the n-grams of every order."""

    counts: DataFrame
    order: int = ORDER
    min_context_count: int = MIN_CONTEXT_COUNT
    max_broadcast_grams: int = MAX_BROADCAST_NGRAMS

    @classmethod
    def fit(cls, examples: DataFrame, order: int = ORDER) -> MarkovModelPair:
        """Fit both models by counting the n-grams of ``text`` for each ``is_rejected`` label."""
        ngrams = examples.select("is_rejected", F.explode(_ngrams(order)).alias("gram"))
        ngram_counts = ngrams.groupBy("gram").agg(
            F.count_if(~F.col("is_rejected")).alias("accepted"),
            F.count_if("is_rejected").alias("rejected"),
        )
        suffixes = ngram_counts.withColumn("suffix", F.explode(_suffixes(order)))
        counts = suffixes.groupBy("suffix").agg(
            *(F.sum(model).alias(model) for model in _MODELS)
        )
        return cls(stage(counts, "gram-counts"), order)

    def log_ratios(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``log_ratio``, the rejected-to-accepted log-likelihood ratio.

        The ratio is in nats per character. The other columns must uniquely identify a row and
        should be small.
        """
        keys = [column for column in texts.columns if column != "text"]
        ngrams = texts.select(*keys, F.explode(_ngrams(self.order)).alias("gram"))
        ratios = stage(
            self._gram_ratios(ngrams.select("gram").distinct()), "gram-ratios"
        )
        if ratios.count() <= self.max_broadcast_grams:
            ratios = F.broadcast(ratios)
        mean = F.sum(F.coalesce("ratio", F.lit(0))) / F.count("*") * _RESOLUTION
        scored = join_skewed(ngrams, ratios, ["gram"], "left")
        return scored.groupBy(*keys).agg(mean.alias("log_ratio"))

    def _gram_ratios(self, ngrams: DataFrame) -> DataFrame:
        context = F.left("suffix", F.length("suffix") - 1)
        context_stats = self.counts.groupBy(context.alias("context")).agg(
            *(F.sum(model).alias(f"{model}_total") for model in _MODELS),
            *(
                F.count_if(F.col(model) > 0).alias(f"{model}_kinds")
                for model in _MODELS
            ),
        )
        suffixes = ngrams.select(
            "gram", F.posexplode(_suffixes(self.order)).alias("depth", "suffix")
        )
        suffixes = join_skewed(
            suffixes.withColumn("context", context), context_stats, ["context"]
        )
        suffixes = join_skewed(suffixes, self.counts, ["suffix"], "left").fillna(
            0, _MODELS
        )
        stat_cols = [
            f"{model}{stat}" for model in _MODELS for stat in ("", "_total", "_kinds")
        ]
        stats_by_depth = F.sort_array(F.collect_list(F.struct("depth", *stat_cols)))
        accepted, rejected = (
            F.log(self._probability(stats_by_depth, model)) for model in _MODELS
        )
        ratio = F.round((rejected - accepted) / _RESOLUTION).cast("bigint")
        return suffixes.groupBy("gram").agg(ratio.alias("ratio"))

    def _probability(self, stats_by_depth: Column, model: str) -> Column:
        def interpolate(backoff_prob: Column, stats: Column) -> Column:
            total = stats[f"{model}_total"]
            n_distinct = stats[f"{model}_kinds"]
            smoothed = F.try_divide(
                stats[model] + n_distinct * backoff_prob, total + n_distinct
            )
            return F.when(total >= self.min_context_count, smoothed).otherwise(
                backoff_prob
            )

        return F.aggregate(stats_by_depth, F.lit(_UNSEEN_PROBABILITY), interpolate)


def _ngrams(order: int) -> Column:
    """Extract n-grams of length ``order + 1`` from ``text`` padded with start and end markers."""
    padded = F.concat(F.lit(_START * order), "text", F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)


def _suffixes(order: int) -> Column:
    return F.array(*(F.right("gram", F.lit(length)) for length in range(1, order + 2)))
