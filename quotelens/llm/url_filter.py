"""Allow or block URLs by rule, falling back to a classifier when no rule matches.

One character-level language model is trained on accepted URLs and one on rejected URLs. A URL's
score is its per-character log-likelihood ratio, calibrated to a probability on held-out examples.
No Python runs on the executors.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.llm.markov import ORDER, MarkovModelPair
from quotelens.operators.joins import join_skewed
from quotelens.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"

# One of these folds is held out from training to calibrate the scores.
CALIBRATION_FOLDS = 5

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        in_domain = (host == self.host) | host.endswith(f".{self.host}")
        return in_domain & path.startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """Two language models and a logistic calibration that maps their log ratio to a probability."""

    models: MarkovModelPair
    slope: float
    midpoint: float

    @classmethod
    def fit(cls, examples: DataFrame, order: int = ORDER) -> UrlModel:
        """Fit on ``url, is_rejected``, dropping duplicates and rows with nulls.

        Calibration fits two normal distributions with equal variance and priors to the held-out
        scores. If the held-out set lacks either class, the raw ratio is used; if either language
        model has no training examples, every probability is 0.5.
        """
        labelled = (
            examples.select(F.col("url").alias("text"), "is_rejected")
            .dropna()
            .distinct()
        )
        is_held_out = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
        labelled = stage(
            labelled.withColumn("key", _url_key(F.col("text"))), "url-examples"
        )
        models = MarkovModelPair.fit(labelled.filter(~is_held_out), order)
        if not all(models.counts.agg(F.sum("accepted"), F.sum("rejected")).first()):
            return cls(models, 0.0, 0.0)

        scores = models.log_ratios(labelled.filter(is_held_out)).groupBy("is_rejected")
        class_stats = sorted(
            scores.agg(F.avg("log_ratio"), F.var_pop("log_ratio")).collect()
        )
        if len(class_stats) < 2:
            return cls(models, 1.0, 0.0)
        (_, allow_mean, allow_variance), (_, block_mean, block_variance) = class_stats
        variance = max((allow_variance + block_variance) / 2, _MIN_VARIANCE)
        return cls(
            models,
            round(max(block_mean - allow_mean, 0.0) / variance, 6),
            round((allow_mean + block_mean) / 2, 9),
        )

    def block_probability(self, log_ratio: Column) -> Column:
        return 1 / (1 + F.exp(self.slope * (self.midpoint - log_ratio)))


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    host = F.regexp_extract(url, _HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, _HOST_AND_PATH, 2)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    url_col: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace ``host, path, rule, verdict, log_ratio, block_probability`` on every row.

    The longest matching rule sets the verdict, with block rules winning ties. If no rule matches,
    a URL is blocked when its probability exceeds ``threshold``. If ``model`` is omitted, one is
    trained on the URLs that match a rule.

    A null URL is treated as empty. A URL without ``://`` has an empty host and path and falls back
    to the model. Duplicate URLs are scored once. ``rules`` compile to a single expression, so keep
    the list short; pass a long list of known URLs as training examples instead.
    """
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    df = pages.select(
        F.struct("*").alias("page"), url.alias("text"), _url_key(url).alias("key")
    )
    df = df.withColumns(
        {"host": url_host(F.col("text")), "path": url_path(F.col("text"))}
    )
    df = df.withColumn(
        "rule", _longest_matching_rule(rules, F.col("host"), F.col("path"))
    )
    if model is None:
        is_rejected = (F.col("rule.verdict") == BLOCK).alias("is_rejected")
        model = UrlModel.fit(df.select(F.col("text").alias("url"), is_rejected))

    scores = model.models.log_ratios(stage(df.select("key", "text").distinct(), "urls"))
    probability = model.block_probability(F.col("log_ratio"))
    model_verdict = F.when(probability > threshold, BLOCK).otherwise(ALLOW)
    added_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("rule.name"),
        "verdict": F.coalesce("rule.verdict", model_verdict),
        "log_ratio": F.col("log_ratio"),
        "block_probability": probability,
    }
    input_cols = {
        name: F.col("page")[name]
        for name in pages.columns
        if name.lower() not in added_cols
    }
    columns = [column.alias(name) for name, column in (input_cols | added_cols).items()]
    return join_skewed(df, scores, ["key"]).select(columns)


def _url_key(url: Column) -> Column:
    """Hash a URL into a compact join key that is shuffled with each of its n-grams."""
    return F.unhex(F.sha1(url))


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    def to_struct(rule: UrlRule) -> Column:
        return F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )

    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    no_rule = F.lit(None).cast("struct<name:string,verdict:string>")
    return F.coalesce(
        *(F.when(rule.fits(host, path), to_struct(rule)) for rule in ranked), no_rule
    )
