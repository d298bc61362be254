"""Persist trained models as Parquet so later batches are scored consistently without retraining.

The output directory must not already exist and can be on any file system the session can access.
A loaded model produces exactly the same results as the original.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession

from quotelens.llm.language_id import LanguageModel, OneVsOneClassifier
from quotelens.llm.lexicon import Lexicon
from quotelens.llm.markov import MarkovModelPair
from quotelens.llm.toxicity import ToxicityModel
from quotelens.llm.url_filter import UrlModel
from quotelens.sources.frames import create_small_df
from quotelens.sources.sinks import write_parquet

# Use arrays rather than a map because term order breaks ties in fuzzy matching.
_TOXICITY_SCHEMA = (
    "terms array<string>, weights array<double>, typo_trust map<string,double>, "
    "harmless array<string>, coefficients array<double>"
)
_CLASSIFIERS_SCHEMA = (
    "family string, classes array<string>, n_features int, machines array<float>"
)
_URL_SETTINGS_SCHEMA = "order int, min_context_count int, slope double, midpoint double"


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Save the lexicon and coefficients as a single row."""
    lexicon = model.lexicon
    row = (
        list(lexicon.weights),
        list(lexicon.weights.values()),
        list(lexicon.typo_trust.items()),
        sorted(lexicon.harmless),
        list(model.coefficients),
    )
    write_parquet(create_small_df(spark, [row], _TOXICITY_SCHEMA), path)


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model saved by ``save_toxicity_model``."""
    row = spark.read.parquet(path).first()
    lexicon = Lexicon(
        dict(zip(row.terms, row.weights)), row.typo_trust, frozenset(row.harmless)
    )
    return ToxicityModel(lexicon, tuple(row.coefficients))


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save one row per classifier. The top-level family classifier has a null ``family``."""
    rows = [
        (
            family,
            list(classifier.classes),
            classifier.machines.shape[1],
            classifier.machines.ravel(),
        )
        for family, classifier in {None: model.families, **model.languages}.items()
    ]
    write_parquet(create_small_df(spark, rows, _CLASSIFIERS_SCHEMA), path)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model saved by ``save_language_model``."""
    classifiers = {}
    for row in spark.read.parquet(path).collect():
        weights = np.array(row.machines, np.float32).reshape(-1, row.n_features)
        classifiers[row.family] = OneVsOneClassifier(row.classes, weights)
    return LanguageModel(classifiers.pop(None), classifiers)


def save_url_model(spark: SparkSession, model: UrlModel, path: str) -> None:
    """Save the n-gram counts without collecting them, then the calibration settings."""
    model_pair = model.models
    write_parquet(model_pair.counts, f"{path}/counts")
    settings = (
        model_pair.order,
        model_pair.min_context_count,
        model.slope,
        model.midpoint,
    )
    write_parquet(
        create_small_df(spark, [settings], _URL_SETTINGS_SCHEMA), f"{path}/settings"
    )


def load_url_model(spark: SparkSession, path: str) -> UrlModel:
    """Load a model saved by ``save_url_model``."""
    settings = spark.read.parquet(f"{path}/settings").first()
    counts = spark.read.parquet(f"{path}/counts")
    model_pair = MarkovModelPair(counts, settings.order, settings.min_context_count)
    return UrlModel(model_pair, settings.slope, settings.midpoint)
