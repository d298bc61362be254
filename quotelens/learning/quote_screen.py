"""A lightweight classifier for prefiltering calls before paid model inference."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.functions.text import terms
from quotelens.operators.dialogs import filter_by_calls, phrases_with_text
from quotelens.sources.frames import create_small_df
from quotelens.sources.scratch import stage

log = logging.getLogger(__name__)

# Number of hash buckets for terms; also bounds the aggregation state for the longest call.
N_FEATURES = 2**16

REGULARIZATION = 0.001
MAX_ITERATIONS = 30

# One empty example per class, so the fitted model always predicts a probability of 0.5.
_NEUTRAL_EXAMPLES = [(0.0, []), (1.0, [])]


@dataclass(frozen=True)
class QuoteScreen:
    """A logistic regression classifier on a call's binary term features."""

    model: LogisticRegressionModel

    @classmethod
    def train(cls, labels: DataFrame, phrases: DataFrame) -> QuoteScreen:
        """Train on calls with a ``has_quote`` label; if either class is missing, all scores are 0.5."""
        non_null_labels = labels.select(
            "dialog_id", F.col("has_quote").cast("double")
        ).dropna()
        labels = stage(non_null_labels, "labels")
        if labels.select("has_quote").distinct().count() == 2:
            examples = stage(_with_features(_with_terms(labels, phrases)), "examples")
        else:
            schema = "has_quote double, terms array<int>"
            examples = _with_features(
                create_small_df(labels.sparkSession, _NEUTRAL_EXAMPLES, schema)
            )
        regression = LogisticRegression(
            labelCol="has_quote",
            regParam=REGULARIZATION,
            maxIter=MAX_ITERATIONS,
            standardization=False,
        )
        return cls(regression.fit(examples))

    @classmethod
    def load(cls, path: str) -> QuoteScreen:
        """Load a saved classifier from ``path``."""
        return cls(LogisticRegressionModel.load(f"{path}/regression"))

    def save(self, path: str) -> None:
        """Save the classifier to an empty directory so later runs can score without retraining."""
        self.model.save(f"{path}/regression")
        log.info("the screen is stored in %s", path)

    def score(self, calls: DataFrame, phrases: DataFrame) -> DataFrame:
        """Return ``dialog_id, score``, the quote probability, for all calls, even those without text."""
        examples = _with_features(_with_terms(calls.select("dialog_id"), phrases))
        probability = vector_to_array(F.col("probability"))[1]
        return self.model.transform(examples).select(
            "dialog_id", probability.alias("score")
        )


def _with_terms(calls: DataFrame, phrases: DataFrame) -> DataFrame:
    tokens = filter_by_calls(phrases_with_text(phrases), calls).withColumn(
        "term", F.explode(terms("text"))
    )
    buckets = tokens.select(
        "dialog_id", F.pmod(F.hash("term"), F.lit(N_FEATURES)).alias("bucket")
    )
    call_terms = buckets.groupBy("dialog_id").agg(
        F.collect_set("bucket").alias("terms")
    )
    return calls.join(call_terms, "dialog_id", "left").withColumn(
        "terms", F.coalesce("terms", F.array())
    )


def _with_features(examples: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=N_FEATURES, binary=True, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(examples).drop("terms")
