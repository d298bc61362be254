"""Text-based client/operator classification for phrases with a missing speaker role."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.functions.text import terms

ROLES = ("CLIENT", "OPERATOR")

N_FEATURES = 2**16


def with_predicted_role(phrases: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``predicted_role`` to phrases that have text, using naive Bayes on their terms.

    Texts in ``training`` are deduplicated per role so that duplicates cannot bias the model. If only
    one role is present there, every phrase gets that role; if neither is, the default is 'CLIENT'.
    """
    role = F.upper("speakertype")
    examples = training.filter(F.isnotnull("text") & role.isin(*ROLES))
    observed_roles = [
        name for name in ROLES if not examples.filter(role == name).isEmpty()
    ]
    if len(observed_roles) < len(ROLES):
        return phrases.withColumn("predicted_role", F.lit((observed_roles or ROLES)[0]))

    labelled = examples.select("text", (role == ROLES[1]).cast("double").alias("label"))
    model = NaiveBayes().fit(_with_features(labelled.distinct()))
    predicted_role = F.lit(list(ROLES))[F.col("prediction").cast("int")]
    predictions = model.transform(_with_features(phrases))
    return predictions.select(*phrases.columns, predicted_role.alias("predicted_role"))


def _with_features(phrases: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=N_FEATURES, binary=True, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(phrases.withColumn("terms", terms("text")))
