"""Models trained on calls and quotes. Predictive models are trained on historical data only."""

from __future__ import annotations

import os
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.analytics.model_quality import build_call_labels
from quotelens.analytics.quotes import get_current_quotes
from quotelens.learning.price_model import compute_adjusted_prices, estimate_commissions
from quotelens.learning.quote_screen import QuoteScreen
from quotelens.learning.speaker_roles import with_predicted_role
from quotelens.learning.topics import assign_call_topics, compute_quote_rates
from quotelens.queries.context import read_calls, loaded_before, table
from quotelens.settings import CallSelection
from quotelens.sources.folders import Folder

# Optional environment variable with the model directory of the quote classifier.
SCREEN_SETTING = "QUOTELENS_SCREEN_DIR"

TRAINING_ENDS = datetime(2026, 1, 5)
FIRST_HELD_OUT_RUN = date(2026, 1, 8)


def quote_dialog_classifier(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score held-out calls with the quote classifier, training it if no saved model exists.

    The model directory is ``model_dir`` if given, otherwise the one in ``SCREEN_SETTING``, or a new
    directory under ``quote_screens`` in the session's warehouse. It persists after the run.
    """
    models_root = f"{spark.conf.get('spark.sql.warehouse.dir')}/quote_screens"
    default_model_dir = f"{models_root}/{datetime.now():%Y-%m-%d-%H%M%S-%f}"
    model_dir = model_dir or os.environ.get(SCREEN_SETTING) or default_model_dir
    phrases = table(spark, data_dir, "phrases")
    if Folder(spark, model_dir).names():
        classifier = QuoteScreen.load(model_dir)
    else:
        training_calls = read_calls(spark, data_dir, CallSelection(end=TRAINING_ENDS))
        labels = build_call_labels(table(spark, data_dir, "dialog_labels"))
        classifier = QuoteScreen.train(
            labels.join(training_calls, "dialog_id", "left_semi"), phrases
        )
        classifier.save(model_dir)
    return classifier.score(
        read_calls(spark, data_dir, CallSelection(start=TRAINING_ENDS)), phrases
    )


def speaker_role_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict speaker roles for unlabeled phrases, and for held-out phrases as validation."""
    phrases = table(spark, data_dir, "phrases").filter(F.isnotnull("text"))
    in_training_period = loaded_before(TRAINING_ENDS)
    was_missing = F.isnull("speakertype")
    scoring_df = (
        phrases.filter(was_missing | ~in_training_period)
        .drop("dialog_entityid", "startedat")
        .distinct()
    )
    predictions = with_predicted_role(
        scoring_df, training=phrases.filter(in_training_period)
    )
    return predictions.select(
        "object_id", "loadedat", was_missing.alias("was_missing"), "predicted_role"
    )


def quote_call_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign topics to calls and compute competitor quote rates by topic and segment."""
    topics = assign_call_topics(table(spark, data_dir, "phrases"))
    labels = build_call_labels(table(spark, data_dir, "dialog_labels"))
    return compute_quote_rates(read_calls(spark, data_dir), topics, labels)


def bank_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each bank's price level, controlling for the transfer destination."""
    return compute_adjusted_prices(
        get_current_quotes(table(spark, data_dir, "quote_history"))
    )


def commission_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the commission of each quote in the held-out runs, training on the earlier runs."""
    quotes = get_current_quotes(table(spark, data_dir, "quote_history"))
    in_training_period = F.col("run_date") < FIRST_HELD_OUT_RUN
    return estimate_commissions(
        quotes.filter(in_training_period), quotes.filter(~in_training_period)
    )
