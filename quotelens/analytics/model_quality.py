"""Model quality metrics computed from the reply log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.functions.numbers import contains_percentage
from quotelens.functions.replies import contains_no_data_marker
from quotelens.functions.variants import (
    as_map,
    as_number,
    as_string,
    get_path,
    json_type,
)
from quotelens.operators.dialogs import phrases_with_text, transcript_lines
from quotelens.operators.joins import join_skewed
from quotelens.operators.mentions import SpellingDictionary
from quotelens.operators.ordering import with_previous
from quotelens.operators.picks import last_per_key, top_per_key
from quotelens.operators.replies import (
    REPLY_ORDER,
    successful_replies,
    latest_replies,
    parse_replies,
    replies_with_data,
    reply_elements,
)
from quotelens.schemas import MART_COLUMNS
from quotelens.settings import Market
from quotelens.sources.scratch import stage


def build_call_labels(annotations: DataFrame) -> DataFrame:
    """Return ``dialog_id, has_quote`` per human-labelled call; true if any label is positive."""
    labelled = annotations.filter(F.isnotnull("has_quote"))
    return labelled.groupBy("dialog_id").agg(F.bool_or("has_quote").alias("has_quote"))


def get_reply_outcomes(replies: DataFrame) -> DataFrame:
    """Return deduplicated reply outcomes, parsing first to avoid shuffling the reply text."""
    return parse_replies(replies).drop("reply", "error_text", "elements").distinct()


def summarize_outcomes(replies: DataFrame) -> DataFrame:
    """Count replies, calls and records by day, model, status and parse method."""
    grouped = get_reply_outcomes(replies).groupBy(
        F.to_date("asked_at").alias("ask_date"), "model_name", "status", "parse_method"
    )
    return grouped.agg(
        F.count("*").alias("n_replies"),
        F.count_distinct("dialog_id").alias("n_dialogs"),
        F.sum("n_records").alias("n_records"),
    )


def detect_schema_drift(replies: DataFrame) -> DataFrame:
    """Report the keys and JSON types in each model's records, with first and last seen times."""
    elements = reply_elements(replies_with_data(replies))
    fields = elements.select(
        "model_name",
        "asked_at",
        F.explode(as_map("element")).alias("field_name", "value"),
    )
    return (
        fields.groupBy(
            "model_name", "field_name", json_type(F.col("value")).alias("json_type")
        )
        .agg(
            F.count("*").alias("n_records"),
            F.min("asked_at").alias("first_seen"),
            F.max("asked_at").alias("last_seen"),
        )
        .withColumn("is_expected", F.col("field_name").isin(*MART_COLUMNS))
    )


def compute_answer_stability(replies: DataFrame) -> DataFrame:
    """Measure agreement between consecutive answers for a call, by earlier and later model."""
    answers = parse_replies(successful_replies(replies)).select(
        "dialog_id",
        *REPLY_ORDER,
        "model_name",
        _quote_set(F.col("elements")).alias("quotes"),
    )
    lag_columns = {"earlier": F.struct("reply_id", "model_name", "quotes")}
    pairs = with_previous(
        stage(answers, "answers"), ["dialog_id"], REPLY_ORDER, lag_columns
    )
    # Exclude duplicate log rows and each call's first answer, which has no predecessor.
    compared = pairs.filter(F.col("earlier.reply_id") != F.col("reply_id")).select(
        F.col("earlier.model_name").alias("earlier_model"),
        F.col("model_name").alias("later_model"),
        F.size(F.array_intersect("earlier.quotes", "quotes")).alias("shared"),
        F.size(F.array_union("earlier.quotes", "quotes")).alias("either"),
    )
    return compared.groupBy("earlier_model", "later_model").agg(
        F.count("*").alias("n_pairs"),
        F.count_if(F.col("shared") == F.col("either")).alias("n_same"),
        F.count_if(F.col("either") == 0).alias("n_both_empty"),
        F.sum("shared").alias("n_shared"),
        F.sum("either").alias("n_either"),
    )


def build_extraction_funnel(
    calls: DataFrame, phrases: DataFrame, replies: DataFrame
) -> DataFrame:
    """Count the calls that reach each step of the extraction funnel, per segment and day."""
    transcribed = (
        transcript_lines(phrases)
        .select("dialog_id", F.lit(True).alias("has_speech"))
        .distinct()
    )
    outcomes = latest_replies(
        parse_replies(replies).select("dialog_id", *REPLY_ORDER, "status")
    )
    has_speech = F.col("has_speech")
    status = F.col("status")
    return (
        calls.filter(F.isnotnull("split_entityid") & F.isnotnull("startedat"))
        .join(transcribed, "dialog_id", "left")
        .join(outcomes, "dialog_id", "left")
        .groupBy("split_entityid", F.to_date("startedat").alias("start_date"))
        .agg(
            F.count("*").alias("n_dialogs"),
            F.count_if(has_speech).alias("n_with_speech"),
            F.count_if(has_speech & status.isNotNull()).alias("n_asked"),
            F.count_if(has_speech & (status != "model_error")).alias("n_answered"),
            F.count_if(has_speech & status.isin("ok", "unparsed")).alias("n_with_data"),
            F.count_if(has_speech & (status == "ok")).alias("n_parsed"),
        )
    )


def score_against_labels(replies: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each model's confusion matrix, precision and recall for per-call quote detection."""
    predictions = parse_replies(
        join_skewed(successful_replies(replies), labels, ["dialog_id"])
    ).select("dialog_id", "model_name", *REPLY_ORDER, "has_quote", "status")
    latest = last_per_key(predictions, ["dialog_id", "model_name"], REPLY_ORDER)
    predicted_pos = F.col("status") == "ok"
    has_quote = F.col("has_quote")
    true_pos = F.count_if(predicted_pos & has_quote)
    return latest.groupBy("model_name").agg(
        true_pos.alias("true_pos"),
        F.count_if(predicted_pos & ~has_quote).alias("false_pos"),
        F.count_if(~predicted_pos & has_quote).alias("false_neg"),
        F.count_if(~predicted_pos & ~has_quote).alias("true_neg"),
        F.try_divide(true_pos, F.count_if(predicted_pos)).alias("precision_rate"),
        F.try_divide(true_pos, F.count_if(has_quote)).alias("recall_rate"),
    )


def find_missed_quotes(
    replies: DataFrame, phrases: DataFrame, aliases: DataFrame, market: Market
) -> DataFrame:
    """Find calls whose latest answer is "no data" but that appear to contain a quote.

    A call qualifies if a single phrase mentions a competitor, a foreign country and a percentage.
    """
    kind = F.col("kind")
    canonical = F.col("canonical")
    is_competitor = (kind == "bank") & (canonical != market.own_bank)
    is_foreign = (kind == "country") & (canonical != market.home_country)
    dictionary = SpellingDictionary(
        aliases.filter(is_competitor | is_foreign).withColumn("label", kind)
    )

    percentage_phrases = phrases_with_text(phrases).filter(
        contains_percentage(F.col("text"))
    )
    candidates = (
        dictionary.search(percentage_phrases.select("dialog_id", "phrase_id", "text"))
        .filter(
            F.array_contains("labels", "bank") & F.array_contains("labels", "country")
        )
        .groupBy("dialog_id")
        .agg(
            F.count_distinct("phrase_id").alias("n_phrases"),
            F.min("phrase_id").alias("first_phrase_id"),
        )
    )
    answers = successful_replies(replies).select(
        "dialog_id",
        *REPLY_ORDER,
        contains_no_data_marker(F.col("reply")).alias("is_denial"),
    )
    no_data_replies = (
        latest_replies(answers).filter("is_denial").select("dialog_id", "reply_id")
    )
    return no_data_replies.join(candidates, "dialog_id")


def sample_daily_replies(replies: DataFrame, size: int = 20) -> DataFrame:
    """Sample up to ``size`` replies per model and day, with weights summing to the stratum size.

    Replies are ranked by the SHA-256 of their id, so the sample is reproducible. Sampling uses only
    the ids; text is fetched just for the selected replies.
    """
    stratum_keys = ["model_name", "ask_date"]
    answers = successful_replies(replies).withColumn("ask_date", F.to_date("asked_at"))
    population = answers.select("reply_id", *stratum_keys).distinct()
    id_hash = F.sha2(F.col("reply_id").cast("string"), 256)
    stratum_sizes = population.groupBy(stratum_keys).count()
    weight = (F.col("count") / F.least("count", F.lit(size))).alias("sample_weight")
    sampled_ids = top_per_key(population, stratum_keys, [id_hash], size, "place").join(
        stratum_sizes, stratum_keys
    )
    sample = join_skewed(
        answers, stage(sampled_ids.select("reply_id", weight), "drawn"), ["reply_id"]
    )
    return sample.select(
        "reply_id", "dialog_id", *stratum_keys, "reply", "sample_weight"
    ).distinct()


def _quote_set(elements: Column) -> Column:
    """Return distinct (bank, country, commission) tuples of well-typed records as JSON strings."""

    def extract_quote(element: Column) -> Column:
        return F.array(
            as_string(get_path(element, "$.competitor_bank")),
            as_string(get_path(element, "$.transfer_country")),
            # Adding zero normalizes -0.0 to 0.0, so equal numbers cast to the same string.
            (as_number(get_path(element, "$.transfer_commission")) + 0.0).cast(
                "string"
            ),
        )

    complete = F.filter(
        F.transform(elements, extract_quote),
        lambda fields: F.forall(fields, F.isnotnull),
    )
    quotes = F.array_distinct(F.transform(complete, lambda fields: F.to_json(fields)))
    return F.coalesce(quotes, F.array())
