"""Unsupervised topic clustering of calls, with no predefined vocabulary."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelens.functions.text import terms
from quotelens.operators.dialogs import filter_by_calls, phrases_with_text
from quotelens.operators.joins import MAX_BROADCAST_BYTES, join_skewed
from quotelens.operators.picks import top_per_key
from quotelens.sources.frames import create_empty_df
from quotelens.sources.scratch import make_scratch_path, stage

N_TOPICS = 8
N_TOP_WORDS = 8

# Number of hash buckets for words; also bounds the vector size for the longest call.
N_FEATURES = 2**15

# Shorter words, and words in more than this fraction of calls, are treated as uninformative.
MIN_WORD_LENGTH = 4
MAX_CALL_SHARE = 0.5

# Calls above this size are never collected into one row; their words are counted across tasks.
LONG_CALL_BYTES = 2**17

# Weight of uninformative words: nonzero so that calls with no other words can still be clustered.
_FAINT_WEIGHT = 1e-4
_SMOOTHING_CALLS = 10
_SEED = 1

# Broadcast overhead per weight row, excluding the word's own bytes.
_WEIGHT_ROW_BYTES = 48


def assign_call_topics(phrases: DataFrame, n_topics: int = N_TOPICS) -> DataFrame:
    """Return ``dialog_id, topic_id, top_words`` from cosine k-means on weighted word counts.

    Every call with at least one word is assigned its nearest topic. Calls with no informative words
    are excluded from training, unless there are no others. Word counts are log-scaled.
    """
    bags = stage(_build_bags_of_words(phrases), "words")
    n_calls = bags.select("dialog_id").distinct().count()
    if not n_calls:
        return create_empty_df(
            phrases.sparkSession, "dialog_id bigint, topic_id int, top_words string"
        )

    counts = _explode_word_counts(bags)
    weights = stage(_compute_word_weights(counts, n_calls), "weights")
    vectors = _build_feature_vectors(_with_weights(counts, weights))
    informative_vectors = vectors.filter("is_telling")
    kmeans = KMeans(
        k=n_topics, distanceMeasure="cosine", seed=_SEED, predictionCol="topic_id"
    )
    model = kmeans.fit(
        vectors if informative_vectors.isEmpty() else informative_vectors
    )
    topics = stage(
        model.transform(vectors).select("dialog_id", "topic_id", "norm"), "topics"
    )
    topics_with_words = join_skewed(
        topics, _get_top_words(bags, weights, topics), ["topic_id"]
    )
    return topics_with_words.select("dialog_id", "topic_id", "top_words")


def compute_quote_rates(
    calls: DataFrame, topics: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute the labelled quote rate and expected number of calls with a quote per topic and segment.

    ``expected_quote_calls`` extrapolates the rate to include unlabelled calls. Calls with no words
    or no segment are grouped under null.
    """
    enriched_calls = calls.join(topics, "dialog_id", "left").join(
        labels, "dialog_id", "left"
    )
    quote_rate = F.avg(F.col("has_quote").cast("double"))
    return enriched_calls.groupBy("topic_id", "top_words", "split_entityid").agg(
        F.count("*").alias("n_dialogs"),
        F.count("has_quote").alias("n_labelled"),
        F.count_if("has_quote").alias("n_with_quote"),
        quote_rate.alias("quote_rate"),
        (quote_rate * F.count("*")).alias("expected_quote_calls"),
    )


def _build_bags_of_words(phrases: DataFrame) -> DataFrame:
    """Return ``dialog_id, is_long, words, counts``, with one row per call or per word of a long call.

    ``words`` is a space-separated string of distinct words, which shuffles far less data than
    one row per word.
    """
    texts = (
        phrases_with_text(phrases)
        .filter(F.isnotnull("dialog_id"))
        .select("dialog_id", "text")
    )
    call_sizes = texts.groupBy("dialog_id").agg(
        F.sum(F.octet_length("text") + 1).alias("n_bytes")
    )
    long_calls = stage(
        call_sizes.filter(F.col("n_bytes") > LONG_CALL_BYTES), "long-calls"
    )

    # Run-length encode each call's sorted terms to get its word counts.
    sorted_terms = F.sort_array(F.flatten(F.transform(F.collect_list("text"), terms)))
    positions = F.sequence(F.lit(1), F.size("terms"))
    run_ends = F.filter(
        positions, lambda pos: ~F.get("terms", pos - 1).eqNullSafe(F.get("terms", pos))
    )
    words = F.transform("ends", lambda end: F.get("terms", end - 1))
    counts = F.transform(
        "ends", lambda end, i: end - F.zeroifnull(F.get("ends", i - 1))
    )
    short_bags = join_skewed(texts, long_calls, ["dialog_id"], "left_anti")
    short_bags = (
        short_bags.groupBy("dialog_id")
        .agg(sorted_terms.alias("terms"))
        .filter(F.size("terms") > 0)
    )
    short_bags = short_bags.withColumn("ends", run_ends).select(
        "dialog_id",
        F.lit(False).alias("is_long"),
        F.concat_ws(" ", words).alias("words"),
        counts.alias("counts"),
    )

    long_bags = filter_by_calls(texts, long_calls).select(
        "dialog_id", F.explode(terms("text")).alias("words")
    )
    long_bags = long_bags.groupBy("dialog_id", "words").agg(
        F.array(F.count("*")).alias("counts")
    )
    return short_bags.unionByName(long_bags.withColumn("is_long", F.lit(True)))


def _explode_word_counts(bags: DataFrame) -> DataFrame:
    """Explode each bag into one row per ``word``, with its ``count`` and ``log_count``."""
    entries = F.inline(F.arrays_zip(F.split("words", " "), "counts")).alias(
        "word", "count"
    )
    counts = bags.select("*", entries).drop("words", "counts")
    return counts.withColumn("log_count", F.floor(1 + F.log2("count")))


def _compute_word_weights(counts: DataFrame, n_calls: int) -> DataFrame:
    """Compute ``word, in_calls, is_telling, weight`` for every word.

    An informative word's weight is its inverse document frequency times the probability that it
    repeats in a call that contains it. Topical words recur within a call and greetings do not
    (Church, "Empirical Estimates of Adaptation", 2000).
    """
    doc_freq = F.count("*")
    repeat_doc_freq = F.count_if(F.col("count") > 1)
    is_informative = (
        (F.length("word") >= MIN_WORD_LENGTH)
        & doc_freq.between(2, MAX_CALL_SHARE * n_calls)
        & (repeat_doc_freq > 0)
    )
    weight = F.log(n_calls / doc_freq) * repeat_doc_freq / (doc_freq + _SMOOTHING_CALLS)
    return counts.groupBy("word").agg(
        doc_freq.alias("in_calls"),
        is_informative.alias("is_telling"),
        F.when(is_informative, weight).otherwise(_FAINT_WEIGHT).alias("weight"),
    )


def _with_weights(counts: DataFrame, weights: DataFrame) -> DataFrame:
    """Add each word's ``is_telling`` and ``weight``, shuffling only the rows of rare words.

    Each word gets a share of the broadcast limit proportional to its row count, and is broadcast
    if it fits that budget. This keeps the broadcast within the limit for any vocabulary size.
    """
    (n_rows,) = weights.agg(F.sum("in_calls")).first()
    byte_budget = F.col("in_calls") / n_rows * MAX_BROADCAST_BYTES
    is_common = F.octet_length("word") + _WEIGHT_ROW_BYTES <= byte_budget
    common_weights = F.broadcast(weights.filter(is_common).drop("in_calls"))
    rare_weights = weights.filter(~is_common).drop("in_calls")
    rare_counts = join_skewed(
        counts.join(common_weights, "word", "left_anti"), rare_weights, ["word"]
    )
    return counts.join(common_weights, "word").unionByName(rare_counts)


def _build_feature_vectors(weighted_counts: DataFrame) -> DataFrame:
    """Build each call's hashed ``features`` and ``norm``, flagging calls with an informative word."""
    has_informative_word = F.bool_or("is_telling").alias("is_telling")
    total = F.sum("value").alias("value")
    bucket = F.pmod(F.hash("word"), F.lit(N_FEATURES)).alias("slot")
    value = (F.col("log_count") * F.col("weight")).alias("value")
    hashed = weighted_counts.select("dialog_id", bucket, value, "is_telling", "is_long")

    # Both final aggregations share one shuffle. Long calls are pre-aggregated by bucket across tasks.
    long_rows = (
        hashed.filter("is_long")
        .groupBy("dialog_id", "slot")
        .agg(total, has_informative_word)
    )
    short_rows = hashed.filter(~F.col("is_long")).drop("is_long")
    by_bucket = (
        short_rows.unionByName(long_rows)
        .repartition("dialog_id")
        .groupBy("dialog_id", "slot")
    )
    entries = F.sort_array(F.collect_list(F.struct("slot", "value")))
    sparse_vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(N_FEATURES).alias("size"),
        entries["slot"].alias("indices"),
        entries["value"].alias("values"),
    )
    norm = F.sqrt(F.sum(F.col("value") ** 2)).alias("norm")
    by_call = by_bucket.agg(total, has_informative_word).groupBy("dialog_id")
    vectors = by_call.agg(norm, has_informative_word, sparse_vector.alias("features"))

    # No SQL function builds a sparse vector, so write its storage struct and read it back as VectorUDT.
    path = make_scratch_path(vectors.sparkSession, "vectors")
    vectors.write.parquet(path)
    schema = StructType(list(vectors.drop("features").schema)).add(
        "features", VectorUDT()
    )
    return vectors.sparkSession.read.schema(schema).parquet(path)


def _get_top_words(bags: DataFrame, weights: DataFrame, topics: DataFrame) -> DataFrame:
    """Return the words in each topic whose mean weight most exceeds the average across topics."""
    topic_sizes = stage(
        topics.groupBy("topic_id").agg(F.count("*").alias("n_calls")), "sizes"
    )
    totals = _explode_word_counts(join_skewed(bags, topics, ["dialog_id"])).groupBy(
        "topic_id", "word"
    )
    totals = totals.agg(F.sum(F.col("log_count") / F.col("norm")).alias("total"))
    totals = join_skewed(totals, weights, ["word"])

    mean_weight = F.col("weight") * F.col("total") / F.col("n_calls")
    excess = (
        mean_weight
        - F.sum(mean_weight).over(Window.partitionBy("word")) / topic_sizes.count()
    )
    scored_words = join_skewed(totals, topic_sizes, ["topic_id"]).withColumn(
        "excess", excess
    )
    top_words = top_per_key(
        scored_words, ["topic_id"], [F.desc("excess"), "word"], N_TOP_WORDS, "rank"
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    return top_words.groupBy("topic_id").agg(
        F.array_join(sorted_words, " ").alias("top_words")
    )
