"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.llm.bpe import ByteBpe, with_round_trip
from quotelens.llm.hash_forest import VectorIndex
from quotelens.llm.language_id import train_language_model, with_language
from quotelens.llm.mixing import (
    assign_cyclic_weights,
    plan_mix,
    prose_ratio,
    word_count,
)
from quotelens.llm.secret_scan import SecretScanner, with_secret_spans
from quotelens.llm.simhash import near_duplicate_groups
from quotelens.llm.token_shards import read_token_shards, write_token_shards
from quotelens.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    train_toxicity,
    with_toxicity,
)
from quotelens.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from quotelens.llm.vocabulary import read_ranks
from quotelens.queries.context import table
from quotelens.sources.scratch import make_scratch_path, stage

# Corpus settings: URL rules, round-robin source weights, the end-of-document token id, and the
# query id interval and neighbour count for vector search.
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (1, 2, 3)
END_ID = 2
QUERY_ID_STEP = 50
N_NEIGHBOURS = 5


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    labels = table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(table(spark, data_dir, "documents"), labels)


def tokenize_with_checksums(docs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols``, token ids and counts, and checksums of the ids and decoded text."""
    return with_round_trip(docs, ByteBpe(read_ranks())).select(
        *keep_cols,
        "encoding.token_ids",
        F.size("encoding.token_ids").cast("bigint").alias("n_tokens"),
        "encoding.ids_sha256",
        F.sha2("encoding.decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by rule, falling back to a model trained on rule matches."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).drop("url")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    return tokenize_with_checksums(table(spark, data_dir, "documents"), "doc_id").drop(
        "token_ids"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus."""
    text = F.col("text")
    metrics = [word_count(text).alias("size"), prose_ratio(text).alias("quality")]
    docs = stage(
        table(spark, data_dir, "documents").select("doc_id", "source", *metrics),
        "sizes",
    )
    plan = plan_mix(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        F.col("size"),
        F.col("quality"),
    )
    sampled_size = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        sampled_size,
        "document.source",
        "copies",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, with counts and a checksum of pattern-based matches."""
    docs = with_secret_spans(
        table(spark, data_dir, "documents"), SecretScanner(read_ranks())
    )
    pattern_kinds = ("assign", "access", "hex")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secret_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return docs.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secret_spans")).alias("spans"),
    )


def token_shard_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, then read back each document's offset and checksum."""
    shard_dir = make_scratch_path(spark, "token-shards")
    write_token_shards(table(spark, data_dir, "documents"), shard_dir, END_ID)
    stored = read_token_shards(spark, shard_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("packed_ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each one with an id divisible by 50."""
    embeddings = table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return VectorIndex.build(embeddings).search(queries, N_NEIGHBOURS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it meets the rejection threshold."""
    scored = with_toxicity(
        table(spark, data_dir, "documents"), fit_corpus_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout set."""
    docs = table(spark, data_dir, "documents")
    return with_language(
        docs, train_language_model(docs.filter(~is_held_out()))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("language.code").alias("lang_pred"),
        "language.score",
        "language.family",
    )
