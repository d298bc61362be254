"""Build a cleaned, deduplicated, mixed and tokenized training corpus from a documents table.

Each stage takes the Spark session, the previous stage's output and the data directory. Stages
process texts without truncation and return empty output for empty input. All but the last stage
preserve the input columns, including any extra columns regardless of their names.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.llm.mixing import (
    assign_cyclic_weights,
    expand_mix_plan,
    plan_mix,
    prose_ratio,
    word_count,
)
from quotelens.llm.queries import (
    SOURCE_WEIGHTS,
    tokenize_with_checksums,
    fit_corpus_toxicity_model,
)
from quotelens.llm.secret_scan import SecretScanner, redact_secrets
from quotelens.llm.simhash import drop_near_duplicates
from quotelens.llm.stored_runs import StageResult, run_checkpointed_stages
from quotelens.llm.toxicity import drop_toxic
from quotelens.llm.vocabulary import read_ranks
from quotelens.queries.context import table
from quotelens.sources.scratch import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``.

    Classification uses only the text, so duplicate rows are kept or dropped together. Null and
    empty texts are treated as non-toxic.
    """
    return drop_toxic(docs, fit_corpus_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates.

    Null ids sort last, and identical rows are deduplicated. Texts with no words form one group.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets from each document and recompute ``n_chars``.

    No rows are dropped. A null text stays null and has a null length.
    """
    redacted = redact_secrets(docs, SecretScanner(read_ranks()))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights by dropping, keeping or repeating documents.

    Repeated documents keep their id. A null source is treated as a separate source, a null text
    has zero words, and duplicate rows are sampled together.
    """
    text = F.col("text")
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return expand_mix_plan(plan_mix(docs, weights, word_count(text), prose_ratio(text)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and checksums of the ids and the decoded text.

    All rows are kept, including duplicates. A null or empty text has no token ids.
    """
    return tokenize_with_checksums(docs, "doc_id", "lang", "source")


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet for the next stage."""
    docs = table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, work_dir: str
) -> list[StageResult]:
    """Like ``run``, but checkpoint each result in ``work_dir`` so reruns skip completed stages."""
    stages = [
        (name, partial(stage_fn, spark, sf_dir=sf_dir)) for name, stage_fn in STAGES
    ]
    return run_checkpointed_stages(table(spark, sf_dir, "documents"), stages, work_dir)


def main() -> None:
    """Run or resume the pipeline and print each stage's status, row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenized training corpus."
    )
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument(
        "work_dir", help="receives every stage's result; name it again to resume"
    )
    args = parser.parse_args()
    with SparkSession.builder.appName("corpus-pipeline").getOrCreate() as spark:
        for result in run_with_checkpoints(spark, args.data_dir, args.work_dir):
            status = "reused" if result.is_reused else "written"
            print(result.name, status, result.rows.count(), result.path, sep="\t")


if __name__ == "__main__":
    main()
