"""Ingest JSON Lines exports from nested directories."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.operators.strict_json import with_record
from quotelens.schemas import as_struct
from quotelens.sources.sinks import write_parquet


class IngestResult(NamedTuple):
    """The loaded and quarantined records of an ingested export."""

    loaded: DataFrame
    quarantined: DataFrame


def read_files_recursive(
    spark: SparkSession,
    root: str,
    schema: str,
    file_format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Read all files under ``root`` recursively, without partition discovery."""
    return spark.read.load(
        root, file_format, schema, recursiveFileLookup=True, **options
    )


def ingest_json_files(
    spark: SparkSession,
    root: str,
    target: str,
    schema: str,
    required_columns: Sequence[str] = (),
) -> IngestResult:
    """Load all JSON lines under ``root`` into the new directory ``target`` in a single pass.

    Valid records go to the partition ``target/verdict=loaded``. Lines that are malformed, do not
    match the schema or lack one of ``required_columns`` go to ``target/verdict=quarantined`` with
    their source file and rejection reason.
    """
    lines = read_files_recursive(spark, root, "line string", "text").filter(
        F.trim("line") != ""
    )
    parsed_df = with_record(
        lines.withColumn("file", F.col("_metadata.file_path")), "line", schema
    )
    rejection_reason = F.coalesce(
        F.when(F.isnull("record"), "malformed"),
        *(
            F.when(F.isnull(f"record.{column}"), f"no_{column}")
            for column in required_columns
        ),
    )
    is_valid = F.isnull("reason")
    classified_df = parsed_df.withColumn("reason", rejection_reason).select(
        "record.*",
        "reason",
        F.when(~is_valid, F.col("line")).alias("broken_line"),
        F.when(~is_valid, F.col("file")).alias("source_file"),
        F.when(is_valid, "loaded").otherwise("quarantined").alias("verdict"),
    )
    written_df = write_parquet(classified_df, target, partition_by=["verdict"])
    is_loaded = F.col("verdict") == "loaded"
    return IngestResult(
        written_df.filter(is_loaded).select(as_struct(schema).names),
        written_df.filter(~is_loaded).select("source_file", "broken_line", "reason"),
    )
