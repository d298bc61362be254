"""Merge batches into stored tables. Merges are idempotent and independent of batch order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.operators.joins import join_skewed
from quotelens.schemas import PHRASES, QUOTE_HISTORY
from quotelens.sources.commits import UpsertTable


def phrase_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table that stores the latest version of each phrase."""
    return UpsertTable(
        spark, path, f"{PHRASES}, first_loadedat timestamp_ntz", ["object_id"]
    )


def merge_phrases(table: UpsertTable, updates: DataFrame) -> None:
    """Upsert phrases, taking the entire row from the most recently loaded version of each."""
    incoming_df = updates.withColumn("first_loadedat", F.col("loadedat")).select(
        table.schema.names
    )
    versions = incoming_df.unionByName(table.rows_of(updates))
    payload = F.struct(*versions.drop("object_id", "first_loadedat").columns)
    merged_df = versions.groupBy("object_id").agg(
        F.max_by(payload, "loadedat").alias("latest"),
        F.min("first_loadedat").alias("first_loadedat"),
    )
    table.upsert(merged_df.select("object_id", "latest.*", "first_loadedat"))


def current_mart(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table that stores only the quotes from each call's latest run."""
    return UpsertTable(
        spark, path, f"{QUOTE_HISTORY}, first_run_date date", ["dialog_id"]
    )


def merge_runs(table: UpsertTable, runs: DataFrame) -> None:
    """Upsert complete runs, replacing each call's rows unless the stored rows are newer."""
    incoming_df = runs.withColumn("first_run_date", F.col("run_date")).select(
        table.schema.names
    )
    versions = incoming_df.withColumn("is_new", F.lit(True)).unionByName(
        table.rows_of(runs).withColumn("is_new", F.lit(False))
    )
    is_new = F.col("is_new")
    run_date = F.col("run_date")
    run_dates = versions.groupBy("dialog_id").agg(
        F.max(run_date).alias("latest"),
        F.max(F.when(is_new, run_date)).alias("latest_new"),
        F.min("first_run_date").alias("first_run_date"),
    )
    # Incoming rows win ties on run date, so merging a run again replaces its stored rows.
    is_latest = (run_date == F.col("latest")) & (
        is_new | (run_date > F.col("latest_new"))
    )
    table.upsert(
        join_skewed(versions.drop("first_run_date"), run_dates, ["dialog_id"]).filter(
            is_latest
        )
    )
