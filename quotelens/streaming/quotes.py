"""Streaming jobs that incrementally update the quote mart and the latest prices derived from it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelens.analytics.quotes import COMMISSION, OFFER_KEYS, is_plausible_commission
from quotelens.inference.extractor import (
    ANSWER_SCHEMA,
    Extractor,
    filter_complete_answers,
    log_failures,
)
from quotelens.operators.replies import REPLY_ORDER, successful_replies, latest_replies
from quotelens.operators.rules import accepted_records, judge_replies, rejected_records
from quotelens.schemas import MART
from quotelens.settings import CallSelection
from quotelens.sources.commits import AppendTable, UpsertTable
from quotelens.sources.scratch import stage
from quotelens.streaming.base import StreamJob
from quotelens.streaming.calls import CallJob

# Parses replies into records with a validation result, as ``judge_replies`` does.
ReplyValidator = Callable[[DataFrame], DataFrame]


class LiveMart:
    """Stores each call's current quotes in ``quotes`` and rejected records in ``quarantine``."""

    _REJECTS = (
        "dialog_id bigint, reply_id bigint, pos int, element_text string, reason string"
    )

    def __init__(self, spark: SparkSession, folder: str, validator: ReplyValidator):
        self.judge = validator
        self.quotes = UpsertTable(spark, f"{folder}/quotes", MART, ["dialog_id"])
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", self._REJECTS)

    def replace(self, answers: DataFrame, batch_id: int) -> None:
        """Replace each answered call's quotes, deleting them if its new answer has no valid ones."""
        validated = stage(
            self.judge(answers.select("dialog_id", "reply_id", "reply")), "judged"
        )
        rejected = rejected_records(
            validated, "dialog_id", "reply_id", "pos", "element_text"
        )
        self.quarantine.append(rejected, batch_id)
        self.quotes.upsert(accepted_records(validated), batch_id, clearing=answers)


class CallsToQuotes(CallJob):
    """Streaming version of the main job: runs inference on each selected call with new lines.

    Answers are persisted before use, so replaying a batch does not repeat inference. If a model
    request fails, the call keeps its existing quotes and is retried by the next batch or ``catch_up``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_dialogs: Callable[[], DataFrame],
        selection: CallSelection,
        extractor: Extractor,
    ):
        super().__init__(spark, folder, read_dialogs, selection)
        self.extractor = extractor
        self.answers = AppendTable(
            spark, f"{folder}/answers", f"dialog_id bigint, {ANSWER_SCHEMA}"
        )
        self.mart = LiveMart(spark, folder, extractor.judge)

    def last_table(self) -> UpsertTable:
        return self.mart.quotes

    def has_open_work(self) -> bool:
        return not self._failed().isEmpty() or super().has_open_work()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.answers.ends_with(batch_id):
            transcripts = self.extractor.assemble(
                self.said.add(batch_df, batch_id, also=self._failed())
            )
            log_failures(self.answers.append(self.extractor.ask(transcripts), batch_id))
        self.mart.replace(filter_complete_answers(self.answers.last_batch()), batch_id)

    def result(self) -> DataFrame:
        return self.mart.quotes.read()

    def _failed(self) -> DataFrame:
        return self.answers.last_batch().filter(F.isnull("reply")).select("dialog_id")


class RepliesToQuotes(StreamJob):
    """Updates the mart from the reply log, using only the latest reply for each call."""

    _LATEST = "dialog_id bigint, asked_at timestamp_ntz, reply_id bigint, reply string"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        validator: ReplyValidator = judge_replies,
    ):
        super().__init__(spark, folder)
        self.latest = UpsertTable(
            spark, f"{folder}/latest", self._LATEST, ["dialog_id"]
        )
        self.mart = LiveMart(spark, folder, validator)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return successful_replies(source_df).select("dialog_id", *REPLY_ORDER, "reply")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        sort_key = F.struct(*REPLY_ORDER)
        updates = latest_replies(batch_df)
        if self.latest.commits():
            updates = stage(updates, "replies")
            existing = self.latest.rows_of(updates).select(
                "dialog_id", sort_key.alias("held")
            )
            candidates = updates.join(existing, "dialog_id", "left")
            updates = candidates.filter(F.isnull("held") | (sort_key > F.col("held")))
        self.mart.replace(self.latest.upsert(updates, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.mart.quotes.read()


class LatestPrices(StreamJob):
    """Aggregates quotes from runs into each offer's prices for the latest run that includes it.

    All rows with the same run date are aggregated together, so the input must not contain both a
    rerun and the run it replaces.
    """

    _BOARD = (
        "competitor_bank string, transfer_country string, first_run_date date, "
        "last_run_date date, n_quotes bigint, total double, min_commission double"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.board = UpsertTable(spark, f"{folder}/board", self._BOARD, OFFER_KEYS)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return source_df.filter(is_plausible_commission()).select(
            *OFFER_KEYS,
            F.col("run_date").alias("first_run_date"),
            F.col("run_date").alias("last_run_date"),
            F.lit(1).alias("n_quotes"),
            F.col(COMMISSION).alias("total"),
            F.col(COMMISSION).alias("min_commission"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.board.merge(_aggregate_runs(batch_df), _aggregate_latest_run, batch_id)

    def result(self) -> DataFrame:
        mean_commission = F.col("total") / F.col("n_quotes")
        prices = self.board.read().withColumn("total", mean_commission)
        return prices.withColumnRenamed("total", "mean_commission")


def _aggregate_runs(partial_aggregates: DataFrame) -> DataFrame:
    return partial_aggregates.groupBy(*OFFER_KEYS, "last_run_date").agg(
        F.min("first_run_date").alias("first_run_date"),
        F.sum("n_quotes").alias("n_quotes"),
        F.sum("total").alias("total"),
        F.min("min_commission").alias("min_commission"),
    )


def _aggregate_latest_run(runs: DataFrame) -> DataFrame:
    offer_window = Window.partitionBy(*OFFER_KEYS)
    flagged_runs = runs.withColumns(
        {
            "first_run_date": F.min("first_run_date").over(offer_window),
            "is_last": F.col("last_run_date")
            == F.max("last_run_date").over(offer_window),
        }
    )
    return _aggregate_runs(flagged_runs.filter("is_last"))
