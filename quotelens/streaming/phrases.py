"""Streaming jobs that consume recognised phrases."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelens.functions.text import is_client
from quotelens.functions.times import interval, time_bucket
from quotelens.operators.dialogs import phrases_with_text
from quotelens.operators.joins import join_skewed, filter_by_keys
from quotelens.operators.mentions import SpellingDictionary
from quotelens.operators.transcripts import dated_transcripts
from quotelens.plans.transcripts import transcript_table
from quotelens.schemas import DELIVERY_KEY, PHRASES
from quotelens.settings import LOOKBACK_DAYS, CallSelection
from quotelens.sources.commits import AppendTable, UpsertTable
from quotelens.sources.scratch import stage
from quotelens.streaming.base import StreamJob
from quotelens.streaming.calls import CallJob

SESSION_GAP = timedelta(seconds=120)


class PhraseIngest(StreamJob):
    """Deduplicates phrase deliveries and appends them to ``clean`` or ``quarantine``.

    Quarantined rows include the rejection reason. Deduplication checks the target tables, so
    duplicates are detected no matter how far apart they arrive.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.clean = AppendTable(spark, f"{folder}/clean", PHRASES)
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", f"{PHRASES}, reason string"
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        reason = (
            F.when(F.isnull("dialog_entityid"), "no_dialog")
            .when(F.isnull("text"), "no_text")
            .when(F.isnull("object_id") | F.isnull("loadedat"), "no_delivery_key")
        )
        return source_df.withColumn("reason", reason)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._land(self.clean, batch_df.filter(F.isnull("reason")), batch_id)
        self._land(self.quarantine, batch_df.filter(F.isnotnull("reason")), batch_id)

    def result(self) -> DataFrame:
        return self.clean.read()

    def _land(self, table: AppendTable, batch_df: DataFrame, batch_id: int) -> None:
        deliveries_df = batch_df.distinct()
        if table.commits():
            deliveries_df = stage(deliveries_df, "deliveries")
            existing_df = filter_by_keys(table.read(), deliveries_df, DELIVERY_KEY)
            deliveries_df = deliveries_df.join(
                existing_df, list(DELIVERY_KEY), "left_anti"
            )
        table.append(deliveries_df, batch_id)


class LiveTranscripts(CallJob):
    """Upserts each selected call's transcript, inserting late-arriving lines in order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        read_dialogs: Callable[[], DataFrame],
        selection: CallSelection,
    ):
        super().__init__(spark, folder, read_dialogs, selection)
        self.transcripts = transcript_table(spark, f"{folder}/transcripts")

    def last_table(self) -> UpsertTable:
        return self.transcripts

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.transcripts.upsert(
            dated_transcripts(self.said.add(batch_df, batch_id)), batch_id
        )

    def result(self) -> DataFrame:
        return self.transcripts.read().drop("first_loadedat")


class CallSessions(StreamJob):
    """Sessionizes each call, splitting at silences longer than ``gap``.

    A late-arriving row can merge two existing sessions.

    Rows are pre-aggregated into one partial session per time bucket of length ``gap``, since a
    bucket cannot contain a longer silence. Partial sessions are merged with the stored sessions
    within ``gap`` of their call's time range in the batch, and only changed sessions are written.
    Even for the most skewed call, this limits a task to two rows per bucket in that range.
    """

    _SESSIONS = (
        "dialog_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
        "n_rows bigint, text_chars bigint, end_day date"
    )
    # end_day is the leading key so that a batch can skip files from earlier days.
    _KEYS = ("end_day", "dialog_id", "session_start")

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = SESSION_GAP):
        super().__init__(spark, folder)
        self.gap = gap
        self.sessions = UpsertTable(
            spark, f"{folder}/sessions", self._SESSIONS, self._KEYS
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        valid_df = phrases_with_text(source_df).filter(
            F.isnotnull("dialog_id") & F.isnotnull("phrase_time")
        )
        return valid_df.select(
            "dialog_id",
            F.col("phrase_time").alias("session_start"),
            F.col("phrase_time").alias("session_end"),
            F.lit(1).alias("n_rows"),
            F.length("text").alias("text_chars"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        bucketed_df = batch_df.withColumn(
            "group", time_bucket(F.col("session_start"), self.gap)
        )
        partials_df = _merge_session_groups(bucketed_df)
        if not self.sessions.commits():
            self.sessions.upsert(
                _merge_session_groups(self._chain(partials_df)), batch_id
            )
            return
        partials_df = stage(partials_df.withColumn("is_new", F.lit(True)), "stretches")
        sessionized_df = self._chain(
            partials_df.unionByName(self.sessions_near(partials_df), True)
        )
        has_new = F.bool_or("is_new").over(Window.partitionBy("dialog_id", "group"))
        changed_df = stage(
            sessionized_df.withColumn("has_new", has_new).filter("has_new"), "changed"
        )
        self.sessions.upsert(
            _merge_session_groups(changed_df),
            batch_id,
            changed_df.filter(F.isnull("is_new")),
        )

    def result(self) -> DataFrame:
        return self.sessions.read().drop("end_day")

    def sessions_near(self, partials_df: DataFrame) -> DataFrame:
        """Return the stored sessions that could merge with the given partial sessions."""
        lower_bound = F.min("session_start") - interval(self.gap)
        upper_bound = F.max("session_end") + interval(self.gap)
        first_day = partials_df.agg(F.to_date(lower_bound)).first()[0]
        recent_df = self.sessions.read().filter(F.col("end_day") >= F.lit(first_day))
        bounds_df = partials_df.groupBy("dialog_id").agg(
            lower_bound.alias("low"), upper_bound.alias("high")
        )
        overlaps = (F.col("session_end") >= F.col("low")) & (
            F.col("session_start") <= F.col("high")
        )
        return (
            join_skewed(recent_df, bounds_df, ["dialog_id"])
            .filter(overlaps)
            .select(recent_df.columns)
        )

    def _chain(self, partials_df: DataFrame) -> DataFrame:
        """Add a ``group`` column identifying the session each partial session belongs to."""
        call_window = Window.partitionBy("dialog_id").orderBy(
            "session_start", "session_end"
        )
        max_prior_end = F.max("session_end").over(
            call_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_gap = F.col("session_start") > max_prior_end + interval(self.gap)
        flagged_df = partials_df.withColumn("after_silence", exceeds_gap)
        return flagged_df.withColumn(
            "group", F.count_if("after_silence").over(call_window)
        )


class SlidingWindowMentions(StreamJob):
    """Counts the phrases that mention each competitor over sliding windows.

    A window starts every midnight and spans ``days`` days. Mentions are pre-aggregated by day, so
    only the daily counts are exploded across the overlapping windows.
    """

    _KEYS = ("window_start", "competitor_bank")
    _COUNTS = (
        "window_start date, competitor_bank string, n_rows bigint, n_client_rows bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        competitors: SpellingDictionary,
        days: int = LOOKBACK_DAYS,
    ):
        super().__init__(spark, folder)
        self.competitors = competitors
        self.days = days
        self.counts = UpsertTable(spark, f"{folder}/counts", self._COUNTS, self._KEYS)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        valid_df = phrases_with_text(source_df).filter(F.isnotnull("phrase_time"))
        return valid_df.select(
            F.to_date("phrase_time").alias("day"), "speakertype", "text"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        mentions_df = self.competitors.search(batch_df).withColumn(
            "competitor_bank", F.explode("labels")
        )
        daily_counts_df = mentions_df.groupBy("day", "competitor_bank").agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_client("speakertype")).alias("n_client_rows"),
        )
        window_starts = F.sequence(F.date_sub("day", self.days - 1), "day")
        windowed_df = daily_counts_df.withColumn(
            "window_start", F.explode(window_starts)
        ).drop("day")
        self.counts.merge(windowed_df, self._add_up, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()

    def _add_up(self, counts_df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("n_rows", "n_client_rows")]
        return counts_df.groupBy(*self._KEYS).agg(*sum_exprs)


def _merge_session_groups(partials_df: DataFrame) -> DataFrame:
    merged_df = partials_df.groupBy("dialog_id", "group").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("text_chars").alias("text_chars"),
    )
    return merged_df.drop("group").withColumn("end_day", F.to_date("session_end"))
