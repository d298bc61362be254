"""The main job: extract quotes from a week of calls with an LLM and publish the quote mart."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.errors import InvalidBatchError, SchemaError
from quotelens.inference.extractor import (
    ANSWER_SCHEMA,
    Extractor,
    filter_complete_answers,
    log_failures,
)
from quotelens.inference.reask import TERMINAL_STATUSES
from quotelens.operators.dialogs import padded_phrases, select_calls
from quotelens.operators.joins import join_skewed
from quotelens.operators.picks import first_per_key
from quotelens.operators.replies import successful_replies, parse_replies
from quotelens.operators.rules import ACCEPTED, accepted_records, rejected_records
from quotelens.plans.etl import validate_stage
from quotelens.plans.transcripts import extract_transcripts
from quotelens.schemas import MART, QUOTE_TYPES
from quotelens.settings import LOOKBACK_DAYS, CallSelection
from quotelens.sources.catalog import CallTables
from quotelens.sources.commits import AppendTable
from quotelens.sources.plain_table import ExternalTable
from quotelens.sources.scratch import make_scratch_path
from quotelens.sources.sinks import write_parquet
from quotelens.sources.snapshots import SnapshotTable

# A run with up to this many calls uses one batch. The batch count grows with the square root of
# the call count, which balances per-batch write overhead against the cost of losing a batch.
CALLS_PER_BATCH = 250

_EXTRACTED_COLUMNS = ("dialog_id", "full_dialog_text")


@dataclass(frozen=True)
class MartRun:
    """The persisted outputs of a run. Reading them does not trigger inference."""

    answers: DataFrame
    records: DataFrame
    n_published: int

    @property
    def quotes(self) -> DataFrame:
        """The published rows, in the mart schema."""
        return accepted_records(self.records)

    @property
    def rejects(self) -> DataFrame:
        """The quarantined array elements."""
        return rejected_records(self.records, "dialog_id", "pos", "element_text")


@dataclass(frozen=True)
class QuoteMartJob:
    """Extracts quotes from calls and publishes them to the catalog table ``target``.

    ``work_dir`` is specific to one run and persists after it ends. It holds the model's replies
    in ``answers`` and the parsed records, accepted or quarantined, in ``records``. Rerunning with
    the same directory resumes the run: only calls without a complete stored answer are sent to
    the model.

    ``waves`` sets the number of inference batches, derived from the call count by default. Each
    batch is committed as soon as it completes, so a crash loses at most one batch of paid answers.

    An incompatible target is rejected before inference. A call with a failed prompt keeps its
    existing rows and gets no new ones. If the prompt failure rate exceeds ``max_failed_share``,
    nothing is published.
    """

    sources: CallTables
    target: str
    work_dir: str
    extractor: Extractor
    waves: int | None = None
    max_failed_share: float | None = None

    def run(
        self,
        spark: SparkSession,
        segment: str,
        run_time: datetime,
        lookback_days: int = LOOKBACK_DAYS,
    ) -> MartRun:
        """Extract quotes from the segment's recent calls into the snapshot for the run date.

        The selection starts at midnight, ``lookback_days`` days before ``run_time``.
        """
        selection = CallSelection.calendar_lookback(segment, run_time, lookback_days)
        return self.mine(spark, selection, run_time.date())

    def mine(
        self, spark: SparkSession, selection: CallSelection, run_date: date
    ) -> MartRun:
        """Extract quotes from the selected calls into the snapshot for ``run_date``."""
        dialogs, phrases = self.sources.read(spark)
        calls = select_calls(dialogs, selection)
        table = self.snapshot_table(calls, "run_date")
        return self.publish(self.ask(calls, phrases), table, run_date)

    def mine_statement(
        self,
        spark: SparkSession,
        selection: CallSelection,
        run_date: date,
        query: str | None = None,
    ) -> MartRun:
        """Extract quotes from custom SQL results (see ``extract_transcripts``) into a snapshot.

        Each row's ``full_dialog_text`` becomes one prompt, with null treated as empty, and a
        failure skips only that row. Rows with a null ``dialog_id`` cannot be attributed to a call
        and are dropped before inference.
        """
        extracted_df = extract_transcripts(spark, self.sources, selection, query)
        if missing_columns := [
            name for name in _EXTRACTED_COLUMNS if name not in extracted_df.columns
        ]:
            raise SchemaError(
                f"the extraction gives no {' and no '.join(missing_columns)}"
            )
        validate_stage("raw_data", extracted_df)
        table = self.snapshot_table(extracted_df, "run_date")

        answers = self._ask_per_row(extracted_df)
        self._check_failures(answers)
        records = self._store_records(answers)
        validate_stage("transformed_data", _accepted_quotes(records))
        n_published = table.publish(
            _accepted_quotes(records).withColumn("run_date", F.lit(run_date)),
            keeping=answers.join(
                successful_replies(answers).select("dialog_id"),
                "dialog_id",
                "left_anti",
            ),
        )
        return MartRun(answers, records, n_published)

    def update(self, spark: SparkSession, selection: CallSelection) -> MartRun:
        """Extract quotes from the selected calls into an existing target with the mart schema.

        A call's rows are replaced if its answer contains records or explicitly reports none. All
        other calls keep their rows, and a run that produces no rows leaves the target unchanged.
        """
        table = ExternalTable(spark, self.target)
        table.check(MART)
        dialogs, phrases = self.sources.read(spark)
        answers = self.ask(select_calls(dialogs, selection), phrases)
        self._check_failures(answers)

        is_resolved = F.bool_and(F.col("status").isin(*TERMINAL_STATUSES)).alias(
            "is_settled"
        )
        replies_by_call = parse_replies(self.extractor.readable(answers)).groupBy(
            "dialog_id"
        )
        resolved_calls = replies_by_call.agg(is_resolved).filter("is_settled")
        records = self._store_records(
            join_skewed(answers, resolved_calls, ["dialog_id"], "left_semi")
        )
        return MartRun(
            answers,
            records,
            table.replace_calls(resolved_calls, _accepted_quotes(records)),
        )

    def snapshot_table(self, calls: DataFrame, snapshot_column: str) -> SnapshotTable:
        """Validate that the target can store quote snapshots for these calls, and return it."""
        table = SnapshotTable(calls.sparkSession, self.target, snapshot_column)
        table.check(f"{_id_column_ddl(calls)}, {QUOTE_TYPES}, {snapshot_column} date")
        return table

    def ask(self, calls: DataFrame, phrases: DataFrame) -> DataFrame:
        """Run inference on pending calls and return the stored answer for every call.

        ``was_staged`` flags answers reused from an earlier attempt.
        """

        def build_transcripts(pending_calls: DataFrame) -> DataFrame:
            return self.extractor.assemble(padded_phrases(pending_calls, phrases))

        return self.ask_about(calls, build_transcripts)

    def ask_about(
        self, calls: DataFrame, build_transcripts: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Like ``ask``, but use ``build_transcripts`` to get the transcripts of pending calls."""
        store = self._answer_store(calls)
        if not store.commits():
            return self._ask_in_waves(store.read(), calls, build_transcripts(calls))
        complete_answers = filter_complete_answers(store.read(), "batch")
        staged_answers = join_skewed(
            complete_answers, calls, ["dialog_id"], "left_semi"
        )
        pending_calls = calls.join(
            staged_answers.filter(F.col("char_offset") == 0), "dialog_id", "left_anti"
        )
        return self._ask_in_waves(
            staged_answers, pending_calls, build_transcripts(pending_calls)
        )

    def failed_calls(self, calls: DataFrame) -> DataFrame:
        """Return the calls that were sent to the model but have no complete stored answer."""
        stored_answers = self._answer_store(calls).read()
        completed_ids = (
            filter_complete_answers(stored_answers, "batch")
            .select("dialog_id")
            .distinct()
        )
        failed_ids = (
            stored_answers.filter(F.isnull("reply")).select("dialog_id").distinct()
        )
        return calls.join(
            failed_ids.join(completed_ids, "dialog_id", "left_anti"), "dialog_id"
        )

    def publish(
        self, answers: DataFrame, table: SnapshotTable, snapshot_date: date
    ) -> MartRun:
        """Validate records from fully answered calls and publish accepted ones as a snapshot."""
        self._check_failures(answers)
        is_chunked = self.extractor.part_chars is not None
        records = self._store_records(
            filter_complete_answers(answers) if is_chunked else answers
        )
        quotes = _accepted_quotes(records).withColumn(
            table.snapshot_column, F.lit(snapshot_date)
        )
        n_published = table.publish(quotes, keeping=answers.filter(F.isnull("reply")))
        return MartRun(answers, records, n_published)

    def _ask_per_row(self, extracted_df: DataFrame) -> DataFrame:
        text = F.coalesce(F.col("full_dialog_text").cast("string"), F.lit(""))
        transcripts = extracted_df.dropna(subset="dialog_id").select(
            "dialog_id", F.lit(0).alias("char_offset"), text.alias("full_dialog_text")
        )
        store = self._answer_store(transcripts)
        if not store.commits():
            return self._ask_in_waves(store.read(), transcripts, transcripts)
        join_keys = ["dialog_id", "prompt_hash"]
        staged_answers = first_per_key(
            successful_replies(store.read()), join_keys, ["batch", "reply"]
        )
        transcripts = transcripts.withColumn(
            "prompt_hash", self.extractor.prompt_hash()
        )
        pending_df = join_skewed(
            transcripts, staged_answers, join_keys, "left_anti"
        ).drop("prompt_hash")
        return self._ask_in_waves(
            join_skewed(transcripts.select(join_keys), staged_answers, join_keys),
            pending_df,
            pending_df,
        )

    def _ask_in_waves(
        self, staged_answers: DataFrame, pending_df: DataFrame, transcripts: DataFrame
    ) -> DataFrame:
        """Run batched inference on pending transcripts and union the new and staged answers."""
        store = self._answer_store(pending_df)
        n_batches = self.waves or math.ceil(
            math.sqrt(pending_df.count() / CALLS_PER_BATCH)
        )
        first_batch_id = store.next_batch()
        for batch_id, batch_df in enumerate(
            _iter_batches(transcripts, n_batches), first_batch_id
        ):
            store.append(
                self.extractor.ask(batch_df).withColumn("batch", F.lit(batch_id)),
                batch_id,
            )
        new_answers = (
            store.read()
            .filter(F.col("batch") >= first_batch_id)
            .withColumn("was_staged", F.lit(False))
        )
        return new_answers.unionByName(
            staged_answers.withColumn("was_staged", F.lit(True))
        )

    def _check_failures(self, answers: DataFrame) -> None:
        failure_rate = log_failures(answers)
        if self.max_failed_share is not None and failure_rate > self.max_failed_share:
            raise InvalidBatchError(
                f"{failure_rate:.0%} of the prompts failed; run again to resume"
            )

    def _store_records(self, answers: DataFrame) -> DataFrame:
        validated_df = self.extractor.judge(
            answers.select("dialog_id", "char_offset", "reply")
        )
        outcome = F.when(F.col("verdict") == ACCEPTED, ACCEPTED).otherwise(
            "quarantined"
        )
        output_path = (
            f"{self.work_dir}/records/{self._answer_store(answers).next_batch():05d}"
        )
        return write_parquet(
            validated_df.withColumn("outcome", outcome), output_path, ["outcome"]
        )

    def _answer_store(self, calls: DataFrame) -> AppendTable:
        schema = f"{_id_column_ddl(calls)}, {ANSWER_SCHEMA}, batch bigint"
        return AppendTable(calls.sparkSession, f"{self.work_dir}/answers", schema)


def _id_column_ddl(calls: DataFrame) -> str:
    return f"dialog_id {dict(calls.dtypes)['dialog_id']}"


def _accepted_quotes(records: DataFrame) -> DataFrame:
    return accepted_records(records.filter(F.col("outcome") == ACCEPTED))


def _iter_batches(transcripts: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    if n_batches <= 1:
        yield transcripts
        return
    batched_df = transcripts.withColumn(
        "wave", F.pmod(F.xxhash64("dialog_id"), F.lit(n_batches))
    )
    staged_df = write_parquet(
        batched_df, make_scratch_path(batched_df.sparkSession, "transcripts"), ["wave"]
    )
    for batch_index in range(n_batches):
        yield staged_df.filter(F.col("wave") == batch_index).drop("wave")
