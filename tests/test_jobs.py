"""End-to-end tests for the batch jobs, using synthetic dialogs."""

import logging
from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quotelens.analytics.source_quality import build_quality_report
from quotelens.errors import (
    ExtractionError,
    InvalidBatchError,
    SchemaError,
    UnresolvedSourceError,
)
from quotelens.inference.calls import CallPolicy
from quotelens.inference.extractor import Extractor
from quotelens.inference.models import FunctionModel
from quotelens.inference.replay import ReplayModel
from quotelens.plans.backfill import backfill
from quotelens.plans.etl import run_etl
from quotelens.plans.merges import current_mart, merge_phrases, merge_runs, phrase_table
from quotelens.plans.quote_mart import CALLS_PER_BATCH, QuoteMartJob
from quotelens.plans.transcripts import (
    EXTRACTION_SQL_SETTING,
    extract_transcripts,
    refresh_transcripts,
    write_recent_transcripts,
    transcript_table,
)
from quotelens.queries.context import table
from quotelens.queries.marts_sql import MART_UPSERT_BY_DIALOG
from quotelens.queries.transcripts_sql import PHRASES_MERGE_CORRECTIONS
from quotelens.schemas import DIALOGS, MART, PHRASES, REPLIES
from quotelens.settings import CallSelection
from quotelens.sources.catalog import CallTables
from quotelens.sources.plain_table import ExternalTable
from tests.support import NO_DATA, assert_matches_sql, make_quote_json, rows_of

NOW = datetime(2026, 1, 12, 12)
DAYS_AGO = {1: 1, 2: 2, 3: 3, 4: 4, 5: 10, 6: 24}


@pytest.fixture(scope="module")
def sources(frame, tmp_path_factory):
    folder = tmp_path_factory.mktemp("calls")
    start_times = {
        dialog_id: NOW - timedelta(days) for dialog_id, days in DAYS_AGO.items()
    }
    dialogs = [(dialog_id, "s", ts) for dialog_id, ts in start_times.items()]
    phrases = [
        (dialog_id, dialog_id, ts, "C", f"call {dialog_id}", ts)
        for dialog_id, ts in start_times.items()
    ]
    frame(DIALOGS, dialogs).coalesce(1).write.parquet(f"{folder}/dialogs")
    frame(PHRASES, phrases).coalesce(1).write.parquet(f"{folder}/phrases")
    return CallTables(f"parquet.`{folder}/dialogs`", f"parquet.`{folder}/phrases`")


class JobFactory:
    """Builds jobs with a shared target and work directory, and a stub model that logs requests."""

    def __init__(self, sources, database, folder):
        self.sources = sources
        self.target = f"{database}.quotes"
        self.folder = folder

    def answering(self, reply, failing=(), work_dir="work"):
        request_log = self.folder / "asked"

        def complete(prompt):
            prompt_id = int(prompt.removeprefix("C: call "))
            with open(request_log, "a") as file:
                file.write(f"{prompt_id}\n")
            if prompt_id in failing:
                raise ConnectionError("made-up failure")
            return reply

        model = FunctionModel(lambda: complete, CallPolicy(max_retries=0))
        extractor = Extractor("{dialog_text}", model)
        work_dir = f"{self.folder}/{work_dir}"
        return QuoteMartJob(self.sources, self.target, work_dir, extractor)

    def asked(self):
        return Counter(map(int, (self.folder / "asked").read_text().split()))


class FailingModel:
    def __init__(self, model, n_uses):
        self.uses = [model] * n_uses

    def answer(self, prompts):
        return self.uses.pop().answer(prompts)


def with_extractor(job, **overrides):
    return replace(job, extractor=replace(job.extractor, **overrides))


def with_failing_model(job, n_uses=1):
    return with_extractor(job, model=FailingModel(job.extractor.model, n_uses))


@pytest.fixture
def jobs(sources, database, tmp_path):
    return JobFactory(sources, database, tmp_path)


def test_run_sends_one_request_per_dialog_and_restart_retries_only_failures(
    spark, jobs
):
    run = jobs.answering(f"[{make_quote_json(dialog_id=99)}, 7]", failing={3}).run(
        spark, "s", NOW
    )
    assert run.n_published == run.quotes.count() == 3
    assert rows_of(run.rejects) == [
        (dialog_id, 1, "7", "not_an_object") for dialog_id in (1, 2, 4)
    ]
    assert jobs.asked() == {1: 1, 2: 1, 3: 1, 4: 1}

    jobs.answering(f"[{make_quote_json(commission=9)}]").run(spark, "s", NOW)
    assert jobs.asked() == {1: 1, 2: 1, 3: 2, 4: 1}
    published = rows_of(
        spark.table(jobs.target), "dialog_id", "transfer_commission", "run_date"
    )
    assert published == [
        (dialog_id, 9.0 if dialog_id == 3 else 1.5, NOW.date())
        for dialog_id in (1, 2, 3, 4)
    ]


def test_completed_batches_are_reused_after_crash_by_default(frame, jobs):
    ids = range(CALLS_PER_BATCH + 1)
    dialogs = frame("dialog_id bigint", zip(ids))
    phrases = frame(PHRASES, [(n, n, NOW, "C", f"call {n}", NOW) for n in ids])
    job = jobs.answering(f"[{make_quote_json()}]")
    with pytest.raises(IndexError):
        with_failing_model(job).ask(dialogs, phrases)
    n_staged = len(jobs.asked())
    assert 0 < n_staged < len(ids)
    staged_counts = Counter(
        row.was_staged for row in job.ask(dialogs, phrases).collect()
    )
    assert staged_counts == {True: n_staged, False: len(ids) - n_staged}
    assert jobs.asked() == dict.fromkeys(ids, 1)


def test_long_dialog_is_sent_as_single_untruncated_prompt_by_default(frame, jobs):
    lines = ["Alder Bank", *["m" * 600_000] * 2, "takes 2%"]
    phrases = frame(
        PHRASES, [(n, 1, NOW + timedelta(n), "C", t, NOW) for n, t in enumerate(lines)]
    )

    def complete(prompt):
        return "[1]" if "Alder Bank" in prompt and "2%" in prompt else NO_DATA

    job = with_extractor(jobs.answering(None), model=FunctionModel(lambda: complete))
    replies = job.ask(frame("dialog_id bigint", [(1,)]), phrases)
    assert rows_of(replies, "dialog_id", "reply") == [(1, "[1]")]


def test_dialog_with_failed_chunk_is_not_published(frame, jobs):
    dialogs = frame("dialog_id bigint", [(1,), (2,)])
    phrases = frame(
        PHRASES, [(n, 1 + n // 2, NOW, "C", f"call {n}", NOW) for n in range(3)]
    )
    job = with_extractor(
        jobs.answering(f"[{make_quote_json()}]", failing={1}), part_chars=5
    )
    mart = job.snapshot_table(dialogs, "run_date")
    job.publish(job.ask(dialogs, phrases), mart, NOW.date())
    assert rows_of(mart.read(), "dialog_id") == [(2,)]


def test_rerun_during_outage_preserves_existing_rows(spark, jobs):
    jobs.answering(f"[{make_quote_json()}]").run(spark, "s", NOW)
    jobs.answering(
        f"[{make_quote_json(commission=9)}]", {1, 2, 3}, work_dir="rerun"
    ).run(spark, "s", NOW)
    published = rows_of(spark.table(jobs.target), "dialog_id", "transfer_commission")
    assert published == [(1, 1.5), (2, 1.5), (3, 1.5), (4, 9.0)]


def test_custom_query_run_processes_each_row_and_resumes(
    spark, jobs, monkeypatch, caplog
):
    query = """
        SELECT nullif(object_id DIV 2, 0) AS dialog_id, 'C: ' || text AS full_dialog_text
        FROM phrases WHERE startedat < CAST(:end AS TIMESTAMP_NTZ)
    """
    monkeypatch.setenv(EXTRACTION_SQL_SETTING, query)
    caplog.set_level(logging.INFO, "quotelens")
    for failing, expected in [({3, 6}, [1, 2, 2]), ((), [1, 1, 2, 2, 3])]:
        job = jobs.answering(f"[{make_quote_json()}]", failing)
        job.mine_statement(spark, CallSelection(end=NOW), NOW.date())
        assert rows_of(spark.table(jobs.target), "dialog_id") == list(zip(expected))
    assert jobs.asked() == {2: 1, 3: 2, 4: 1, 5: 1, 6: 2}
    assert "raw_data: 6 rows, 2 columns" in caplog.messages
    assert "transformed_data: 5 rows, 7 columns" in caplog.messages


def test_query_without_transcript_column_is_rejected_before_inference(spark, jobs):
    job = with_failing_model(jobs.answering(NO_DATA), n_uses=0)
    with pytest.raises(SchemaError, match="no full_dialog_text"):
        job.mine_statement(spark, CallSelection(), NOW.date(), "SELECT 1 AS dialog_id")


def test_upsert_preserves_rows_of_failed_or_unselected_dialogs(spark, frame, jobs):
    existing = frame(
        MART, [(n, "X", -1.0, "Old", None, None, None) for n in (1, 1, 2, 3, 4, 5)]
    )
    existing.select(existing.columns[::-1]).write.saveAsTable(jobs.target)

    def run_update(replies, work_dir):
        reply_log = frame(
            REPLIES, [(n, n, NOW, "m", text, None) for n, text in replies.items()]
        )
        job = with_extractor(
            jobs.answering(None, work_dir=work_dir), model=ReplayModel(reply_log)
        )
        job.update(spark, CallSelection("s", NOW - timedelta(7), NOW))
        return rows_of(spark.table(jobs.target), "dialog_id", "competitor_bank")

    assert run_update({2: NO_DATA}, "nothing") == rows_of(
        existing, "dialog_id", "competitor_bank"
    )
    replies = {
        1: f"[{make_quote_json('New')}]",
        2: NO_DATA,
        3: "unparsed",
        4: None,
        5: NO_DATA,
    }
    expected = [(1, "New"), (3, "Old"), (4, "Old"), (5, "Old")]
    assert run_update(replies, "once") == run_update(replies, "twice") == expected

    obsolete_paths = tuple(ExternalTable(spark, jobs.target).obsolete_paths())
    active_files = [
        path.replace(":///", ":/") for path in spark.table(jobs.target).inputFiles()
    ]
    assert sum("/_versions/" in path for path in obsolete_paths) == 1
    assert not any(path.startswith(obsolete_paths) for path in active_files)


@pytest.mark.parametrize(
    ("layout", "as_snapshots", "fault"),
    [
        (f"({MART})", True, "not partitioned by run_date"),
        (
            "(other int, run_date date) PARTITIONED BY (run_date)",
            True,
            "other is missing",
        ),
        (f"({MART}, other int)", False, "no values for its columns"),
        ("(dialog_id int)", False, "dialog_id is int"),
        (f"({MART}) PARTITIONED BY (exchange_rate)", False, "partitioned"),
    ],
)
def test_incompatible_target_is_rejected_before_inference(
    spark, jobs, layout, as_snapshots, fault
):
    spark.sql(f"CREATE TABLE {jobs.target} {layout}")
    job = with_failing_model(jobs.answering(NO_DATA), n_uses=0)
    with pytest.raises(SchemaError, match=fault):
        (
            job.run(spark, "s", NOW)
            if as_snapshots
            else job.update(spark, CallSelection("s"))
        )


def test_chunked_dialog_is_reprocessed_until_all_chunks_succeed(spark, frame, jobs):
    dialogs = frame("dialog_id bigint", [(1,), (2,)])
    phrases = [(n, 1 + n // 3, NOW, "C", f"call {n}", NOW) for n in range(4)]

    def infer(failing, model=None):
        job = jobs.answering("[1]", failing, work_dir="replayed" if model else "work")
        extractor = replace(
            job.extractor, part_chars=5, model=model or job.extractor.model
        )
        replies = replace(job, extractor=extractor).ask(
            dialogs, frame(PHRASES, phrases)
        )
        return rows_of(replies, "dialog_id", "char_offset", "reply")

    assert infer({1}) == [(1, 0, "[1]"), (1, 10, None), (1, 20, "[1]"), (2, 0, "[1]")]
    assert (
        infer(())
        == infer(())
        == [(1, 0, "[1]"), (1, 10, "[1]"), (1, 20, "[1]"), (2, 0, "[1]")]
    )
    assert jobs.asked() == {0: 2, 1: 2, 2: 2, 3: 1}

    replay_model = ReplayModel.latest(
        frame(REPLIES, [(7, 1, NOW, "model-a", "[2]", None)])
    )
    assert infer((), replay_model) == [
        (1, 0, "[2]"),
        (1, 10, None),
        (1, 20, None),
        (2, 0, None),
    ]


def test_run_without_records_warns_and_leaves_table_unchanged(spark, jobs, caplog):
    jobs.answering(f"[{make_quote_json()}]").run(spark, "s", NOW)
    assert (
        jobs.answering(NO_DATA, work_dir="rerun").run(spark, "s", NOW).n_published == 0
    )
    assert "left untouched" in caplog.text
    assert spark.table(jobs.target).count() == 4


def test_missing_source_table_raises_with_cause(spark, jobs, sources):
    job = replace(
        jobs.answering(NO_DATA), sources=replace(sources, phrases="no_such.phrases")
    )
    with pytest.raises(UnresolvedSourceError, match="no_such.phrases") as exc_info:
        job.run(spark, "s", NOW)
    assert isinstance(exc_info.value.__cause__, AnalysisException)


def test_backfill_resumes_and_rerun_overwrites_only_its_window(spark, jobs):
    weeks = [date(2025, 12, 15) + timedelta(weeks=n) for n in range(5)]
    job = jobs.answering(f"[{make_quote_json()}]")
    with pytest.raises(IndexError):
        backfill(spark, with_failing_model(job, n_uses=3), "s", weeks[0], weeks[4])
    assert rows_of(spark.table(jobs.target), "dialog_id") == [(5,), (6,)]

    mart = backfill(
        spark,
        jobs.answering(f"[{make_quote_json()}]", work_dir="new"),
        "s",
        weeks[0],
        weeks[4],
    )
    assert jobs.asked() == dict.fromkeys(DAYS_AGO, 1)
    assert mart.snapshots() == {weeks[0], weeks[2], weeks[3]}

    corrected_job = jobs.answering(
        f"[{make_quote_json(commission=9)}]", work_dir="again"
    )
    backfill(spark, corrected_job, "s", weeks[2], weeks[3], repeat=True)
    commissions = dict(rows_of(mart.read(), "dialog_id", "transfer_commission"))
    assert (
        commissions == {**dict.fromkeys(DAYS_AGO, 1.5), 5: 9.0}
        and mart.read().count() == 6
    )

    with pytest.raises(ValueError, match="whole number"):
        backfill(spark, job, "s", weeks[0], weeks[1] + timedelta(1))


def test_backfill_retries_windows_with_failed_dialogs(spark, jobs):
    start, end = date(2025, 12, 29), date(2026, 1, 12)
    backfill(
        spark, jobs.answering(f"[{make_quote_json()}]", failing={2}), "s", start, end
    )
    job = jobs.answering(f"[{make_quote_json()}]")
    mart = backfill(spark, job, "s", start, end)
    assert jobs.asked() == {1: 1, 2: 2, 3: 1, 4: 1, 5: 1} and mart.read().count() == 5
    assert len(mart.obsolete_paths()) == 1

    with pytest.raises(ValueError, match="out of step"):
        backfill(spark, job, "s", start + timedelta(1), end + timedelta(1))
    with pytest.raises(SchemaError, match="not partitioned by run_date"):
        replace(mart, snapshot_column="run_date").snapshots()


def test_failure_rate_above_threshold_blocks_publishing(spark, jobs):
    job = replace(
        jobs.answering(f"[{make_quote_json()}]", failing={1, 2, 3}),
        max_failed_share=0.5,
    )
    with pytest.raises(InvalidBatchError, match="75%"):
        job.run(spark, "s", NOW)
    assert not spark.catalog.tableExists(jobs.target)


def test_transcript_job_reports_stage_sizes(spark, sources, tmp_path, caplog):
    run = write_recent_transcripts(spark, sources, "s", NOW, f"{tmp_path}/full")
    rows = spark.read.parquet(f"{tmp_path}/full").collect()
    assert list(map(tuple, rows)) == [(n, f"C: call {n}") for n in (1, 2, 3, 4)]
    assert [size[1:] for size in run.sizes] == [(4, 2, False)] * 3

    assert write_recent_transcripts(
        spark, sources, "other", NOW, f"{tmp_path}/no"
    ).loaded.isEmpty()
    assert (
        "quotelens.plans.etl",
        logging.WARNING,
        "raw_data is empty",
    ) in caplog.record_tuples


def test_query_argument_takes_precedence_over_env_var(spark, sources, monkeypatch):
    selection = CallSelection("s")
    env_query = """
        WITH chosen AS (SELECT * FROM dialogs WHERE split_entityid = :segment)
        SELECT count(*) AS n FROM chosen;
    """
    monkeypatch.setenv(EXTRACTION_SQL_SETTING, env_query)
    assert rows_of(extract_transcripts(spark, sources, selection)) == [(6,)]
    arg_query = "SELECT max(text) || '{}' AS text FROM phrases -- the last one"
    assert rows_of(extract_transcripts(spark, sources, selection, arg_query)) == [
        ("call 6{}",)
    ]
    assert not spark.catalog.tableExists("phrases")


@pytest.mark.parametrize(
    ("statement", "error"),
    [
        ("SELECT nothing FROM phrases", UnresolvedSourceError),
        ("SELEC 1", UnresolvedSourceError),
        ("SELECT int(raise_error(text)) AS n FROM phrases", ExtractionError),
    ],
)
def test_unresolvable_queries_are_distinguished_from_runtime_errors(
    spark, sources, statement, error
):
    with pytest.raises(ExtractionError) as exc_info:
        extract_transcripts(spark, sources, CallSelection(), statement)
    assert type(exc_info.value) is error and exc_info.value.__cause__ is not None


def test_load_is_skipped_when_extract_or_transform_fails(spark):
    loaded = []
    with pytest.raises(InvalidBatchError, match="raw_data"):
        run_etl(lambda: None, lambda df: df, loaded.append)
    with pytest.raises(InvalidBatchError, match="transformed_data"):
        run_etl(lambda: spark.range(1), lambda df: [], loaded.append)
    with pytest.raises(ZeroDivisionError):
        run_etl(lambda: spark.range(1), lambda df: 1 / 0, loaded.append)
    assert not loaded


def test_refresh_rebuilds_only_changed_dialogs_and_is_idempotent(
    spark, frame, tmp_path
):
    early, late = NOW, NOW + timedelta(1)
    phrases = [(1, 1, late, "C", "b", early), (2, 2, early, "C", "x", early)]
    phrases.append((3, 1, early, "C", "a", late))
    dialogs = frame("dialog_id bigint", [(1,), (2,)])
    target = transcript_table(spark, str(tmp_path))
    refresh_transcripts(target, dialogs, frame(PHRASES, phrases[:2]))
    for _ in range(2):
        rebuilt = refresh_transcripts(
            target, dialogs, frame(PHRASES, phrases), since=late
        )
        assert rows_of(rebuilt, "dialog_id") == [(1,)]
        assert rows_of(target.read(), "full_dialog_text") == [
            ("C: a\nC: b",),
            ("C: x",),
        ]


def test_merge_phrases_is_order_independent_and_idempotent(
    spark, tables, duck, tmp_path
):
    phrases = table(spark, tables, "phrases")
    target = phrase_table(spark, str(tmp_path))
    for batch in (1, 0, 1):
        merge_phrases(
            target, phrases.filter(F.pmod(F.hash("loadedat"), F.lit(2)) == batch)
        )
    assert_matches_sql(target.read(), duck, PHRASES_MERGE_CORRECTIONS)


def test_merge_runs_is_order_independent_and_idempotent(spark, tables, duck, tmp_path):
    history = table(spark, tables, "quote_history")
    target = current_mart(spark, str(tmp_path))
    for is_monday in (True, False, True):
        merge_runs(target, history.filter((F.weekday("run_date") == 0) == is_monday))
    assert_matches_sql(target.read(), duck, MART_UPSERT_BY_DIALOG)


def test_quality_report_schema_error_lists_all_invalid_columns(frame):
    phrases = frame(PHRASES, []).drop("text").withColumn("loadedat", F.lit(1))
    with pytest.raises(SchemaError, match="text is missing; column loadedat is int"):
        build_quality_report(frame(DIALOGS, []), phrases)
