"""Test that streaming jobs produce the expected tables despite shuffled input and a restart."""

import random
from datetime import datetime, timedelta
from functools import partial
from operator import attrgetter
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException, StreamingQueryException

from quotelens import schemas
from quotelens.inference.extractor import Extractor
from quotelens.inference.models import FunctionModel
from quotelens.inference.rule_based import build_offline_extractor
from quotelens.operators.dialogs import select_calls
from quotelens.operators.mentions import competitor_dictionary
from quotelens.queries import streams_sql
from quotelens.queries.context import MARKET, WHOLE_SEGMENT, table, template
from quotelens.settings import CallSelection
from quotelens.streaming.base import read_parquet_stream
from quotelens.streaming.monitors import (
    ModelHealth,
    UnansweredCalls,
    union_calls_and_answers,
)
from quotelens.streaming.phrases import (
    CallSessions,
    LiveTranscripts,
    PhraseIngest,
    SlidingWindowMentions,
)
from quotelens.streaming.quotes import CallsToQuotes, LatestPrices, RepliesToQuotes
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    make_quote_json,
    rows_of,
)

N_FILES = 3


@pytest.fixture
def given(spark, tables, tmp_path):
    """Provide the job directory, static tables and a helper to stream a table in shuffled files."""

    def make_stream(name):
        rows = pq.read_table(f"{tables}/{name}.parquet")
        indices = random.Random(name).sample(range(len(rows)), len(rows))
        (tmp_path / name).mkdir()
        for part in range(N_FILES):
            pq.write_table(
                rows.take(indices[part::N_FILES]), tmp_path / name / f"{part}.parquet"
            )
        return read_parquet_stream(
            spark, f"{tmp_path}/{name}", getattr(schemas, name.upper()), 1
        )

    return SimpleNamespace(
        folder=f"{tmp_path}/job",
        dialogs=partial(table, spark, tables, "dialogs"),
        aliases=table(spark, tables, "aliases"),
        stream=make_stream,
    )


def crash_and_resume(make_job, stream_df, fail_after_table=None):
    """Inject a failure in the job's second micro-batch, then run a new instance to completion.

    The failure occurs right after the write to ``fail_after_table`` if one is given, and
    otherwise after all of the batch's writes.
    """
    failing_job = make_job()
    target = (
        attrgetter(fail_after_table)(failing_job) if fail_after_table else failing_job
    )
    (method_name,) = (
        name for name in ("apply", "append", "upsert") if hasattr(target, name)
    )
    original_write = getattr(target, method_name)

    def write_then_fail(df, batch_id):
        result = original_write(df, batch_id)
        if batch_id == 1:
            raise RuntimeError("made-up crash")
        return result

    setattr(target, method_name, write_then_fail)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        failing_job.catch_up(stream_df)
    job = make_job()
    job.catch_up(stream_df)
    return job


def test_phrase_ingest(spark, given, duck):
    phrases = given.stream("phrases")
    job = crash_and_resume(lambda: PhraseIngest(spark, given.folder), phrases, "clean")
    assert_matches_sql(job.result(), duck, streams_sql.STREAM_PHRASE_INGEST)
    all_phrases = job.result().union(job.quarantine.read().drop("reason"))
    assert_matches_sql(all_phrases, duck, "SELECT DISTINCT * FROM phrases")


def test_transcripts(spark, given, duck):
    phrases = given.stream("phrases")
    make_job = partial(
        LiveTranscripts, spark, given.folder, given.dialogs, WHOLE_SEGMENT
    )
    job = crash_and_resume(make_job, phrases, "said.lines")
    assert_matches_sql(job.result(), duck, streams_sql.STREAM_TRANSCRIPTS)


def test_call_sessions(spark, given, duck):
    job = crash_and_resume(
        lambda: CallSessions(spark, given.folder), given.stream("phrases")
    )
    assert_matches_sql(job.result(), duck, streams_sql.STREAM_CALL_SESSIONS)


def test_sliding_window_mentions(spark, given, duck):
    competitors = competitor_dictionary(given.aliases, MARKET)
    phrases = given.stream("phrases")
    job = crash_and_resume(
        lambda: SlidingWindowMentions(spark, given.folder, competitors), phrases
    )
    assert_matches_sql(job.result(), duck, streams_sql.STREAM_TRAILING_WEEK_MENTIONS)


def test_calls_to_quotes(spark, tables, given, duck):
    extractor = build_offline_extractor(template(spark, tables), given.aliases, MARKET)
    make_job = partial(
        CallsToQuotes, spark, given.folder, given.dialogs, WHOLE_SEGMENT, extractor
    )
    job = crash_and_resume(make_job, given.stream("phrases"), "answers")
    assert_matches_sql(job.result(), duck, streams_sql.STREAM_CALLS_TO_QUOTES)
    answer_counts = job.answers.read().groupBy("dialog_id", "prompt_hash").count()
    assert answer_counts.filter("count > 1").isEmpty()


def test_processes_late_dialog_rows_and_retries_failed_model_calls(
    spark, frame, tmp_path
):
    # Synthetic calls: 1 hits a model outage, 2 has a late dialog row, 3 and 4 are filtered out.
    now, dialogs = datetime(2026, 1, 1), [
        (1, "s", None),
        (3, None, None),
        (5, "s", None),
    ]

    def run_job(call_ids, connect):
        if call_ids:
            phrases = frame(
                schemas.PHRASES, [(n, n, now, "C", f"call {n}", now) for n in call_ids]
            )
            phrases.write.parquet(f"{tmp_path}/in", "append")
        extractor = Extractor("{dialog_text}", FunctionModel(connect))
        read_dialogs = partial(frame, schemas.DIALOGS, dialogs)
        job = CallsToQuotes(
            spark, f"{tmp_path}/job", read_dialogs, CallSelection("s"), extractor
        )
        mart = job.catch_up(
            read_parquet_stream(spark, f"{tmp_path}/in", schemas.PHRASES)
        )
        return rows_of(mart, "dialog_id", "competitor_bank")

    def connect_healthy_model():
        return lambda prompt: f"[{make_quote_json(prompt)}]"

    assert run_job([1, 2, 3, 4], lambda: lambda prompt: 1 / 0) == []
    assert run_job([], connect_healthy_model) == [(1, "C: call 1")]

    dialogs += [(2, "s", None), (4, "other", None)]
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        run_job([], lambda: 1 / 0)
    assert run_job([5], connect_healthy_model) == [
        (n, f"C: call {n}") for n in (1, 2, 5)
    ]


def test_pending_calls_are_stored_once_and_matched_to_new_dialog_files(
    spark, frame, tmp_path
):
    now = datetime(2026, 1, 1)
    read_dialogs = partial(spark.read.parquet, f"{tmp_path}/dialogs")
    job = LiveTranscripts(spark, f"{tmp_path}/job", read_dialogs, CallSelection("s"))

    def process_batch(batch_id, new_dialog_ids, call_ids):
        new_dialogs = frame(schemas.DIALOGS, [(n, "s", now) for n in new_dialog_ids])
        new_dialogs.coalesce(1).write.parquet(f"{tmp_path}/dialogs", "append")
        phrases = frame(
            schemas.PHRASES, [(n, n, now, "C", "made up", now) for n in call_ids]
        )
        job.apply(job.prepare(phrases), batch_id)
        return [dialog_id for dialog_id, _ in rows_of(job.said.touched.last_batch())]

    assert process_batch(0, [0], range(50)) == list(range(50))
    assert process_batch(1, [7, 100], [100]) == [7, 100]
    assert rows_of(job.result(), "dialog_id") == [(0,), (7,), (100,)]
    assert spark.read.parquet(f"{tmp_path}/job/waiting/*/rows").count() == 49
    assert job.said.waiting.read().count() == 48


def test_batch_reads_and_writes_only_mergeable_sessions(spark, frame, tmp_path):
    job = CallSessions(spark, str(tmp_path))
    start = datetime(2026, 1, 1)

    def make_batch(minute_offsets):
        times = [start + timedelta(minutes=offset) for offset in minute_offsets]
        return job.prepare(
            frame(schemas.PHRASES, [(0, 1, ts, "C", "made up", ts) for ts in times])
        )

    midnight = 50 * 24 * 60
    job.apply(make_batch([*range(0, midnight, 60), midnight - 2, midnight + 2]), 0)
    nearby = job.sessions_near(make_batch([midnight]))
    assert (
        nearby.count() == 2
        and "GreaterThanOrEqual(end_day,2026-02-19)" in get_executed_plan(nearby)
    )

    job.apply(make_batch([midnight]), 1)
    written = spark.read.parquet(
        f"{tmp_path}/sessions/{job.sessions.commits()[-1].name}/rows"
    )
    assert rows_of(written, "n_rows") == [(3,)] and job.result().count() == 50 * 24 + 1


def test_replies_to_quotes(spark, given, duck):
    replies = given.stream("replies")
    job = crash_and_resume(
        lambda: RepliesToQuotes(spark, given.folder), replies, "latest"
    )
    assert_matches_sql(job.result(), duck, streams_sql.STREAM_QUOTE_MART)
    rejects = job.mart.quarantine.read().select("reply_id", "pos").collect()
    assert len(rejects) == len(set(rejects)) > 0


def test_latest_prices(spark, given, duck):
    job = crash_and_resume(
        lambda: LatestPrices(spark, given.folder), given.stream("quote_history")
    )
    assert_matches_sql(job.result(), duck, streams_sql.STREAM_LATEST_PRICES)


def test_model_health(spark, given, duck, caplog):
    job = crash_and_resume(
        lambda: ModelHealth(spark, given.folder), given.stream("http_exchanges")
    )
    assert_matches_sql(job.result(), duck, streams_sql.STREAM_MODEL_HEALTH)
    assert "most requests failed" in caplog.text


def test_unanswered_calls(spark, given, duck):
    new_calls = select_calls(given.stream("dialogs"), WHOLE_SEGMENT)
    events = union_calls_and_answers(new_calls, given.stream("replies"))
    job = crash_and_resume(
        lambda: UnansweredCalls(spark, given.folder), events, "events"
    )
    assert_matches_sql(job.result(), duck, streams_sql.STREAM_UNANSWERED_DIALOGS)


def test_processing_time_trigger_produces_same_result(spark, given, duck):
    job = LatestPrices(spark, given.folder)
    query = job.start(given.stream("quote_history"), every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), duck, streams_sql.STREAM_LATEST_PRICES)


def test_rejects_existing_tables_without_checkpoint(spark, given, tmp_path):
    (tmp_path / "job" / "board").mkdir(parents=True)
    with pytest.raises(ValueError, match="no checkpoint"):
        LatestPrices(spark, given.folder).start(given.stream("quote_history"))
