"""Tests for call selection, transcript assembly and prompt rendering. All phrases are synthetic."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quotelens.operators.dialogs import (
    number_phrases,
    padded_phrases,
    select_calls,
    transcript_lines,
)
from quotelens.operators.prompts import with_each_prompt, with_prompt
from quotelens.operators.transcripts import call_transcripts, transcript_parts
from quotelens.plans.chat_batches import write_request_batches
from quotelens.queries.context import LAST_WEEK, read_calls, table
from quotelens.schemas import DIALOGS
from quotelens.settings import CallSelection
from tests.support import assert_rows, get_executed_plan, rows_of

NOW = datetime(2024, 1, 31, 12)
T1, T2 = NOW, NOW + timedelta(seconds=1)
TEMPLATES_SCHEMA = "template_name string, template_text string"
PHRASES_SCHEMA = (
    "dialog_entityid bigint, startedat timestamp_ntz, speakertype string, text string"
)
ONE_LINE = [(T1, "C", "a")]

# (segment, start time, phrases, expected calendar transcript, expected rolling transcript)
CASES = [
    ("s", NOW, [(T2, "O", "b"), (T1, "C", "a")], "C: a\nO: b", "C: a\nO: b"),
    ("s", NOW, [], "", None),
    ("s", NOW, [(T1, "C", None)], "", None),
    ("s", NOW, [(T1, None, "a")], "", ""),
    ("s", NOW, [(T1, "C", "")], "C: ", "C: "),
    ("s", NOW, [(T1, "C", "a"), (None, "O", "b")], "O: b\nC: a", "O: b\nC: a"),
    ("s", NOW, [(T1, "C1", "a"), (T1, "C", "b")], "C: b\nC1: a", "C: b\nC1: a"),
    ("s", NOW, ONE_LINE * 2, "C: a\nC: a", "C: a\nC: a"),
    ("s", datetime(2024, 1, 23, 23, 59, 59), ONE_LINE, None, None),
    ("s", datetime(2024, 1, 24), ONE_LINE, "C: a", None),
    ("s", datetime(2024, 1, 24, 12), ONE_LINE, "C: a", "C: a"),
    ("s", datetime(2024, 2, 1), ONE_LINE, "C: a", "C: a"),
    ("S", NOW, ONE_LINE, None, None),
    (None, NOW, ONE_LINE, None, None),
    ("s", None, ONE_LINE, None, None),
]


@pytest.fixture(scope="module")
def dialogs(frame):
    return frame(
        DIALOGS, [(call_id, case[0], case[1]) for call_id, case in enumerate(CASES)]
    )


@pytest.fixture(scope="module")
def phrases(frame):
    rows = [
        (call_id, *phrase) for call_id, case in enumerate(CASES) for phrase in case[2]
    ]
    return frame(
        PHRASES_SCHEMA, [*rows, (99, *ONE_LINE[0]), (None, *ONE_LINE[0])]
    ).repartition(5)


def build_expected_rows(column):
    return [
        (call_id, case[column])
        for call_id, case in enumerate(CASES)
        if case[column] is not None
    ]


def test_calendar_week_starts_at_midnight_and_keeps_silent_calls(dialogs, phrases):
    selected = select_calls(dialogs, CallSelection.calendar_lookback("s", NOW))
    assert_rows(call_transcripts(selected, phrases), build_expected_rows(3))


def test_rolling_week_starts_at_run_time_and_drops_silent_calls(dialogs, phrases):
    selected = select_calls(dialogs, CallSelection.rolling_lookback("s", NOW))
    assert_rows(
        call_transcripts(selected, phrases, keep_silent=False), build_expected_rows(4)
    )


def test_window_includes_start_and_excludes_end(dialogs):
    window = CallSelection("s", datetime(2024, 1, 24), datetime(2024, 1, 24, 12))
    assert rows_of(select_calls(dialogs, window), "dialog_id") == [(9,)]


def test_empty_selection_returns_no_transcripts(dialogs, phrases):
    empty_selection = select_calls(dialogs, CallSelection("other"))
    assert call_transcripts(empty_selection, phrases).isEmpty()
    assert number_phrases(empty_selection, phrases, keep_silent=True).isEmpty()


def test_supports_string_ids(frame):
    selected = frame("dialog_id string", [("a-1",), ("b-2",)])
    phrases_df = frame(
        PHRASES_SCHEMA.replace("bigint", "string"),
        [("a-1", *ONE_LINE[0]), ("a-2", *ONE_LINE[0])],
    )
    assert_rows(call_transcripts(selected, phrases_df), [("a-1", "C: a"), ("b-2", "")])


def test_pushes_down_id_range_and_shuffles_once(spark, medium_tables):
    selected = read_calls(spark, medium_tables, LAST_WEEK)
    plan = get_executed_plan(
        call_transcripts(selected, table(spark, medium_tables, "phrases"))
    )
    (scan,) = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "speakertype" in line
    ]
    assert "GreaterThanOrEqual(dialog_entityid" in scan
    assert "loadedat" not in scan
    assert plan.count("Exchange hashpartitioning") == 1


def test_parts_are_bounded_and_reconstruct_transcript(frame):
    texts = ["x" * (index * 7 % 45) for index in range(60)]
    phrases_df = frame(
        PHRASES_SCHEMA,
        [(1, NOW + timedelta(index), "C", text) for index, text in enumerate(texts)],
    )
    transcript = "\n".join(f"C: {text}" for text in texts)
    parts = rows_of(
        transcript_parts(transcript_lines(phrases_df), 30),
        "char_offset",
        "full_dialog_text",
    )
    assert "\n".join(text for _, text in parts) == transcript
    assert all(transcript.startswith(text, offset) for offset, text in parts)
    assert all(len(text.rpartition("\n")[0]) < 30 for _, text in parts)


def test_null_lines_do_not_create_extra_parts(frame):
    phrases_df = frame(
        PHRASES_SCHEMA,
        [(1, T1, "C", "longer than a part"), (1, T2, "C", None), (2, T1, None, "a")],
    )
    padded_df = padded_phrases(
        frame("dialog_id bigint", [(1,), (2,), (3,)]), phrases_df
    )
    expected = [(1, 0, "C: longer than a part", 1), (2, 0, "", 0), (3, 0, "", 0)]
    assert rows_of(transcript_parts(padded_df, 10)) == expected


def test_prompt_includes_transcript_verbatim(frame):
    text = "{dialog_id} {dialog_text} $1 %s \\ 👍"
    transcripts = frame("dialog_id bigint, full_dialog_text string", [(7, text)])
    prompt = f"5% {{7}}: {text}|{text}"
    template = "5% {{dialog_id}}: {dialog_text}|{dialog_text}"
    assert_rows(with_prompt(transcripts, template), [(7, prompt, len(prompt))])
    prompts = with_each_prompt(
        transcripts, frame(TEMPLATES_SCHEMA, [("a", template), ("b", "")])
    )
    assert_rows(prompts, [(7, "a", prompt, len(prompt)), (7, "b", "", 0)])
    assert with_each_prompt(transcripts, frame(TEMPLATES_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**30])
def test_renders_large_number_of_templates(frame, max_broadcast_bytes):
    transcripts = frame(
        "dialog_id bigint, full_dialog_text string", [(1, "a"), (2, "bc")]
    )
    templates = frame(
        TEMPLATES_SCHEMA, [(f"t{n}", "x" * n + "{dialog_text}") for n in range(2000)]
    )
    prompts = with_each_prompt(transcripts, templates, max_broadcast_bytes)
    expected = [
        (call_id, f"t{n}", n + call_id) for call_id in (1, 2) for n in range(2000)
    ]
    assert_rows(prompts.drop("prompt"), expected)


def test_requests_are_stored_in_one_file_per_batch(dialogs, phrases, tmp_path):
    output = tmp_path / "requests"
    stored = write_request_batches(
        select_calls(dialogs),
        phrases,
        "{dialog_text}",
        "model-a",
        str(output),
        batch_size=4,
    )
    assert rows_of(stored, "dialog_id", "batch_no") == [
        (n, n // 4) for n in range(len(CASES))
    ]
    assert len(list(output.glob("batch_no=*/*.parquet"))) == 4
    assert json.loads(stored.filter(F.col("dialog_id") == 0).first().request) == {
        "model": "model-a",
        "messages": [{"role": "user", "content": "C: a\nO: b"}],
        "n": 1,
        "temperature": 0.01,
    }
