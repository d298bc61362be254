"""Test JSON extraction from synthetic replies and HTTP bodies, many intentionally malformed."""

import json
import random

import pytest

from quotelens.operators.chat import parse_chat_responses
from quotelens.operators.replies import parse_replies, reply_records
from quotelens.operators.rules import judge_replies
from quotelens.operators.salvage import salvage_replies
from quotelens.queries import fragments_sql as sql
from quotelens.queries.marts import quote_mart_with_salvage
from quotelens.queries.replies import reply_salvage
from quotelens.schemas import MART_COLUMNS, QUOTE_FIELDS
from tests.awkward_rows import REPLY_CASES, RESPONSE_CASES
from tests.support import (
    NO_DATA,
    assert_rows,
    wrap_in_code_fence,
    get_executed_plan,
    rows_of,
    parse_strict_json,
)

REPLIES_SCHEMA = "dialog_id bigint, reply string"
JSON_FRAGMENTS = [
    *"[]{},:\"'\n\r \\-.0e",
    "null",
    "NaN",
    "true",
    "1.5",
    "```json\n",
    "\n```",
    "\ufeff",
]


def parse_reply_reference(reply):
    """Return (status, parse method, elements) according to the parsing rules in the README."""
    if reply is None:
        return "model_error", "none", []
    if NO_DATA in reply:
        return "no_data", "none", []
    body, closing_fence, _ = reply.partition("```json\n")[2].partition("\n```")
    candidates = {"fence": body if closing_fence else ""}
    if "[" in reply and "]" in reply:
        line_end = f"{reply}\n".index("\n", reply.index("]"))
        candidates["span"] = reply[
            reply.index("[") : reply.rindex("]", 0, line_end) + 1
        ]
    values = [(method, parse_strict_json(text)) for method, text in candidates.items()]
    method, value = next(
        (pair for pair in values if pair[1] is not None), ("none", None)
    )
    return (
        ("ok", method, value)
        if value and isinstance(value, list)
        else ("unparsed", "none", [])
    )


def get_expected_outcome(reply):
    status, method, elements = parse_reply_reference(reply)
    return status, method, len(elements)


def as_text(value):
    return str(value) if type(value) in (str, int, float) else None


def parse_longest_valid_prefix(reply):
    text = "[" + reply.partition("[")[2]
    prefixes = (parse_strict_json(text[:end] + "]") for end in range(len(text), 0, -1))
    return next(value for value in prefixes if value is not None)


def assert_salvaged(rows, replies):
    unparsed = {
        key: reply
        for key, reply in replies
        if get_expected_outcome(reply)[0] == "unparsed"
    }
    assert [row[0] for row in rows] == sorted(unparsed)
    for key, n_elements, n_objects, salvaged_json in rows:
        elements = parse_longest_valid_prefix(unparsed[key])
        assert json.loads(salvaged_json) == elements
        assert n_elements == len(elements)
        assert n_objects == sum(isinstance(element, dict) for element in elements)


@pytest.fixture(scope="module")
def damaged():
    rng = random.Random(1)
    seed_replies = [case[0] for case in REPLY_CASES if case[0]] + [
        "[1, 2.50, [true], {}]"
    ] * 20

    def corrupt_reply(reply):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(reply) + 1)
            reply = (
                reply[:pos]
                + rng.choice(JSON_FRAGMENTS)
                + reply[pos + rng.choice([0, 0, 1, 999]) :]
            )
        return reply

    return [(index, corrupt_reply(rng.choice(seed_replies))) for index in range(4000)]


def test_parses_known_reply_formats(frame):
    replies_df = frame(
        REPLIES_SCHEMA, [(index, case[0]) for index, case in enumerate(REPLY_CASES)]
    )
    parsed_df = parse_replies(replies_df).select(
        "reply", "status", "parse_method", "n_records"
    )
    assert_rows(parsed_df, REPLY_CASES)


def test_corrupted_reply_outcomes_match_strict_parser(frame, damaged):
    parsed_df = parse_replies(frame(REPLIES_SCHEMA, damaged)).drop("elements")
    assert_rows(
        parsed_df,
        [(key, reply, *get_expected_outcome(reply)) for key, reply in damaged],
    )


def test_salvage_finds_longest_valid_prefix(frame, damaged):
    salvaged_df = salvage_replies(frame(REPLIES_SCHEMA, damaged)).drop("reply")
    assert_salvaged(rows_of(salvaged_df), damaged)


def test_reply_log_salvage_matches_reference(spark, tables, duck):
    logged_replies = duck.sql("SELECT reply_id, reply FROM replies").fetchall()
    assert_salvaged(
        rows_of(reply_salvage(spark, tables).drop("dialog_id")), logged_replies
    )


def test_mart_with_salvage_includes_salvaged_quotes(spark, tables, duck):
    query_prefix = f"SELECT dialog_id, reply FROM {sql.LATEST_REPLIES} NATURAL JOIN "
    expected, n_salvaged = [], 0
    for call_id, reply in duck.sql(query_prefix + sql.ids(sql.IN_LAST_WEEK)).fetchall():
        status, _, elements = parse_reply_reference(reply)
        for record in (
            parse_longest_valid_prefix(reply) if status == "unparsed" else elements
        ):
            fields = (
                [record.get(name) for name in QUOTE_FIELDS]
                if type(record) is dict
                else []
            )
            if list(map(type, fields[:3])) in ([str, int, str], [str, float, str]):
                expected.append((call_id, *fields[:3], *map(as_text, fields[3:])))
                n_salvaged += status == "unparsed"
    assert n_salvaged
    assert_rows(quote_mart_with_salvage(spark, tables), expected)


def test_random_records_with_duplicate_keys_match_strict_parser(frame):
    rng = random.Random(11)
    keys = [*MART_COLUMNS, "Dialog_Id", "", "👍", "\uff21", *map(str, range(40))]

    def generate_json(depth):
        size = rng.choice([0, 1, 3, 90 if depth == 2 else 2])
        if depth and rng.random() < (0.9 if depth == 2 else 0.1):
            pairs = (
                f"{json.dumps(rng.choice(keys))}: {generate_json(depth - 1)}"
                for _ in range(size)
            )
            return f"{{{', '.join(pairs)}}}"
        numbers = [
            rng.randrange(-(10**25), 10**25) // 10 ** rng.randrange(25),
            rng.uniform(1, 1e9),
        ]
        return json.dumps(
            rng.choice([*numbers, 2.0, None, True, "{}", "я" * size, [1, "a"]])
        )

    replies = [
        (index, wrap_in_code_fence(f"[{generate_json(2)}, {generate_json(2)}]"))
        for index in range(600)
    ]
    expected = [
        (
            key,
            pos,
            is_object,
            *(as_text(e.get(k)) if is_object else None for k in MART_COLUMNS),
        )
        for key, reply in replies
        for pos, e in enumerate(parse_reply_reference(reply)[2])
        for is_object in [isinstance(e, dict)]
    ]
    columns = ("dialog_id", "pos", "is_object", "echoed_id", *QUOTE_FIELDS)
    assert_rows(
        reply_records(frame(REPLIES_SCHEMA, replies)).select(*columns), expected
    )


def test_extracts_only_string_and_numeric_fields_as_text(frame):
    cases = {
        '"\\u0431\\n"': "б\n",
        '"1.50"': "1.50",
        "300": "300",
        "-7": "-7",
        "2.0": "2.0",
        "1.50": "1.5",
        "0.0": "0.0",
        "1e3": "1000.0",
        "0.0005": "0.0005",
        "7000000001.0": "7000000001.0",
        "0.30000000000000004": "0.30000000000000004",
        "99999999999999999999": "99999999999999999999",
        "100000000000000000000": "100000000000000000000",
        "true": None,
        "null": None,
        '["a"]': None,
        '{"a": 1}': None,
    }
    replies = [
        (index, f'[{{"exchange_rate": {value}}}]') for index, value in enumerate(cases)
    ]
    records_df = reply_records(frame(REPLIES_SCHEMA, replies))
    assert rows_of(records_df, "dialog_id", "exchange_rate") == list(
        enumerate(cases.values())
    )


def test_pathological_replies_do_not_fail_job(frame):
    pathological_replies = [
        "[" * 200_000,
        "[" * 5000 + "]" * 5000,
        '[{"competitor_bank": ' + "[" * 990 + "]" * 990 + "}]",
        '[{"competitor_bank": ' + '{"a":' * 990 + "1" + "}" * 990 + "}]",
        '[{"transfer_commission": ' + "9" * 5000 + "}]",
        '[{"transfer_commission": 1e999, "competitor_bank": "\\ud800", "transfer_country": ""}]',
        '[{"": 1e-999, "dialog_id": [1, "a", {"`": 1e999}]}]',
        "x```json\n" * 20_000,
        wrap_in_code_fence('"' + "\\\\" * 100_000),
        "[\x00]",
    ]
    replies_df = frame(REPLIES_SCHEMA, enumerate(pathological_replies))
    assert all(row.verdict != "accepted" for row in judge_replies(replies_df).collect())
    assert len(salvage_replies(replies_df).collect()) >= 4


def test_replies_are_parsed_once_in_jvm(spark, tables):
    replies_df = spark.read.parquet(f"{tables}/replies.parquet")
    plan = get_executed_plan(judge_replies(replies_df).filter("verdict = 'accepted'"))
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("parseJson") == 2


def test_error_responses_are_not_treated_as_replies(frame):
    responses_df = frame(
        "status_code int, body string", [case[:2] for case in RESPONSE_CASES]
    )
    parsed_df = parse_chat_responses(responses_df)
    assert_rows(
        parsed_df.select("status_code", "body", "outcome", "reply", "error_text"),
        [(*case, None if case[2] == "ok" else case[1]) for case in RESPONSE_CASES],
    )
