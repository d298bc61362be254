"""Tests for inference on executors, using fake services, tokens and prompts (no network access)."""

import json
import pickle
import subprocess
import sys
import time
from collections import Counter
from email.utils import formatdate
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from quotelens.inference import transport as http
from quotelens.inference.builtin_prompt import (
    EXAMPLES,
    build_default_template,
    format_example_reply,
)
from quotelens.inference.calls import CallPolicy, Response, send_requests
from quotelens.inference.chat_service import TOKEN_ENV_VAR, ChatEndpoint, ChatModel
from quotelens.inference.extractor import Extractor
from quotelens.inference.models import FunctionModel
from quotelens.inference.reask import RetryingModel, retry_until_parsed
from quotelens.inference.rule_based import QuoteReader, RuleBasedModel
from quotelens.operators.mentions import MAX_BROADCAST_CHARS
from quotelens.operators.rules import (
    MarketCheck,
    QuoteRules,
    accepted_records,
    judge_replies,
)
from quotelens.queries import fragments_sql as sql
from quotelens.queries.context import MARKET
from quotelens.queries.marts import quote_mart_live_model
from quotelens.queries.marts_sql import QUOTE_MART_ALL_CALLS
from quotelens.queries.steps import model_complete
from tests.support import (
    NO_DATA,
    assert_matches_sql,
    assert_rows,
    get_executed_plan,
    make_quote_json,
    rows_of,
)

PROMPTS_SCHEMA = "dialog_id bigint, prompt string"
URL = "https://chat.invalid/v1/"


def test_retries_stop_on_success_max_retries_or_non_retryable_error(frame):
    def client(request, attempt):
        if request == "raises":
            raise TimeoutError("slow")
        status = 200 if request == f"works on {attempt}" else 503
        return Response(status, f"try {attempt}", 10, retryable=request != "hopeless")

    requests = ["works on 1", "works on 3", "works on 4", "hopeless", "raises"]
    policy = CallPolicy(
        max_retries=2, batch_size=2, tasks=1, calls_per_task=2, backoff_seconds=0.1
    )
    df = frame("id int, request string", enumerate(requests))
    results = send_requests(df, lambda: client, policy)
    assert rows_of(results) == [
        (0, 1, 200, "try 1", 10),
        (1, 3, 200, "try 3", 30),
        (2, 3, 503, "try 3", 30),
        (3, 1, 503, "try 1", 10),
        (4, 3, None, "TimeoutError: slow", 0),
    ]


def test_request_concurrency_is_bounded(spark):
    def client(request, attempt):
        started_at = time.time()
        time.sleep(0.05)
        return Response(200, json.dumps([started_at, time.time()]))

    requests = spark.range(0, 60, numPartitions=8).withColumn("request", F.lit(""))
    results = send_requests(
        requests, lambda: client, CallPolicy(tasks=2, calls_per_task=3)
    )
    spans = [json.loads(row.body) for row in results.collect()]
    peak_concurrency = max(
        sum(start <= ts < end for start, end in spans) for ts, _ in spans
    )
    assert 3 <= peak_concurrency <= 6


@pytest.mark.parametrize(
    "option", [{"max_retries": -1}, {"batch_size": 0}, {"tasks": 0}]
)
def test_invalid_policy_is_rejected(option):
    with pytest.raises(ValueError):
        CallPolicy(**option)


def test_model_errors_are_isolated_per_row(frame):
    replies = {"fine": "yes", "nothing": None, "half a pair": "a\ud800"}
    prompts = frame(PROMPTS_SCHEMA, enumerate([*replies, "unknown"]))
    assert rows_of(FunctionModel(lambda: replies.__getitem__).answer(prompts)) == [
        (0, "yes", None),
        (1, None, "TypeError: the model returned NoneType, not text"),
        (2, "a?", None),
        (3, None, "KeyError: 'unknown'"),
    ]


def test_chat_model_retries_only_transient_errors(frame):
    attempts = Counter()

    def transport(request, timeout, tls):
        prompt = json.loads(request.data)["messages"][0]["content"]
        attempts[prompt] += 1
        if prompt.isdigit() and attempts[prompt] == 1:
            return int(prompt), b"refused"
        payload = {"choices": [{"message": {"content": f"try {attempts[prompt]}"}}]}
        return 200, b"<html>" if prompt == "garbled" else json.dumps(payload).encode()

    model = ChatModel(
        ChatEndpoint(URL, None, transport=transport), "model-a", CallPolicy(tasks=1)
    )
    replies = model.answer(
        frame(PROMPTS_SCHEMA, enumerate(['"ё"\n', "429", "503", "400", "garbled"]))
    )
    assert rows_of(replies) == [
        (0, "try 1", None),
        (1, "try 2", None),
        (2, "try 2", None),
        (3, None, "refused"),
        (4, None, "<html>"),
    ]


def test_token_is_read_on_connect_and_never_serialized(monkeypatch):
    monkeypatch.setenv(TOKEN_ENV_VAR, "made-up-token")
    sent = []

    def transport(request, timeout, tls):
        sent.append(
            (request.get_method(), request.full_url, request.unredirected_hdrs, timeout)
        )
        return 200, b"{}"

    endpoint = ChatEndpoint(URL, timeout_seconds=5, transport=transport)
    assert b"made-up-token" not in cloudpickle.dumps(endpoint.connect)
    assert endpoint.connect()("{}", 1).succeeded
    auth_headers = {"Authorization": "Bearer made-up-token"}
    assert sent == [("POST", f"{URL}chat/completions", auth_headers, 5)]

    monkeypatch.delenv(TOKEN_ENV_VAR)
    with pytest.raises(ValueError, match=TOKEN_ENV_VAR):
        endpoint.connect()


def test_connection_is_reused_until_closed_by_server(monkeypatch):
    connections = []

    class FakeConnection:
        def __init__(self, host, timeout, context):
            self.paths = []
            connections.append((host, self.paths))

        def request(self, method, path, body, headers):
            if len(self.paths) == 2:
                raise ConnectionResetError
            self.paths.append(path)

        def getresponse(self):
            headers = {"Retry-After": "7"}
            return SimpleNamespace(
                status=502, read=lambda: b"down", getheader=headers.get
            )

        def close(self):
            self.paths.append("closed")

    monkeypatch.setattr(http, "HTTPSConnection", FakeConnection)
    monkeypatch.setattr(http, "getproxies", dict)
    post = ChatEndpoint(URL, None).connect()
    for _ in range(3):
        response = post("{}", 1)
        assert (response.status_code, response.body, response.wait_seconds) == (
            502,
            "down",
            7,
        )
        assert response.retryable
    path = "/v1/chat/completions"
    assert connections == [
        ("chat.invalid", [path, path, "closed"]),
        ("chat.invalid", [path]),
    ]


def test_authentication_error_fails_job(frame):
    model = ChatModel(
        ChatEndpoint(URL, None, transport=lambda *_: (401, b"who?")), "model-a"
    )
    with pytest.raises(PythonException, match="CredentialsError"):
        model.answer(frame(PROMPTS_SCHEMA, [(1, "hello")])).collect()


def test_retries_respect_retry_after(frame):
    started_at = {}

    def client(request, attempt):
        elapsed = time.monotonic() - started_at.setdefault(request, time.monotonic())
        return Response(200 if elapsed >= request else 429, "", wait_seconds=request)

    df = frame("id int, request double", [(0, 0.3), (1, 10_000.0)])
    results = send_requests(df, lambda: client)
    assert rows_of(results, "id", "attempts", "status_code") == [
        (0, 2, 200),
        (1, 1, 429),
    ]

    headers = [
        formatdate(time.time() + 100, usegmt=True),
        formatdate(0),
        "soon",
        "-1",
        None,
    ]
    delays = [http.HttpReply(429, b"", header).wait_seconds() for header in headers]
    assert delays == pytest.approx([100, 0, 0, 0, 0], abs=5)


def test_prompts_are_rendered_after_last_shuffle(spark):
    model = ChatModel(
        ChatEndpoint(URL, None, transport=lambda *_: (400, b"")), "model-a"
    )
    transcripts = spark.range(200).selectExpr(
        "id AS dialog_id", "string(id) AS full_dialog_text"
    )
    replies = Extractor("Long rules. {dialog_text}", model).ask(transcripts)
    after_shuffle, before_shuffle = get_executed_plan(replies).split("Exchange")
    assert "Long rules" in after_shuffle and "Long rules" not in before_shuffle
    assert (
        len(set(replies.select(F.spark_partition_id()).collect())) == model.policy.tasks
    )


def test_live_model_job_publishes_service_replies(spark, tables, duck):
    body = json.dumps(
        {"choices": [{"message": {"content": f"[{make_quote_json()}]"}}]}
    ).encode()
    model = ChatModel(
        ChatEndpoint(URL, None, transport=lambda *_: (200, body)), "model-a"
    )
    mart = quote_mart_live_model(spark, tables, model)
    assert_matches_sql(
        mart.select("dialog_id"), duck, f"FROM {sql.ids(sql.IN_LAST_WEEK)}"
    )


@pytest.mark.parametrize("max_shipped_chars", [MAX_BROADCAST_CHARS, 0])
def test_rule_based_model_parses_transcript_and_ignores_examples(
    frame, max_shipped_chars
):
    template = "Example: elm 9% north" + "\nCall {dialog_id}:\n{dialog_text}" * 2
    aliases = [
        ("bank", "Elm", "Elm"),
        ("bank", "elm trust", "Trust"),
        ("bank", "oak", "Oak 2"),
        ("bank", "OAK", "Oak 1"),
        ("country", "north", "North"),
    ]
    transcripts = [
        (
            "7c-1",
            "C: 10 days, Elm Trust 1,5 % or oak 2% to North\nC: elm north\nC: oak north 3%",
        ),
        ("7c-2", "Call 7:\nC: elms 1% north"),
        ("7c-3", ""),
    ]
    aliases_df = frame("kind string, spelling string, canonical string", aliases)
    extractor = Extractor(
        template, RuleBasedModel(template, aliases_df, max_shipped_chars)
    )
    replies = extractor.ask(
        frame("dialog_id string, full_dialog_text string", transcripts)
    )
    assert rows_of(replies, "dialog_id", "reply")[1:] == [
        ("7c-2", NO_DATA),
        ("7c-3", NO_DATA),
    ]
    records = extractor.judge(replies)
    actual = rows_of(records, "competitor_bank", "transfer_commission", "wrong_echo")
    assert actual == [("Oak 1", 3.0, False), ("Trust", 1.5, False)]


def test_builtin_prompt_examples_pass_validation(frame):
    replies = [
        (dialog_id, format_example_reply(dialog_id, rows))
        for dialog_id, (_, rows) in enumerate(EXAMPLES, 1)
    ]
    template = build_default_template(MARKET)
    assert all(reply in template for _, reply in replies)
    assert template.endswith("{dialog_id}:\n{dialog_text}\n")

    rules = QuoteRules(
        MARKET, frame("kind string, spelling string, canonical string", [])
    )
    validated = judge_replies(frame("dialog_id bigint, reply string", replies), rules)
    assert rows_of(accepted_records(validated.filter("NOT wrong_echo"))) == [
        (1, "Freedonia", 0.9, "Alder Bank", "NONE", "NONE", "NONE"),
        (2, "Sylvania", 2.1, "Cedar Trust", "NONE", "NONE", "NONE"),
        (2, "Sylvania", 2.5, "Birch Credit", "500", "crown", "exchange's rate"),
    ]


def test_rule_based_replies_match_transcript_quotes(spark, tables, duck):
    replies = model_complete(spark, tables)
    quotes = accepted_records(judge_replies(replies, MarketCheck(MARKET)))
    assert_matches_sql(quotes, duck, QUOTE_MART_ALL_CALLS)
    assert_matches_sql(
        replies.select("dialog_id").distinct(), duck, f"FROM {sql.ids('true')}"
    )


def test_worker_code_runs_without_package_installed(tmp_path):
    script = "import pickle; pickle.dump(pickle.load(sys.stdin.buffer)(''), sys.stdout.buffer)"
    pickled = cloudpickle.dumps(QuoteReader("{dialog_text}", []))
    command = f"import sys; sys.modules['quotelens'] = None; {script}"
    reply = subprocess.check_output(
        [sys.executable, "-c", command], input=pickled, cwd=tmp_path
    )
    assert pickle.loads(reply) == NO_DATA


def test_dialog_is_not_retried_once_reply_parses(frame, tmp_path):
    stub_replies = {"a": ["[1, 2]"], "b": ["?", NO_DATA], "c": ["?", "[]", "[", "?"]}

    def complete(prompt):
        with open(tmp_path / prompt, "a") as attempt_log:
            attempt_log.write("x")
            return stub_replies[prompt][attempt_log.tell() - 1]

    model = FunctionModel(lambda: complete, CallPolicy(max_retries=0))
    replies = retry_until_parsed(frame(PROMPTS_SCHEMA, enumerate(stub_replies)), model)
    assert_rows(
        replies.select("dialog_id", "attempt", "status", "n_records"),
        [(0, 1, "ok", 2), (1, 2, "no_data", 0), (2, 4, "unparsed", 0)],
    )
    assert [len((tmp_path / prompt).read_text()) for prompt in stub_replies] == [
        1,
        2,
        4,
    ]


def test_dialog_chunks_are_retried_independently(frame, tmp_path):
    stub_replies = {
        "easy": ["[1]", "[2]"],
        "hard": ["?", "[3]"],
        "then down": ["[4, {"],
    }

    def complete(prompt):
        is_first_attempt = not (tmp_path / prompt).exists()
        (tmp_path / prompt).touch()
        return stub_replies[prompt][0 if is_first_attempt else 1]

    chunks = [(1, 0, "easy"), (1, 9, "hard"), (1, 20, "then down")]
    prompts = frame("dialog_id int, char_offset int, prompt string", chunks)
    replies = RetryingModel(FunctionModel(lambda: complete), max_retries=1).answer(
        prompts
    )
    assert rows_of(replies) == [
        (1, 0, "[1]", None),
        (1, 9, "[3]", None),
        (1, 20, "[4, {", None),
    ]
