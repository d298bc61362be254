"""Edge-case rows that the jobs must handle correctly.

All calls, names and replies are synthetic test data, and the malformed ones are
intentional.
"""

import json
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from quotelens.queries.context import MARKET, SEGMENT
from tests.support import NO_DATA, wrap_in_code_fence, make_quote_json

SAMPLE_QUOTE = make_quote_json()
NOON = datetime(2026, 1, 7, 12)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
WEEK = timedelta(hours=168)
# This local time does not exist in the test session's time zone.
DST_GAP_TIME = datetime(2026, 3, 8, 2, 30)

_WRONG_TYPES = f"{make_quote_json(commission='1-2%')}, {make_quote_json(bank=7)}, {make_quote_json(commission=True)}"
_NUMERIC_EDGE_CASES = make_quote_json(
    commission=0.0005, fx_control_cost=12345678.5, exchange_rate=[1]
)

# (reply, expected status, expected parse method, expected element count)
REPLY_CASES = [
    (wrap_in_code_fence(f"[{SAMPLE_QUOTE}]"), "ok", "fence", 1),
    (wrap_in_code_fence(f"[\n{SAMPLE_QUOTE},\n{SAMPLE_QUOTE}\n]"), "ok", "fence", 2),
    (
        wrap_in_code_fence(f"[{SAMPLE_QUOTE}]")
        + "\n"
        + wrap_in_code_fence(f"[{SAMPLE_QUOTE},{SAMPLE_QUOTE}]"),
        "ok",
        "fence",
        1,
    ),
    (
        wrap_in_code_fence(
            f' \t[1, null, "x", [{SAMPLE_QUOTE}], {json.dumps(SAMPLE_QUOTE)}]\r'
        ),
        "ok",
        "fence",
        5,
    ),
    (
        wrap_in_code_fence(
            f'[{SAMPLE_QUOTE[:-1]}, "transfer_commission": 2.0, "x": {{"a": 1, "a": 2}}}}]'
        ),
        "ok",
        "fence",
        1,
    ),
    (
        wrap_in_code_fence(
            f'[{SAMPLE_QUOTE[:-1]}, "competitor_bank": null, "Competitor_Bank": "B"}}]'
        ),
        "ok",
        "fence",
        1,
    ),
    (wrap_in_code_fence(f"[{_WRONG_TYPES}]"), "ok", "fence", 3),
    (wrap_in_code_fence(f"[{_NUMERIC_EDGE_CASES}]"), "ok", "fence", 1),
    (f"[{SAMPLE_QUOTE}]", "ok", "span", 1),
    (f"Here: [{SAMPLE_QUOTE}] done", "ok", "span", 1),
    (f"```\n[{SAMPLE_QUOTE}]\n```", "ok", "span", 1),
    (f"```json\r\n[{SAMPLE_QUOTE}]\r\n```", "ok", "span", 1),
    (f"```json\n[{SAMPLE_QUOTE}]", "ok", "span", 1),
    (f"```json\n```\n[{SAMPLE_QUOTE}]", "ok", "span", 1),
    (wrap_in_code_fence("oops") + f"\n[{SAMPLE_QUOTE}]", "ok", "span", 1),
    (wrap_in_code_fence("null") + f"\n[{SAMPLE_QUOTE}]", "ok", "span", 1),
    (wrap_in_code_fence("1, 2") + f"\n[{SAMPLE_QUOTE}]", "ok", "span", 1),
    (wrap_in_code_fence(f"[{SAMPLE_QUOTE}] // end"), "ok", "span", 1),
    (f'{{"items":[{SAMPLE_QUOTE}]}}', "ok", "span", 1),
    (f"[{SAMPLE_QUOTE}]\nsee [1]", "ok", "span", 1),
    (f"a] [{SAMPLE_QUOTE}]", "ok", "span", 1),
    (f"[{SAMPLE_QUOTE}] see [1]", "unparsed", "none", 0),
    (f"[{SAMPLE_QUOTE}]\rsee [1]", "unparsed", "none", 0),
    (f"a]\n[{SAMPLE_QUOTE}]", "unparsed", "none", 0),
    (f'[\n{{"a":"x [y]"}},\n{SAMPLE_QUOTE}\n]', "unparsed", "none", 0),
    (wrap_in_code_fence(SAMPLE_QUOTE), "unparsed", "none", 0),
    (wrap_in_code_fence(f'{{"items":[{SAMPLE_QUOTE}]}}'), "unparsed", "none", 0),
    (wrap_in_code_fence("[]") + f"\n[{SAMPLE_QUOTE}]", "unparsed", "none", 0),
    (wrap_in_code_fence("false") + f"\n[{SAMPLE_QUOTE}]", "unparsed", "none", 0),
    (wrap_in_code_fence('"[1]"'), "unparsed", "none", 0),
    (f"[{SAMPLE_QUOTE},]", "unparsed", "none", 0),
    (f"[{SAMPLE_QUOTE},", "unparsed", "none", 0),
    ("[1],2]", "unparsed", "none", 0),
    ("[1]]", "unparsed", "none", 0),
    ("[01]", "unparsed", "none", 0),
    ("['a']", "unparsed", "none", 0),
    ('["a\tb"]', "unparsed", "none", 0),
    (f"[{make_quote_json(commission=float('nan'))}]", "unparsed", "none", 0),
    ("", "unparsed", "none", 0),
    (NO_DATA.lower(), "unparsed", "none", 0),
    (NO_DATA, "no_data", "none", 0),
    (wrap_in_code_fence(f"[{SAMPLE_QUOTE}]") + NO_DATA, "no_data", "none", 0),
    (None, "model_error", "none", 0),
]

_RESPONSE_PREFIX = (
    '{"choices": [{"message": {"content": "a\\u0431"}, "finish_reason": "stop"}]'
)

# (HTTP status, response body, expected outcome, expected reply)
RESPONSE_CASES = [
    (
        200,
        _RESPONSE_PREFIX + ', "usage": {"prompt_tokens": 5, "completion_tokens": 2.0}}',
        "ok",
        "aб",
    ),
    (
        399,
        _RESPONSE_PREFIX
        + ', "usage": {"prompt_tokens": -1, "completion_tokens": "3"}}',
        "ok",
        "aб",
    ),
    (200, _RESPONSE_PREFIX + ', "usage": {"prompt_tokens": 2147483648}}', "ok", "aб"),
    (
        200,
        _RESPONSE_PREFIX
        + ', "usage": {"prompt_tokens": 1, "prompt_tokens": 2147483647}}',
        "ok",
        "aб",
    ),
    (
        200,
        '{"choices": [{"message": {"content":1, "content":""}, "finish_reason": 1}]}',
        "ok",
        "",
    ),
    (200, _RESPONSE_PREFIX + "} trailing", "bad_body", None),
    (200, _RESPONSE_PREFIX + ', "choices": []}', "bad_body", None),
    (200, _RESPONSE_PREFIX, "bad_body", None),
    (200, f"[{_RESPONSE_PREFIX}}}]", "bad_body", None),
    (200, '{"choices": [{"message": {"content": 7}}]}', "bad_body", None),
    (200, '{"choices": {"message": {"content": "a"}}}', "bad_body", None),
    (200, '{"Choices": [{"message": {"content": "a"}}]}', "bad_body", None),
    (200, None, "bad_body", None),
    (400, _RESPONSE_PREFIX + "}", "http_error", None),
    (None, _RESPONSE_PREFIX + "}", "no_response", None),
]

_CALL_START_TIMES = {
    1: NOON,
    2: NOON,
    3: NOON,
    4: NOON,
    5: NOON + WEEK,
    6: NOON + WEEK + MICROSECOND,
    7: NOON + MICROSECOND,
    8: datetime(2026, 1, 5),
    9: datetime(2026, 1, 5) - MICROSECOND,
    10: datetime(2026, 1, 5, 12),
    11: datetime(2026, 1, 12),
    12: DST_GAP_TIME,
    13: DST_GAP_TIME - WEEK,
    14: None,
    -(2**63): NOON,
    2**63 - 1: NOON,
}

_PHRASES = [
    (
        1,
        NOON,
        "CLIENT",
        "ALDER BANK (a+b) asks 1,5 % to freedonia\nand alder 2% to Sylvania",
    ),
    (
        1,
        NOON,
        "CLIENT",
        "alderbank 3% to Freedonia, Alder2 4%, $1 %s \\ {dialog_text} {dialog_id}",
    ),
    (1, NOON + 120 * SECOND, "client", "a+b: 7 процентов в Freedonia"),
    (
        1,
        NOON + 240 * SECOND + MICROSECOND,
        "OPERATOR",
        "*** takes 0.0005% to Freedonia 👍🏽",
    ),
    (1, None, "IVR", ""),
    (1, None, None, "alder 1% Freedonia"),
    (2, NOON, "CLIENT", None),
    (3, NOON, None, "  "),
    (
        8,
        NOON,
        "CLIENT",
        f"alder 1% {MARKET.home_country}\r\n{MARKET.own_bank} 1% Freedonia",
    ),
    (10, NOON, "\uffff", "\U00010000"),
    (10, NOON, "\U00010000", "\uffff"),
    (12, DST_GAP_TIME - 1860 * SECOND, "CLIENT", "alder"),
    (12, DST_GAP_TIME, "CLIENT", "alder"),
    (12, DST_GAP_TIME + 1860 * SECOND, "CLIENT", "alder"),
    (2**63 - 1, NOON, "CLIENT", "Alder 5% Freedonia"),
    (-(2**63), NOON, "CLIENT", "Alder 6% Freedonia"),
    (None, NOON, "CLIENT", "alder"),
    # A call that is too long for one prompt, with a quote at the very end of each phrase.
    *((7, NOON, "CLIENT", "m" * 500_000 + f" alder {n}% Sylvania") for n in range(3)),
]

_RECORDS = [
    (
        1,
        "1",
        " FREEDONIA ",
        "от 2% до 2.5%",
        "alder",
        "0.1%, минимум 600 руб.",
        " none ",
        "",
    ),
    (1, " 1 ", "Sylvania", " 1 - 2 ", "alderbank", "2\u00a0350 руб.", None, "  "),
    (1, "01", "Freedonia\u00a0", "1-2\n", "(A+B)", "1,5,2%", "NONE", None),
    (1, "2", "Nowhere", "1.2.3%", "***", "бесплатно", None, None),
    (2, "9" * 30, "Freedonia", "1e3", "Alder Bank", "5 %", None, None),
    (3, "None", MARKET.home_country.upper(), "0", "Birch", None, None, None),
    (4, str(2**63 - 1), None, "-2.1", " ", None, None, None),
]

_JAN_5 = date(2026, 1, 5)
_JAN_8 = date(2026, 1, 8)
_JAN_12 = date(2026, 1, 12)

_QUOTES = [
    *(
        (dialog_id, 1.0 + index % 3, "Alder Bank", _JAN_8)
        for index, dialog_id in enumerate(_CALL_START_TIMES)
    ),
    (1, 1.0, "Birch", _JAN_8),
    (1, 100.0, "Birch", _JAN_8),
    (1, -0.0, "", _JAN_8),
    (1, 16.0, "ring a", _JAN_8),
    (1, 0.25, "to ring", _JAN_8),
    (1, 2.0, "NONE", _JAN_5),
    (2, float("nan"), "Alder Bank", _JAN_12),
    (3, float("inf"), "Alder Bank", _JAN_8),
    (3, float("-inf"), "Birch", _JAN_5),
]

EDGE_CASE_ROWS = {
    "dialogs": [
        *(
            (dialog_id, SEGMENT, start_time)
            for dialog_id, start_time in _CALL_START_TIMES.items()
        ),
        *((100 + index, SEGMENT, NOON) for index in range(len(REPLY_CASES))),
    ],
    "phrases": [
        *(
            (index, *phrase, NOON + index * 3600 * SECOND)
            for index, phrase in enumerate(_PHRASES)
        ),
        (0, *_PHRASES[0], NOON),
        (1, 1, None, None, None, NOON + WEEK),
    ],
    "replies": [
        *(
            (100 + index, 100 + index, NOON, "reader-1", case[0], None)
            for index, case in enumerate(REPLY_CASES)
        ),
        *(
            (n, 1, NOON + timedelta(hours=n // 2), "reader-2", "?", None)
            for n in range(7)
        ),
        (
            10,
            2,
            NOON + timedelta(hours=24),
            "reader-1",
            f"[{make_quote_json(commission=2)}]",
            None,
        ),
        (
            11,
            2,
            NOON + WEEK,
            "reader-2",
            f"[{make_quote_json(commission=2.0)}, {SAMPLE_QUOTE}, {SAMPLE_QUOTE}]",
            None,
        ),
        (12, 2, NOON + WEEK, "reader-2", None, "timeout"),
        (13, 3, NOON + timedelta(hours=24) + MICROSECOND, "reader-1", NO_DATA, None),
        (15, 7, NOON, "reader-1", f"[{SAMPLE_QUOTE}]", None),
        (14, 12, DST_GAP_TIME + timedelta(hours=24), "reader-1", NO_DATA, None),
    ],
    "http_exchanges": [
        *(
            (index, index, DST_GAP_TIME, status, None, body)
            for index, (status, body, *_) in enumerate(RESPONSE_CASES)
        ),
        *(
            (50 + index, 50, NOON, 500 if index < 4 else 200, 2**31 - 1, "")
            for index in range(5)
        ),
    ],
    "staged_records": [(index, *record) for index, record in enumerate(_RECORDS)],
    "quote_history": [
        (dialog_id, "Freedonia", commission, bank, "", None, "NONE", run_date)
        for dialog_id, commission, bank, run_date in _QUOTES
    ],
    "dialog_labels": [(1, None), (2, False), (2, True), (3, False), (3, None)],
    "aliases": [
        ("bank", "Alder Bank", "Alder Bank"),
        ("bank", " alder ", "Alder Bank"),
        ("bank", "ALDER", "Zelkova"),
        ("bank", "a+b", "A+B"),
        ("bank", "***", "Stars"),
        ("bank", " ", "Blank"),
        ("bank", "to ring", "Ring A"),
        ("bank", "Ring A", "Ring B"),
        ("bank", "Ring B", "Ring A"),
        ("country", "Freedonia", "Freedonia"),
        ("country", "sylvania", "Sylvania"),
    ],
    "conversations": [
        (-1, None, "user", "b"),
        (-1, None, "user", ""),
        (-2, 1, None, "a"),
    ],
    "prompt_templates": [
        ("odd", "{dialog_text}{{dialog_id}} 100% \\ $0 {dialog_text}")
    ],
}


def write_tables(sample_dir, output_dir):
    """Write each sample table to ``output_dir`` with its edge-case rows appended."""
    for name, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(sample_dir / f"{name}.parquet")
        records = [dict(zip(sample.column_names, row, strict=True)) for row in rows]
        edge_cases = pa.Table.from_pylist(records, sample.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )
