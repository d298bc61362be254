"""Test number parsing and record validation. The banks, countries and replies are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from quotelens.functions.numbers import (
    parse_commission_percent,
    parse_fee_amount,
    parse_fee_percent,
    extract_percentages,
)
from quotelens.operators.rules import (
    MarketCheck,
    QuoteRules,
    accepted_records,
    judge_replies,
    rejected_records,
)
from quotelens.settings import Market
from tests.support import assert_rows, make_quote_json, rows_of

MARKET = Market("Home Bank", "Homeland")

# Each case is (record JSON, expected type check verdict, expected QuoteRules verdict).
RECORDS = [
    (
        make_quote_json(dialog_id=1, fx_control_cost=300, extra=1),
        "accepted",
        "accepted",
    ),
    (
        make_quote_json(" ALDER ", "fd", 2, dialog_id=" 1", transfer_currency=" None"),
        "accepted",
        "accepted",
    ),
    (
        make_quote_json(commission="1-2%", dialog_id=2),
        "commission_not_number",
        "accepted",
    ),
    (make_quote_json(commission="cheap"), "commission_not_number", "no_commission"),
    (make_quote_json(commission=-1), "accepted", "no_commission"),
    (make_quote_json(bank=None, country=None), "bank_not_text", "missing_bank"),
    (make_quote_json(country=5), "country_not_text", "accepted"),
    (make_quote_json(country=" none"), "accepted", "missing_country"),
    (make_quote_json(bank="hb"), "accepted", "own_bank"),
    (make_quote_json(country="Homeland"), "accepted", "domestic"),
    (json.dumps(make_quote_json()), "not_an_object", "not_an_object"),
    ("null", "not_an_object", "not_an_object"),
]


@pytest.fixture(scope="module")
def replies(frame):
    reply = f"[{', '.join(record for record, _, _ in RECORDS)}]"
    return frame("dialog_id bigint, reply string", [(1, reply)])


@pytest.fixture(scope="module")
def rules(frame):
    aliases = [
        ("bank", "alder", "Alder Bank"),
        ("bank", "Alder ", "Zelkova"),
        ("bank", "HB", "Home Bank"),
        ("country", "FD", "Freedonia"),
        ("currency", "fd", "Dinar"),
    ]
    return QuoteRules(
        MARKET, frame("kind string, spelling string, canonical string", aliases)
    )


def test_parses_commission_percent(frame):
    cases = [
        ("1", 1.0),
        ("0", 0.0),
        ("1,5 %", 1.5),
        (" 1 - 2 ", 1.5),
        ("от 1% до 1.5%", 1.25),
        ("2 процента", 2.0),
        ("-3%", 3.0),
        ("850 руб.", None),
        ("1%, 2% или 3%", None),
        ("-2.1", None),
        ("1e3", None),
        ("1.", None),
        ("1\n", None),
        ("٣%", None),
        ("NaN", None),
        ("", None),
        (None, None),
    ]
    texts_df = frame("text string", [case[:1] for case in cases])
    assert_rows(texts_df.select("text", parse_commission_percent(F.col("text"))), cases)


def test_extracts_only_percentage_values(frame):
    cases = [
        (" 1 - 2 ", [1.0, 2.0]),
        ("1—2 %", [1.0, 2.0]),
        ("от 2 до 2,5 процента", [2.0, 2.5]),
        ("1% + 300 руб.", [1.0]),
        ("300 руб. или 1%", [1.0]),
        ("1.2.3%", [3.0]),
        ("1–2", []),
        ("% 5", []),
        ("1%, 2% или 3", []),
        ("-2.1", []),
        (None, []),
    ]
    texts_df = frame("text string", [case[:1] for case in cases])
    assert_rows(texts_df.select("text", extract_percentages(F.col("text"))), cases)


def test_parses_fee_percent_and_amount(frame):
    cases = [
        ("0,15 %", 0.15, None),
        ("2\N{NO-BREAK SPACE}350 руб.", None, 2350.0),
        ("минимум 1 600, иначе 0.1% или 0.2%", 0.1, 1600.0),
        ("бесплатно", None, None),
        (None, None, None),
    ]
    texts_df = frame("text string", [case[:1] for case in cases])
    text = F.col("text")
    assert_rows(
        texts_df.select(text, parse_fee_percent(text), parse_fee_amount(text)), cases
    )


def test_type_check_preserves_values(replies):
    validated_df = judge_replies(replies)
    assert rows_of(validated_df, "pos", "verdict") == [
        (pos, row[1]) for pos, row in enumerate(RECORDS)
    ]
    assert_rows(
        accepted_records(validated_df.filter("pos < 2")),
        [
            (1, "Freedonia", 1.5, "Alder Bank", "300", None, None),
            (1, "fd", 2.0, " ALDER ", None, " None", None),
        ],
    )


def test_rules_parse_numbers_resolve_aliases_and_fill_defaults(replies, rules):
    validated_df = judge_replies(replies, rules)
    assert rows_of(validated_df, "pos", "verdict") == [
        (pos, row[2]) for pos, row in enumerate(RECORDS)
    ]
    assert_rows(
        accepted_records(validated_df),
        [
            (1, "Freedonia", 1.5, "Alder Bank", "300", "NONE", "NONE"),
            (1, "Freedonia", 2.0, "Alder Bank", "NONE", "NONE", "NONE"),
            (1, "Freedonia", 1.5, "Alder Bank", "NONE", "NONE", "NONE"),
            (1, "5", 1.5, "Alder Bank", "NONE", "NONE", "NONE"),
        ],
    )


def test_market_check_excludes_only_canonical_names(replies):
    verdicts = dict(
        rows_of(judge_replies(replies, MarketCheck(MARKET)), "pos", "verdict")
    )
    assert (verdicts[8], verdicts[9]) == ("accepted", "domestic")


def test_preserves_rejected_json_and_flags_dialog_id_mismatches(replies):
    validated_df = judge_replies(replies)
    for pos, text, _ in rejected_records(validated_df, "pos", "element_text").collect():
        assert json.loads(text) == json.loads(RECORDS[pos][0])
    flags = rows_of(validated_df.filter("pos < 4"), "pos", "wrong_echo")
    assert flags == [(0, False), (1, False), (2, True), (3, True)]
