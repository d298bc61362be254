"""Tests that URL rules take precedence and the Markov models match a pure-Python reference."""

import math
import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from quotelens.llm import queries
from quotelens.llm.markov import MarkovModelPair
from quotelens.llm.url_filter import ALLOW, BLOCK, UrlModel, UrlRule, classify_urls
from tests.support import assert_rows, get_executed_plan


def iter_char_contexts(text, order):
    padded = "\x02" * order + text + "\x03"
    for i in range(order, len(padded)):
        yield padded[i], [padded[i - length : i] for length in range(order + 1)]


def compute_reference_log_likelihood(examples, text, order):
    ngram_counts = defaultdict(Counter)
    for example in examples:
        for char, contexts in iter_char_contexts(example, order):
            for context in contexts:
                ngram_counts[context][char] += 1
    log_likelihood = 0.0
    for char, contexts in iter_char_contexts(text, order):
        probability = 1 / 256
        for counts in (
            ngram_counts[context]
            for context in contexts
            if ngram_counts[context].total() > 1
        ):
            probability = (counts[char] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_likelihood += math.log(probability)
    return log_likelihood / (len(text) + 1)


def generate_labeled_urls(seed, n):
    """Generate ``n`` synthetic ``(url, is_spam)`` pairs."""
    rng = random.Random(seed)
    words = {
        False: ["library", "museum", "garden", "science"],
        True: ["w1n", "pillz", "casino"],
    }
    labels = [rng.random() < 0.3 for _ in range(n)]
    names = ["-".join(rng.choices(words[label], k=2)) for label in labels]
    return [
        (f"https://{name}.example/{rng.randrange(10**6)}", is_spam)
        for name, is_spam in zip(names, labels)
    ]


@pytest.mark.parametrize("max_broadcast_grams", [0, 1000])
def test_log_ratios_match_reference_witten_bell_models(frame, max_broadcast_grams):
    accepted = ["abcabc", "abd🙂", "bcd"]
    rejected = ["xyzab", "xy🙂z", "xy\nz"]
    examples = [(text, text in rejected) for text in accepted + rejected]
    models = MarkovModelPair.fit(
        frame("text string, is_rejected boolean", examples), order=2
    )
    texts = ["", "abc", "xy🙂", "y\nz", "unseen"]
    ratios = replace(models, max_broadcast_grams=max_broadcast_grams).log_ratios(
        frame("name string, text string", [(text, text) for text in texts])
    )
    expected = {
        text: compute_reference_log_likelihood(rejected, text, 2)
        - compute_reference_log_likelihood(accepted, text, 2)
        for text in texts
    }
    assert dict(ratios.collect()) == pytest.approx(expected, abs=1e-8)


def test_trained_model_classifies_unseen_urls(frame):
    examples = [
        *generate_labeled_urls(1, 300),
        (None, True),
        ("https://unlabelled.example", None),
    ]
    model = UrlModel.fit(frame("url string, is_rejected boolean", examples))
    classified_df = classify_urls(
        frame("url string, is_spam boolean", generate_labeled_urls(2, 100)), [], model
    )
    for row in classified_df.collect():
        assert row.verdict == (BLOCK if row.is_spam else ALLOW)
        assert row.block_probability == pytest.approx(float(row.is_spam), abs=0.05)


def test_rules_handle_edge_cases_duplicates_and_column_collisions(frame):
    long_path = "/es/" + "x🙂" * 100_000
    cases = [
        (None, "", "", None),
        ("", "", "", None),
        ("example.com/en/", "", "", None),
        ("http://a.com", "a.com", "", None),
        ("http://a.com?next=/en/", "a.com", "", None),
        ("http://a.com:80/", "a.com:80", "/", None),
        ("http://telecom/", "telecom", "/", None),
        ("x://COM/#top", "com", "/", "com/"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        (
            "http://Ü.Example.com/en/a\nb?u=ftp://c",
            "Ü.example.com",
            "/en/a\nb",
            "example.com/en/",
        ),
        *[
            (
                "http://m.www.example.com/en/",
                "m.www.example.com",
                "/en/",
                "www.example.com/en/",
            )
        ]
        * 2,
        (f"http://a.net{long_path}", "a.net", long_path, "net/es/"),
    ]
    schema = "url string, Host int, text int, key int, page int"
    pages = frame(schema, [(case[0], 1, 2, 3, None) for case in cases])
    classified_df = classify_urls(pages, queries.URL_RULES)
    assert_rows(classified_df.select("url", "host", "path", "rule"), cases)
    verdicts = {rule.name: {rule.verdict} for rule in queries.URL_RULES}
    for row in classified_df.collect():
        assert row.verdict in verdicts.get(row.rule, {ALLOW, BLOCK})
        assert (row.text, row.key, row.page) == (2, 3, None)


def test_tied_rules_block_and_single_class_model_abstains(frame):
    urls = [(f"http://{host}/{n}",) for host in ("a.test", "b.test") for n in range(10)]
    classified_df = classify_urls(
        frame("url string", urls), [UrlRule(v, "a.test") for v in (ALLOW, BLOCK)]
    )
    outcomes = classified_df.select("host", "verdict", "block_probability").distinct()
    assert_rows(outcomes, [("a.test", BLOCK, 0.5), ("b.test", ALLOW, 0.5)])


def test_handles_empty_input(frame):
    assert classify_urls(frame("url string", []), queries.URL_RULES).collect() == []


def test_query_classifies_all_pages_without_python_udfs(spark, medium_tables, sample):
    result = queries.url_verdicts(spark, medium_tables)
    rows = result.collect()
    assert sorted(row.page_id for row in rows) == sorted(
        p["page_id"] for p in sample("pages")
    )
    assert {row.verdict for row in rows if row.rule is None} == {ALLOW, BLOCK}
    agreements = [
        (row.block_probability > 0.5) == (row.verdict == BLOCK)
        for row in rows
        if row.rule
    ]
    assert sum(agreements) > 0.85 * len(agreements)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))
