"""Test the ML models against exact results where possible, and on held-out data otherwise."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelens.learning import ridge
from quotelens.learning import topics as topic_model
from quotelens.learning.price_model import (
    compute_adjusted_prices,
    estimate_commissions,
    fit_effects,
)
from quotelens.learning.quote_screen import QuoteScreen
from quotelens.learning.speaker_roles import with_predicted_role
from quotelens.learning.topics import assign_call_topics
from quotelens.queries import fragments_sql as sql
from quotelens.queries import learning
from tests.support import connect_duckdb, rows_of, count_shuffled_rows

QUOTES_SCHEMA = (
    "competitor_bank string, transfer_country string, transfer_commission double"
)
PHRASES_SCHEMA = "dialog_entityid bigint, speakertype string, text string"
LABELS_SCHEMA = "dialog_id bigint, has_quote boolean"

# Synthetic calls.
SAMPLE_PHRASES = [
    (1, "CLIENT", "they take 2%"),
    (2, "operator", "good morning"),
    (3, None, ""),
]


@pytest.fixture(scope="module")
def medium(medium_tables):
    return connect_duckdb(medium_tables)


def compute_reference_prices(offers, penalty):
    """Return mean + effect per (kind, name) from a dense ridge fit of (bank, country, n, price)."""
    parties = sorted(
        {("bank", o[0]) for o in offers} | {("country", o[1]) for o in offers}
    )
    design = np.array(
        [[p in (("bank", o[0]), ("country", o[1])) for p in parties] for o in offers]
    )
    n, price = np.array([offer[2:] for offer in offers], float).T
    mean = np.average(price, weights=n)
    gram = design.T @ (n[:, None] * design) + penalty * np.eye(len(parties))
    return dict(
        zip(parties, mean + np.linalg.solve(gram, design.T @ (n * (price - mean))))
    )


def test_price_effects_match_exact_solution(spark, tables, duck):
    query = f"""
        SELECT competitor_bank, transfer_country, 1, transfer_commission FROM {sql.QUOTES}
    """
    quotes = duck.sql(query).fetchall()
    rows = learning.bank_price_effects(spark, tables).collect()
    adjusted = {(row.kind, row.party_name): row.adjusted_commission for row in rows}
    assert adjusted == pytest.approx(compute_reference_prices(quotes, 5), abs=1e-6)
    assert sum(row.n_quotes for row in rows) == 2 * len(quotes)


@pytest.mark.parametrize("max_local_bytes", [ridge.MAX_LOCAL_BYTES, 0])
def test_both_solvers_handle_skewed_offer_weights(frame, max_local_bytes):
    rng = random.Random(9)
    offers = [
        (b, c, rng.randint(1, 40), rng.uniform(0, 4)) for b in "abc" for c in "axy"
    ]
    offers += [("hot", "far", 10**8, 9.0), ("hot", "x", 1, 1.0)]
    schema = "competitor_bank string, transfer_country string, n bigint, price double"
    mean, effects_df = fit_effects(frame(schema, offers), 5.0, max_local_bytes)
    adjusted = {
        (row.kind, row.party_name): mean + row.effect for row in effects_df.collect()
    }
    assert adjusted == pytest.approx(compute_reference_prices(offers, 5), abs=1e-6)


def test_commission_estimates_beat_median_baseline_on_held_out_runs(
    spark, medium_tables, medium
):
    medium.register(
        "estimates", learning.commission_estimate(spark, medium_tables).toArrow()
    )
    query = f"""
        WITH quotes AS (
            SELECT *, run_date < '{learning.FIRST_HELD_OUT_RUN}' AS is_past FROM {sql.QUOTES}
        )
        SELECT count(*) - count(estimated_commission),
               median(abs(transfer_commission - estimated_commission)),
               median(abs(transfer_commission
                          - (SELECT median(transfer_commission) FROM quotes WHERE is_past)))
        FROM quotes LEFT JOIN estimates USING (competitor_bank, transfer_country) WHERE NOT is_past
    """
    ((n_unestimated, model_error, baseline_error),) = medium.sql(query).fetchall()
    assert n_unestimated == 0
    assert model_error < 0.3 * baseline_error


def test_estimates_are_valid_percentages_and_require_training_data(frame):
    train_df = frame(
        QUOTES_SCHEMA, [("a", "x", 100.0), ("a", "y", 0.0), ("b", "x", 0.0)] * 50
    )
    test_df = frame(QUOTES_SCHEMA, [("b", "y", 7.0), ("new", "new", 7.0)])
    estimates = rows_of(estimate_commissions(train_df, test_df))
    assert estimates == [("b", "y", 0, 0.0), ("new", "new", 0, pytest.approx(100 / 3))]
    untrained_estimates_df = estimate_commissions(train_df.limit(0), test_df)
    assert rows_of(untrained_estimates_df, "estimated_commission") == [(None,), (None,)]
    assert compute_adjusted_prices(train_df.limit(0)).isEmpty()


def test_classifier_auc_on_held_out_calls(spark, medium_tables, medium):
    medium.register(
        "scores", learning.quote_dialog_classifier(spark, medium_tables).toArrow()
    )
    query = f"""
        SELECT score, (SELECT max(has_quote) FROM dialog_labels l WHERE l.dialog_id = object_id)
        FROM dialogs LEFT JOIN scores ON dialog_id = object_id
        WHERE startedat >= '{learning.TRAINING_ENDS}'
    """
    scored = medium.sql(query).fetchall()
    assert all(0 <= score <= 1 for score, _ in scored)
    pos, neg = (
        np.array([s for s, label in scored if label is target])
        for target in (True, False)
    )
    assert (pos[:, None] > neg).mean() > 0.85


def test_classifier_save_and_load_preserves_scores(frame, tmp_path):
    phrases_df = frame(PHRASES_SCHEMA, SAMPLE_PHRASES)
    calls_df = frame("dialog_id bigint", [(1,), (2,), (3,), (4,)])
    model = QuoteScreen.train(frame(LABELS_SCHEMA, [(1, True), (2, False)]), phrases_df)
    model.save(str(tmp_path / "screen"))
    scores = rows_of(
        QuoteScreen.load(str(tmp_path / "screen")).score(calls_df, phrases_df)
    )
    assert scores == rows_of(model.score(calls_df, phrases_df))
    assert scores[0][1] > scores[2][1] == scores[3][1] > scores[1][1]


def test_rerun_loads_saved_classifier_without_retraining(
    spark, tables, tmp_path, monkeypatch
):
    initial_scores = rows_of(
        learning.quote_dialog_classifier(spark, tables, str(tmp_path))
    )
    monkeypatch.delattr(QuoteScreen, "train")
    monkeypatch.setenv(learning.SCREEN_SETTING, str(tmp_path))
    assert rows_of(learning.quote_dialog_classifier(spark, tables)) == initial_scores


def test_classifier_trained_on_single_class_returns_constant_score(frame):
    phrases_df = frame(PHRASES_SCHEMA, SAMPLE_PHRASES)
    calls_df = frame("dialog_id bigint", [(1,), (2,)])
    model = QuoteScreen.train(frame(LABELS_SCHEMA, [(1, True)]), phrases_df)
    assert rows_of(model.score(calls_df, phrases_df)) == [(1, 0.5), (2, 0.5)]


def test_role_prediction_on_held_out_phrases(spark, medium_tables, medium):
    medium.register(
        "roles", learning.speaker_role_recovery(spark, medium_tables).toArrow()
    )
    query = """
        SELECT avg((predicted_role = upper(speakertype))::INTEGER)
                   FILTER (upper(speakertype) IN ('CLIENT', 'OPERATOR')),
               count(DISTINCT row(text, predicted_role)) = count(DISTINCT text),
               bool_and(was_missing = (speakertype IS NULL))
        FROM roles JOIN (SELECT DISTINCT * FROM phrases) USING (object_id, loadedat)
    """
    ((accuracy, has_one_role_per_text, flags_missing_roles),) = medium.sql(
        query
    ).fetchall()
    assert accuracy > 0.8 and has_one_role_per_text and flags_missing_roles


@pytest.mark.parametrize(
    ("training", "role"), [([], "CLIENT"), (SAMPLE_PHRASES[1:], "OPERATOR")]
)
def test_role_prediction_is_constant_with_fewer_than_two_classes(frame, training, role):
    predictions_df = with_predicted_role(
        frame(PHRASES_SCHEMA, SAMPLE_PHRASES), frame(PHRASES_SCHEMA, training)
    )
    assert rows_of(predictions_df, "predicted_role") == [(role,)] * 3


def test_recovers_synthetic_topics(frame):
    rng = random.Random(10)
    topics = [
        ["loan", "pledge", "debt"],
        ["salary", "bonus", "payroll"],
        ["card", "till", "shop"],
    ]
    phrases = [
        (call_id, "CLIENT", f"hello {rng.choice(topics[call_id % 3])}")
        for call_id in range(90)
        for _ in range(8)
    ]
    topics_df = assign_call_topics(
        frame(PHRASES_SCHEMA, [*phrases, (None, None, "loan"), (99, None, None)]), 3
    )
    top_words_df = topics_df.select(
        F.col("dialog_id") % 3, F.substring_index("top_words", " ", 3)
    ).distinct()
    assert [sorted(words.split()) for _, words in rows_of(top_words_df)] == list(
        map(sorted, topics)
    )


def test_assigns_topics_with_rare_words_short_words_and_large_vocabulary(frame):
    vocab = ["".join(letters) for letters in product("abcdefghi", repeat=4)]
    phrases = [
        (call_id, "CLIENT", f"{vocab[call_id // 2]} " * 2)
        for call_id in range(2 * len(vocab))
    ]
    phrases += [(-1, "CLIENT", "unheard"), (-2, "CLIENT", "no")]
    topics_df = assign_call_topics(frame(PHRASES_SCHEMA, phrases), 3).dropna()
    assert rows_of(topics_df, "dialog_id") == sorted(row[:1] for row in phrases)


def test_exploded_words_are_shuffled_only_once(spark, frame, tmp_path):
    # Synthetic calls sampled from a generated vocabulary.
    rng = random.Random(11)
    vocab = ["".join(letters) for letters in product("abc", repeat=4)]
    phrases = [
        (call_id, "CLIENT", " ".join(rng.sample(vocab, 30) * 2))
        for call_id in range(600)
    ]
    phrases_df = frame(PHRASES_SCHEMA, phrases)
    n_shuffled = count_shuffled_rows(
        spark, tmp_path, lambda: assign_call_topics(phrases_df, 2).collect()
    )
    assert 0 < n_shuffled < 1.5 * 30 * len(phrases)


def test_vectors_are_exact_for_long_calls_rare_words_and_hash_collisions(
    frame, monkeypatch
):
    monkeypatch.setattr(topic_model, "LONG_CALL_BYTES", 40)
    monkeypatch.setattr(topic_model, "MAX_BROADCAST_BYTES", 300)
    monkeypatch.setattr(topic_model, "N_FEATURES", 3)
    # Synthetic calls. The first is long, and only "loan" and "card" fit within the broadcast limit.
    texts = {
        1: ["loan card debt долг bonus"] * 4 + ["loan"],
        2: ["Loan till loan", "shop till %", ""],
        3: ["card"],
    }
    phrases = [
        (call_id, "CLIENT", text) for call_id in texts for text in texts[call_id]
    ]
    phrases += [(4, None, "12"), (5, None, None), (None, None, "loan")]
    counts_df = topic_model._explode_word_counts(
        topic_model._build_bags_of_words(frame(PHRASES_SCHEMA, phrases))
    ).localCheckpoint()
    expected = Counter(
        (call_id, w)
        for call_id in texts
        for w in " ".join(texts[call_id]).lower().split()
    )
    assert rows_of(counts_df, "dialog_id", "word", "count") == sorted(
        (*key, count) for key, count in expected.items()
    )

    weights_df = topic_model._compute_word_weights(counts_df, n_calls=10)
    hashed_words = rows_of(
        weights_df, "word", F.pmod(F.hash("word"), F.lit(3)), "weight"
    )
    vectors = topic_model._build_feature_vectors(
        topic_model._with_weights(counts_df, weights_df)
    ).collect()
    assert sorted(row.dialog_id for row in vectors) == list(texts)
    for call_id, norm, is_informative, features in vectors:
        expected_vector = np.zeros(3)
        for word, bucket, weight in hashed_words:
            expected_vector[bucket] += expected[call_id, word].bit_length() * weight
        assert features.toArray() == pytest.approx(expected_vector)
        assert norm == pytest.approx(np.linalg.norm(expected_vector)) and is_informative


def test_topics_cover_all_calls_and_separate_calls_with_quotes(
    spark, medium_tables, medium
):
    medium.register(
        "topics", learning.quote_call_topics(spark, medium_tables).toArrow()
    )
    unassigned_query = (
        "SELECT (SELECT count(*) FROM dialogs) - sum(n_dialogs) FROM topics"
    )
    assert medium.sql(unassigned_query).fetchall() == [(0,)]
    quote_rate_query = (
        "SELECT sum(n_with_quote) / sum(n_labelled) FROM topics GROUP BY topic_id"
    )
    rates = [rate for (rate,) in medium.sql(quote_rate_query).fetchall()]
    assert max(rates) > 2 * np.median(rates)
