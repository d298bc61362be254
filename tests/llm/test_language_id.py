"""Tests for hierarchical language identification (family, then language) on held-out texts."""

import random

import numpy as np
import pytest

from quotelens.llm import queries
from quotelens.llm.language_id import (
    OneVsOneClassifier,
    train_language_model,
    with_language,
)
from tests.support import assert_rows

DOCUMENTS_SCHEMA = "text string, lang string"

# Synthetic languages keyed by real language codes; related languages share most syllables.
SYLLABLES = {
    "es": "la de que os ci ón ll ña",
    "pt": "la de que os ci ão lh nh",
    "it": "la de que os ci zz gl tt",
    "de": "en er st ge ein sch ung",
    "nl": "en er st ge ein ij aa",
    "el": "το και να ου ης",
}


def generate_language_text(lang, seed, n_words=25):
    rng = random.Random(f"{lang} {seed}")
    syllables = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def examples(frame):
    rows = [
        (generate_language_text(lang, seed), lang)
        for lang in SYLLABLES
        for seed in range(40)
    ]
    rows += [(generate_language_text("es", seed), "es") for seed in range(40, 400)] + [
        rows[0]
    ] * 300
    rows += [(None, "fr"), ("12 34", "fr"), (generate_language_text("de", 0), None)]
    return frame(
        f"{DOCUMENTS_SCHEMA}, draw int, turn int", [(*row, 1, None) for row in rows]
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_language_model(examples, examples_per_side=30)


def test_trains_language_pairs_only_within_each_family(model):
    assert model.families.classes == ["germanic", "el", "romance"]
    pair_counts = {
        family: len(classifier.machines)
        for family, classifier in model.languages.items()
    }
    assert pair_counts == {"germanic": 1, "el": 0, "romance": 3}


def test_distinguishes_closely_related_languages(model):
    cases = [
        (lang, generate_language_text(lang, seed))
        for lang in SYLLABLES
        for seed in range(1000, 1050)
    ]
    assert [model.predict(text)[0] for _, text in cases] == [lang for lang, _ in cases]


def test_mixed_language_text_scores_lower(model):
    prediction = model.predict(
        f"{generate_language_text('es', -1)} {generate_language_text('pt', -1)}"
    )
    assert (
        prediction[1] == "romance"
        and prediction[2] < model.predict(generate_language_text("es", -1))[2] <= 1
    )


def test_training_is_independent_of_partitioning(examples, model):
    retrained_model = train_language_model(
        examples.repartition(3), examples_per_side=30
    )
    assert np.array_equal(retrained_model.families.machines, model.families.machines)


def test_tied_vote_selects_first_class():
    assert OneVsOneClassifier(["a", "b", "c"], np.zeros((3, 1))).winner(np.ones(1)) == (
        "a",
        0.5,
    )


def test_handles_edge_case_rows_and_column_name_collision(frame, model):
    long_text = f"{generate_language_text('de', -1, 2000)} {generate_language_text('it', -1, 200_000)}"
    cases = [(text, "und") for text in (None, "", " \n", "12 ² _ 🙂 \u0301 \x00")]
    cases += [
        (long_text, "it"),
        *[(generate_language_text("nl", -1).upper(), "nl")] * 2,
    ]
    docs_df = frame("text string, language int", [(text, 1) for text, _ in cases])
    assert_rows(with_language(docs_df, model).select("text", "language.code"), cases)
    assert with_language(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "rows, expected",
    [([], ("und", "und", 0.0)), ([("hej", "sv")], ("sv", "germanic", 1.0))],
)
def test_trains_on_zero_or_one_language(frame, rows, expected):
    assert train_language_model(frame(DOCUMENTS_SCHEMA, rows)).predict("x") == expected


def test_language_query_is_accurate_on_held_out_documents(spark, medium_tables, sample):
    true_labels = {doc["doc_id"]: doc["lang"] for doc in sample("documents")}
    rows = queries.document_languages(spark, medium_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0
