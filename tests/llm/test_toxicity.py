"""Tests that toxicity detection tolerates typos and ignores quotes. All insults are synthetic."""

import zlib

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelens.llm import queries
from quotelens.llm.levenshtein import LexiconTrie, allowed_edits
from quotelens.llm.lexicon import Lexicon
from quotelens.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    train_toxicity,
    with_toxicity,
)
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows

DOCS = "doc_id bigint, text string"
LABELS = "doc_id bigint, toxic int"
WORDS_STRATEGY = st.lists(st.text("ab🙂", min_size=1, max_size=12), max_size=12)


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for char_b, diagonal, up in zip(b, prev_row, prev_row[1:]):
            row.append(min(row[-1] + 1, up + 1, diagonal + (char_a != char_b)))
    return row[-1]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(terms=WORDS_STRATEGY, words=WORDS_STRATEGY)
def test_levenshtein_automata_match_brute_force_edit_distance(terms, words):
    words += [term[1:] + "b" for term in terms]
    expected = {}
    for word in words:
        candidates = [(edit_distance(word, term), i) for i, term in enumerate(terms)]
        if candidates := [
            entry for entry in candidates if entry[0] <= allowed_edits(terms[entry[1]])
        ]:
            expected[word] = min(candidates)[::-1]
    assert LexiconTrie(terms).match(words) == expected


@pytest.mark.parametrize("term", ["abc", "abcd", "abcde", "abcdefghi", "abcdefghij"])
def test_matches_edits_in_either_half_of_term(term):
    expected = {term: (0, 0)}
    for edits in range(1, allowed_edits(term) + 1):
        splits = [
            (word[:i], word[i:]) for word in expected for i in range(len(word) + 1)
        ]
        typos = [
            a + suffix for a, b in splits for suffix in (f"x{b}", f"x{b[1:]}", b[1:])
        ]
        expected = dict.fromkeys(typos, (0, edits)) | expected
    assert LexiconTrie([term]).match([*expected, f"x{term}xx"]) == expected


@pytest.fixture(scope="module")
def model(frame):
    suffixes = [
        "such a loser",
        "what an idiot",
        "how disgusting",
        *["come closer"] * 3,
        *[""] * 14,
    ]
    docs = [
        (i, f"{generate_text(i, 30)} {suffixes[i % 20]} such a what an how")
        for i in range(400)
    ]
    labels = [(i, int(i % 20 < 3)) for i in range(400)]
    docs += [docs[0], (None, "no id"), (500, None), (501, "no label")]
    labels += [(0, 0), (None, 1), (500, 0), (501, None), (502, 1)]
    extra_columns = ", word int, is_toxic int"
    return train_toxicity(
        frame(DOCS + extra_columns + ", toxic int", [(*doc, 1, 1, 1) for doc in docs]),
        frame(LABELS + extra_columns, [(*label, 1, 1) for label in labels]),
    )


def test_only_abusive_words_get_high_weights(model):
    terms = {term for term, weight in model.lexicon.weights.items() if weight > 0.5}
    assert terms == {"loser", "idiot", "disgusting"}


@pytest.mark.parametrize(
    "text, is_toxic",
    [
        ("Only an IDIOT would go there", True),
        ("what an idi0t", True),
        ("what an id*ot", True),
        ("such a l0ser", True),
        ("you are disgustnig", True),
        ('a stray " does not excuse an idiot\nor " so', True),
        ("come closer", False),
        ("a fine idea", False),
        ('The word "idiot" is an insult', False),
        ("A guest wrote «you idiot» on the wall", False),
    ],
)
def test_flags_misspelled_insults_but_not_quotations(model, text, is_toxic):
    assert (model.scores([text])[0] >= THRESHOLD) == is_toxic


def test_learns_rare_variants_from_shared_stem_and_discounts_duplicates(frame):
    insults = [f"nitwit{suffix}" for suffix in ("", "s", "ted", "tery", "tish", "like")]
    toxic = [f"{generate_text(i, 10)} {insult}" for i, insult in enumerate(insults)]
    toxic += [
        f"{generate_text(-1, 10)} bystander nitwit. Copy {copy}" for copy in range(30)
    ]
    texts = [*toxic, *(generate_text(i, 10) for i in range(100, 200))]
    labels = [(i, int(i < len(toxic))) for i in range(len(texts))]
    weights = train_toxicity(
        frame(DOCS, enumerate(texts)), frame(LABELS, labels)
    ).lexicon.weights
    assert {term for term, weight in weights.items() if weight > 0.5} == set(insults)


def test_frequent_benign_word_does_not_suppress_insults_with_same_prefix(frame):
    insults = [
        f"block{suffix}"
        for suffix in ("head", "brain", "skull", "face", "wit", "noggin")
    ]
    toxic = [f"{generate_text(i, 10)} {insult}" for i, insult in enumerate(insults)]
    texts = [*toxic, *(f"{generate_text(i, 10)} block" for i in range(100, 200))]
    labels = [(i, int(i < len(toxic))) for i in range(len(texts))]
    model = train_toxicity(frame(DOCS, enumerate(texts)), frame(LABELS, labels))
    assert {
        term for term, weight in model.lexicon.weights.items() if weight > 0.5
    } == set(insults)
    insult_score, benign_score = model.scores(["what a blockhead", "around the block"])
    assert insult_score > THRESHOLD > benign_score


def test_zero_weight_term_is_not_treated_as_misspelling():
    lexicon = Lexicon(
        {"loser": 1.0, "closer": 0.0}, {"closer": 0.5}
    ).without_idle_terms()
    assert lexicon == Lexicon({"loser": 1.0}, {}, frozenset({"closer"}))


def test_custom_lexicon_works_without_training():
    scores = ToxicityModel(Lexicon({"nitwit": 1.0})).scores(
        ["you nitwitt", "a nitwit", "a wit"]
    )
    assert scores[0] > scores[1] > THRESHOLD > scores[2]


def test_handles_edge_cases_duplicates_and_column_collisions(frame, model):
    long_text = "a calm and pleasant day\n" * 50_000
    clean = [*EDGE_CASE_TEXTS, long_text, "one"]
    toxic = [long_text + " you idiot" * 50, *["loser"] * 2]
    docs = frame(
        "text string, toxicity string", [(text, "old") for text in clean + toxic]
    )
    scores = [row.toxicity for row in with_toxicity(docs, model).collect()]
    assert [score >= THRESHOLD for score in scores] == [
        text in toxic for text in clean + toxic
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert_rows(drop_toxic(docs, model), [(text, "old") for text in clean])
    assert with_toxicity(docs.limit(0), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 1), (2, 0)]])
def test_flags_nothing_when_trained_on_too_few_labels(frame, labels):
    model = train_toxicity(
        frame(DOCS, [(1, "idiot"), (2, "hello")]), frame(LABELS, labels)
    )
    assert max(model.scores(["idiot", ""])) < THRESHOLD


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_query_meets_f1_threshold_on_held_out_labels(spark, data_root, scale):
    data_dir = data_root / scale
    rows = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, str(data_dir)).collect()
    }
    assert len(rows) == pq.read_metadata(data_dir / "documents.parquet").num_rows
    for row in rows.values():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert row.predicted == (row.score >= THRESHOLD)
    labels = pq.read_table(data_dir / "labels.parquet").to_pylist()
    held_out = [label for label in labels if rows[label["doc_id"]].held_out]
    toxic_ids = {label["doc_id"] for label in held_out if label["toxic"]}
    flagged_ids = {
        label["doc_id"] for label in held_out if rows[label["doc_id"]].predicted
    }
    assert (
        2 * len(toxic_ids & flagged_ids) / (len(toxic_ids) + len(flagged_ids)) >= 0.95
    )
