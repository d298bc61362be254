"""Score texts for toxicity with a learned lexicon that accounts for typos and quotations.

Training computes each word's document frequency per label. Words that occur almost exclusively in
toxic texts become terms; a rare word needs less evidence if others with the same stem are abusive.
A logistic regression then maps the ``Lexicon`` features to a probability. Scoring is a single pass
over the texts with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quotelens.llm.batches import map_text_batches, map_texts, cache_per_worker
from quotelens.llm.levenshtein import LexiconTrie
from quotelens.llm.lexicon import (
    TYPO_WEIGHT_FACTOR,
    Lexicon,
    LexiconScanner,
    distinct_words,
)
from quotelens.operators.joins import join_skewed, filter_by_keys
from quotelens.sources.scratch import stage

THRESHOLD = 0.3

# Limits on training sample and model size. Every text is scored regardless of these limits.
MAX_EXAMPLES = 40_000
MAX_TERMS = 5_000
MAX_TERM_LENGTH = 60
HARMLESS_PER_TERM = 100

# Default intercept and feature weights; training regularizes toward these values.
DEFAULT_COEFFICIENTS = (-4.0, 2.0, 2.0, 2.0, 0.0)

# Priors: the odds that a word or stem is abusive and, if so, the toxic fraction of its texts.
_PRIOR_ODDS = 1e-3
_TERM_PURITY = 0.95
_STEM_PURITY = 0.75
_STEM_LENGTH = 5
_MIN_WEIGHT = 0.05
_L2_PENALTY = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A learned or custom lexicon and the logistic regression coefficients for its features."""

    lexicon: Lexicon
    coefficients: Sequence[float] = DEFAULT_COEFFICIENTS

    def scores(self, texts: list[str]) -> list[float]:
        """Return the probability that each text is toxic."""
        features = LexiconScanner(self.lexicon).evidence(texts)
        return _sigmoid(_design_matrix(features) @ self.coefficients).tolist()


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``toxicity``, a score from 0 to 1 based solely on each row's full text.

    A null or empty text scores the same as any text with no matching term. All rows are kept,
    including duplicates.
    """
    return docs.withColumn("toxicity", _toxicity_score(docs, text_col, model))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows whose toxicity is below ``threshold``, unchanged."""
    return docs.filter(_toxicity_score(docs, text_col, model) < threshold)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train a model on ``doc_id, text`` and ``doc_id, toxic`` (0 or 1), ignoring other columns.

    At most ``max_examples`` labels are sampled, by a hash of the id. Null ids and labels are
    skipped. Rows are deduplicated by id, keeping the minimum text; an id is toxic if any of its
    labels is. Texts are deduplicated too. If either class has no examples, the model flags no
    text as toxic.
    """
    examples = stage(
        _sample_training_examples(docs, labels, max_examples), "toxicity-examples"
    )
    counts = _word_counts(examples)
    n_toxic, n_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not n_toxic or not n_clean:
        return ToxicityModel(Lexicon({}))

    base_rate = n_toxic / (n_toxic + n_clean)
    terms = _terms(counts, base_rate, max_terms)
    lexicon = _calibrate_fuzzy_matches(
        {term.word: term.weight for term in terms}, counts, base_rate
    )

    # Compute each training text's features with leave-one-out term weights.
    features_by_label = []
    for label, weight_col in enumerate(("without_clean", "without_toxic")):
        loo_lexicon = replace(
            lexicon, weights={term.word: term[weight_col] for term in terms}
        )
        features = map_text_batches(
            examples,
            "text",
            _make_feature_extractor(examples, loo_lexicon),
            "array<double>",
        )
        rows = examples.filter(F.col("toxic") == label).select(features).collect()
        features_by_label.append(sorted(row[0] for row in rows))
    return ToxicityModel(
        lexicon.without_idle_terms(), _fit_logistic(*features_by_label)
    )


def _make_feature_extractor(
    docs: DataFrame, lexicon: Lexicon
) -> Callable[[list[str]], Iterable[list[float]]]:
    get_scanner = cache_per_worker(docs.sparkSession, partial(LexiconScanner, lexicon))
    return lambda texts: get_scanner().evidence(texts)


def _toxicity_score(docs: DataFrame, text_col: str, model: ToxicityModel) -> Column:
    extract_features = _make_feature_extractor(docs, model.lexicon)
    coefficients = model.coefficients

    def score_batch(texts: list[str]) -> list[float]:
        return _sigmoid(_design_matrix(extract_features(texts)) @ coefficients).tolist()

    return map_text_batches(docs, text_col, score_batch, "double")


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("is_toxic")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("is_toxic").cast("int").alias("toxic"))
    sample = stage(
        labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples), "labels"
    )
    texts = filter_by_keys(docs.select("doc_id", "text"), sample, ["doc_id"])
    min_text = F.min("text").alias("text")
    labelled = (
        join_skewed(texts, sample, ["doc_id"]).groupBy("doc_id", "toxic").agg(min_text)
    )

    # Deduplicate, or a heavily repeated toxic text would turn all its words into terms. Exact
    # duplicates and most near-duplicates share the same minimum sentence hash (MinHash).
    sentences = F.regexp_extract_all("text", F.lit(r"[^.\n]{40,}"), 0)
    min_hash = F.array_min(
        F.transform(sentences, lambda sentence: F.xxhash64(sentence))
    )
    duplicate_groups = labelled.groupBy(
        "toxic", F.coalesce(min_hash, F.xxhash64("text"))
    )
    return duplicate_groups.agg(min_text).select("toxic", "text")


def _word_counts(examples: DataFrame) -> DataFrame:
    """Count ``toxic`` and ``clean`` texts per word, and sum the votes of other words with its stem.

    Each word has one vote, split in proportion to its class counts, so a common harmless word
    cannot outweigh rare insults with the same prefix. Votes are decimals so that their sum does
    not depend on row order.
    """
    word_array = map_texts(examples, "text", distinct_words, "array<string>")
    exploded = examples.withColumn("words", word_array).withColumn(
        "word", F.explode_outer("words")
    )
    counts = exploded.dropna(subset="word").groupBy("word")
    counts = counts.agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    )
    words = stage(counts, "word-counts").withColumn(
        "stem", F.left("word", F.lit(_STEM_LENGTH))
    )

    toxic_vote = (F.col("toxic") / (F.col("toxic") + F.col("clean"))).cast(
        "decimal(7,6)"
    )
    votes = {"stem_toxic": toxic_vote, "stem_clean": 1 - toxic_vote}
    stems = words.groupBy("stem").agg(
        *(F.sum(vote).alias(name) for name, vote in votes.items())
    )
    other_votes = {
        name: (F.col(name) - vote).cast("double") for name, vote in votes.items()
    }
    return stage(
        join_skewed(words, stems, ["stem"]).withColumns(other_votes), "word-counts"
    )


def _toxic_posterior(
    prior_odds: Column, purity: float, base_rate: float, toxic: Column, clean: Column
) -> Column:
    """Return the posterior probability that the toxic rate is ``purity``, not ``base_rate``."""
    purity = max(purity, (1 + base_rate) / 2)
    log_ratio = toxic * math.log(purity / base_rate) + clean * math.log(
        (1 - purity) / (1 - base_rate)
    )
    return 1 / (1 + F.exp(-log_ratio) / prior_odds)


def _terms(counts: DataFrame, base_rate: float, max_terms: int) -> list[Row]:
    """Return the top terms with their ``weight`` and leave-one-out weights.

    Words that would qualify with one fewer clean text come last, with weight 0. Without them,
    clean training examples would show none of the false positives that occur in unseen clean texts.
    """
    stem_votes = F.col("stem_toxic"), F.col("stem_clean")
    stem_prior = _STEM_PURITY * _toxic_posterior(
        F.lit(_PRIOR_ODDS), _STEM_PURITY, base_rate, *stem_votes
    )
    prior_odds = _PRIOR_ODDS + stem_prior / (1 - stem_prior)

    def compute_weight(toxic: Column, clean: Column) -> Column:
        toxic_rate = (toxic + 1) / (toxic + clean + 1)
        weight = toxic_rate * _toxic_posterior(
            prior_odds, _TERM_PURITY, base_rate, toxic, clean
        )
        return F.when(weight >= _MIN_WEIGHT, weight).otherwise(0.0)

    toxic, clean = F.col("toxic"), F.col("clean")
    weighted = counts.filter(F.length("word") <= MAX_TERM_LENGTH).withColumns(
        {
            "weight": compute_weight(toxic, clean),
            "without_toxic": compute_weight(F.greatest(toxic - 1, F.lit(0)), clean),
            "without_clean": compute_weight(toxic, F.greatest(clean - 1, F.lit(0))),
        }
    )
    candidates = weighted.filter((toxic > 0) & (F.col("without_clean") > 0))
    return (
        candidates.orderBy(F.desc("weight"), F.desc("toxic"), "word")
        .limit(max_terms)
        .collect()
    )


def _calibrate_fuzzy_matches(
    weights: dict[str, float], counts: DataFrame, base_rate: float
) -> Lexicon:
    """Estimate the confidence in each term's unseen misspellings from its observed fuzzy matches.

    Matches found in several clean texts are marked harmless. Rare matches serve as a proxy for
    unseen ones.
    """
    terms = list(weights)
    trie = LexiconTrie(terms)

    def match_terms(words: list[str]) -> Iterable[str | None]:
        matches = trie.match(words)
        return map(
            {word: terms[i] for word, (i, edits) in matches.items() if edits}.get, words
        )

    fuzzy_matches = counts.withColumn(
        "term", map_text_batches(counts, "word", match_terms, "string")
    )
    fuzzy_matches = stage(fuzzy_matches, "lookalikes").dropna(subset="term")
    is_harmless = (F.col("clean") > 1) & (F.col("clean") >= F.col("toxic"))
    ranked_harmless = fuzzy_matches.filter(is_harmless).orderBy(F.desc("clean"), "word")
    harmless = ranked_harmless.limit(HARMLESS_PER_TERM * len(terms)).collect()

    toxic_rate = (F.sum("toxic") + TYPO_WEIGHT_FACTOR) / (
        F.sum("toxic") + F.sum("clean") + 1
    )
    confidence = F.greatest((toxic_rate - base_rate) / (1 - base_rate), F.lit(0.0))
    typo_confidence = (
        fuzzy_matches.filter(~is_harmless).groupBy("term").agg(confidence).collect()
    )
    return Lexicon(
        weights, dict(typo_confidence), frozenset(row.word for row in harmless)
    )


def _design_matrix(features: Iterable[list[float]]) -> np.ndarray:
    return np.array([[1.0, *row] for row in features]).reshape(
        -1, len(DEFAULT_COEFFICIENTS)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic(
    clean: list[list[float]], toxic: list[list[float]]
) -> tuple[float, ...]:
    """Fit by Newton's method with clipped steps and L2 regularization toward the defaults."""
    design = _design_matrix(clean + toxic)
    labels = np.repeat([0, 1], [len(clean), len(toxic)])
    coefficients = np.array(DEFAULT_COEFFICIENTS)
    for _ in range(100):
        predicted = _sigmoid(design @ coefficients)
        gradient = design.T @ (predicted - labels) + _L2_PENALTY * (
            coefficients - DEFAULT_COEFFICIENTS
        )
        hessian = design.T * (predicted * (1 - predicted)) @ design
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(gradient)), gradient)
        coefficients -= step / max(np.linalg.norm(step), 1.0)
        if np.linalg.norm(step) < 1e-9:
            break
    return tuple(coefficients.tolist())
