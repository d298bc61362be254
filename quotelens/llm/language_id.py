"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one voting over linear SVMs trained on hashed character n-grams. An SVM for
two closely related languages is trained on only those two, so its weights focus on the features
that distinguish them. The SVMs are trained independently in parallel; prediction needs no shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.llm.batches import map_texts, text_or_empty
from quotelens.sources.frames import create_small_df

UNDETERMINED = "und"
EXAMPLES_PER_SIDE = 1000

# ISO 639-1 codes of closely related languages. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
}

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 12
_HASH_FACTOR = np.uint32(0x9E3779B1)
_COST, _EPOCHS, _TOLERANCE = 3.0, 40, 1e-2

# Steepness of the sigmoid that maps a margin to a confidence: a margin of 1 gives 0.98.
_SHARPNESS = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Multiclass classifier; ``machines`` holds SVM weights per pair of ``classes``, in order."""

    classes: Sequence[str]
    machines: np.ndarray

    def winner(self, features: np.ndarray) -> tuple[str, float]:
        """Return the class with the most votes and a confidence based on its smallest margin."""
        margins = np.full((len(self.classes),) * 2, np.inf)
        for (a, b), margin in zip(
            combinations(range(len(margins)), 2), self.machines @ features
        ):
            margins[a, b], margins[b, a] = margin, -margin
        votes = (margins > 0).sum(axis=1)
        min_margins = margins.min(axis=1)
        best = max(range(len(votes)), key=lambda i: (votes[i], min_margins[i]))
        return (
            self.classes[best],
            (1 + math.tanh(_SHARPNESS * min_margins[best] / 2)) / 2,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier, plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, text: str) -> tuple[str, str, float]:
        """Return the language, its family and the product of both classifiers' confidences."""
        features = ngram_profile(text)
        if features is None or not self.languages:
            return UNDETERMINED, UNDETERMINED, 0.0
        family, family_confidence = self.families.winner(features)
        language, confidence = self.languages[family].winner(features)
        return language, family, family_confidence * confidence


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``language``, a struct of ``code``, ``family`` and a ``score`` from 0 to 1.

    Prediction uses the full text and no other column. If the text is null or has no letters, or
    the model has no languages, the code is ``und`` and the score is 0. Ties are broken by the
    larger margin, then by the first code. All rows are preserved, including duplicates.
    """
    result_type = "struct<code:string,family:string,score:double>"
    return docs.withColumn(
        "language", map_texts(docs, text_col, model.predict, result_type)
    )


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    families: Mapping[str, Sequence[str]] = FAMILIES,
    examples_per_side: int = EXAMPLES_PER_SIDE,
) -> LanguageModel:
    """Train a model on all languages in ``docs``, skipping rows with a null label or no letters.

    Each SVM is trained on up to roughly ``examples_per_side`` texts per class, sampled by hash.
    A family's quota is split evenly among its languages, and texts are deduplicated within each
    language.
    """
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    ).filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    sample, codes = _sample_per_language(labelled, examples_per_side)

    family_by_code = {
        code: family for family, langs in families.items() for code in langs
    }
    members = defaultdict(list)
    for code in codes:
        members[family_by_code.get(code, code)].append(code)
    class_maps = [
        members,
        *({code: [code] for code in langs} for langs in members.values()),
    ]
    class_pairs = [
        pair for classes in class_maps for pair in combinations(classes.values(), 2)
    ]
    svm_weights = iter(_train_pairwise_svms(sample, class_pairs, examples_per_side))

    classifiers = []
    for classes in class_maps:
        weights = np.array(
            [next(svm_weights) for _ in combinations(classes, 2)], np.float32
        )
        classifiers.append(
            OneVsOneClassifier(list(classes), weights.reshape(-1, 2**_FEATURE_BITS + 1))
        )
    return LanguageModel(classifiers[0], dict(zip(members, classifiers[1:])))


def ngram_profile(text: str) -> np.ndarray | None:
    """Return the square roots of hashed n-gram relative frequencies, plus an intercept term.

    Each run of non-letters is collapsed to one space. Returns ``None`` if the text has no letters.
    """
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    if not is_letter.any():
        return None
    keep_mask = np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
    code_points = np.where(is_letter, code_points, ord(" "))[keep_mask]

    hashes, buckets = np.zeros_like(code_points), []
    for offset in range(min(_MAX_NGRAM_LENGTH, len(code_points))):
        hashes = (
            hashes[: len(code_points) - offset] + code_points[offset:]
        ) * _HASH_FACTOR
        buckets.append(hashes >> (32 - _FEATURE_BITS))
    counts = np.bincount(
        np.concatenate(buckets), minlength=2**_FEATURE_BITS + 1
    ).astype(np.float32)
    counts[-1] = sum(map(len, buckets))
    return np.sqrt(counts / counts[-1])


def _sample_per_language(
    labelled: DataFrame, sample_size: int
) -> tuple[DataFrame, list[str]]:
    """Return a hash-based sample stratified by language, and the sorted language codes.

    Hashes are uniform, so each language's distinct count gives a threshold that retains enough
    texts. The ``turn`` column is a text's row number within its language, in hash order.
    """
    hashed = labelled.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    )
    counts = sorted(
        hashed.select("lang", "draw").distinct().groupBy("lang").count().collect()
    )
    oversample_size = sample_size + 5 * math.sqrt(sample_size) + 25
    fractions = [(lang, oversample_size / n_texts) for lang, n_texts in counts]

    fractions = create_small_df(
        labelled.sparkSession, fractions, "lang string, share double"
    )
    candidates = hashed.join(fractions, "lang").filter(F.col("draw") < F.col("share"))
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    sample = (
        candidates.select("lang", "draw", "text")
        .distinct()
        .withColumn("turn", row_number)
    )
    return sample, [lang for lang, _ in counts]


def _train_pairwise_svms(
    sample: DataFrame,
    class_pairs: Sequence[tuple[list[str], list[str]]],
    examples_per_side: int,
) -> list[list[float]]:
    """Train one SVM per pair of language sets and return the weights; the first set is positive."""
    quotas = [
        (pair_id, code, label, math.ceil(examples_per_side / len(langs)))
        for pair_id, pair in enumerate(class_pairs)
        for label, langs in zip((1, -1), pair)
        for code in langs
    ]
    quotas = create_small_df(
        sample.sparkSession, quotas, "duel int, lang string, sign int, quota int"
    )
    examples = sample.join(quotas, "lang").filter(F.col("turn") <= F.col("quota"))
    svms = examples.groupBy("duel").applyInArrow(
        _fit_svm, "duel int, weights array<float>"
    )
    return [row.weights for row in sorted(svms.collect())]


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Fit a class-balanced hinge-loss SVM by dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by([("draw", "ascending"), ("lang", "ascending")])
    labels = examples["sign"].to_pylist()
    upper_bounds = {y: _COST * len(labels) / (2 * labels.count(y)) for y in set(labels)}
    features = map(ngram_profile, examples["text"].to_pylist())
    rows = [(y * x, upper_bounds[y]) for y, x in zip(labels, features) if x is not None]

    weights = np.zeros(2**_FEATURE_BITS + 1, np.float32)
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        max_delta = 0.0
        for i in rng.permutation(len(rows)):
            row, upper_bound = rows[i]
            # Including the intercept term, every feature vector has a squared norm of 2.
            dual = min(max(duals[i] + (1 - float(row @ weights)) / 2, 0.0), upper_bound)
            if delta := dual - duals[i]:
                weights += delta * row
                duals[i], max_delta = dual, max(max_delta, abs(delta))
        if max_delta < _TOLERANCE:
            break
    return pa.table({"duel": examples["duel"][:1], "weights": [weights]})
