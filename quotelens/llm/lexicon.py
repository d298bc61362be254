"""Weighted lexicon of abusive terms and lexicon-based feature extraction."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from quotelens.llm.levenshtein import LexiconTrie

WINDOW = 4
TYPO_WEIGHT_FACTOR = 0.8
MAX_CACHED_WORDS = 800_000

# Context words that indicate whether a term is directed at someone or only mentioned, in English,
# German, French and Spanish.
SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself dich dir dein deine bist tu toi vous tú eres usted ustedes".split()
)
REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote writes called quoted quotes reported word term insult slur "
    "sagte schrieb nannte wort dit écrit traité mot dijo escribió llamó palabra".split()
)

# Context adjustments added to a term's abuse weight multiplier, which starts at 1.
_ADDRESSED, _REPORTED, _QUOTED = 0.5, -0.5, -1.0

_QUOTE_DELIMITERS = frozenset('"“”„«»\n')

# Words may be obfuscated with symbols, as in "st*pid". Quotation marks and newlines are tokens.
_TOKEN = re.compile(r'\w++(?:[@$*!]\w++)*+|["“”„«»\n]')


def tokenize(text: str) -> list[str]:
    """Split a text into lowercase words, quotation marks and newlines."""
    return _TOKEN.findall(text.lower())


def distinct_words(text: str) -> list[str]:
    """Return the distinct words in a text."""
    return list(set(tokenize(text)) - _QUOTE_DELIMITERS)


@dataclass(frozen=True)
class Lexicon:
    """Lowercase terms with weights from 0 to 1. Ambiguous typos resolve to the first term.

    Each edit multiplies a term's weight by its ``typo_trust`` (default ``TYPO_WEIGHT_FACTOR``).
    ``harmless`` is an allowlist of ordinary words that resemble a term.
    """

    weights: Mapping[str, float]
    typo_trust: Mapping[str, float] = field(default_factory=dict)
    harmless: frozenset[str] = frozenset()

    def without_idle_terms(self) -> Lexicon:
        """Return a copy with zero-weight terms moved to ``harmless`` to skip fuzzy matching."""
        weights = {term: weight for term, weight in self.weights.items() if weight}
        typo_factors = {
            term: factor for term, factor in self.typo_trust.items() if term in weights
        }
        return Lexicon(
            weights, typo_factors, self.harmless.union(self.weights.keys() - weights)
        )


class LexiconScanner:
    """Matches texts against a lexicon, caching results for up to ``max_words`` distinct words."""

    def __init__(self, lexicon: Lexicon, max_words: int = MAX_CACHED_WORDS):
        self._lexicon = lexicon
        self._terms = list(lexicon.weights)
        self._trie = LexiconTrie(self._terms)
        self._max_words = max_words
        self._seen: set[str] = set()
        self._weights: dict[str, float] = {}

    def evidence(self, texts: list[str]) -> Iterator[list[float]]:
        """Yield features per text: log abuse score, log density, max match score, log mentions."""
        tokenized_texts = [tokenize(text) for text in texts]
        self._weigh(set().union(*tokenized_texts))
        relevant_tokens = _QUOTE_DELIMITERS.union(self._weights)
        for tokens in tokenized_texts:
            positions = [
                pos for pos, token in enumerate(tokens) if token in relevant_tokens
            ]
            yield _compute_features(tokens, positions, self._weights)

    def _weigh(self, words: set[str]) -> None:
        if len(self._seen) > self._max_words:
            self._seen, self._weights = set(), {}
        lexicon = self._lexicon
        new_words = {
            word for word in words - self._seen if len(word) <= self._trie.longest_word
        }
        for word, (term_index, edits) in self._trie.match(
            new_words - lexicon.harmless
        ).items():
            term = self._terms[term_index]
            if (
                weight := lexicon.weights[term]
                * lexicon.typo_trust.get(term, TYPO_WEIGHT_FACTOR) ** edits
            ):
                self._weights[word] = weight
        self._seen |= new_words


def _compute_features(
    tokens: list[str], positions: list[int], weights: dict[str, float]
) -> list[float]:
    abuse_score = max_score = mention_score = 0.0
    for pos, is_quoted in _find_term_matches(tokens, positions):
        multiplier = max(1 + _QUOTED * is_quoted + _window_score(tokens, pos), 0)
        weight = weights[tokens[pos]]
        abuse_score += weight * multiplier
        max_score = max(max_score, weight * multiplier)
        mention_score += weight * max(1 - multiplier, 0)
    density = 100 * abuse_score / max(len(tokens), 100)
    return [
        math.log1p(abuse_score),
        math.log1p(density),
        max_score,
        math.log1p(mention_score),
    ]


def _find_term_matches(
    tokens: list[str], positions: list[int]
) -> Iterator[tuple[int, bool]]:
    """Yield ``(position, is_quoted)`` per match. A quote counts only if it closes on its line."""
    in_quote, pending = False, []
    for pos in positions:
        if tokens[pos] not in _QUOTE_DELIMITERS:
            pending.append(pos)
            continue
        is_quote_mark = tokens[pos] != "\n"
        yield from ((match_pos, in_quote and is_quote_mark) for match_pos in pending)
        in_quote, pending = is_quote_mark and not in_quote, []
    yield from ((match_pos, False) for match_pos in pending)


def _window_score(tokens: list[str], pos: int) -> float:
    window = tokens[max(pos - WINDOW, 0) : pos + WINDOW + 1]
    is_addressed, is_reported = (
        not cues.isdisjoint(window)
        for cues in (SECOND_PERSON_WORDS, REPORTED_SPEECH_WORDS)
    )
    return _ADDRESSED * is_addressed + _REPORTED * is_reported
