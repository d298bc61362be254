"""Fuzzy matching of words against a lexicon, using Levenshtein automata intersected with a trie.

An automaton state is a position in the word and an edit count; the intersection adds a trie node.
The traversal is vectorized across many words. It follows matching characters as far as the trie
allows, applies one more edit, and repeats.

Allowing the full edit budget near the root would visit most of the trie. However, if the first
half of a term uses more than half of the edits, the second half must use fewer. A forward and a
reversed trie, each with a reduced budget for its first half, therefore find every match (Mihov
and Schulz, "Fast Approximate Search in Large Dictionaries", 2004).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pandas as pd

from quotelens.llm.batches import lengths_to_offsets

# Minimum term lengths for one and two edits. Shorter terms would give too many false positives.
EDIT_LENGTHS = (4, 9)

_WORDS_PER_TRAVERSAL = 2048

# End-of-word sentinel, outside the range of Unicode code points.
_END = 0x110000
_LETTER_BITS = 21


def allowed_edits(term: str) -> int:
    """Return the maximum Levenshtein distance at which a word matches this term."""
    return sum(len(term) >= min_length for min_length in EDIT_LENGTHS)


class LexiconTrie:
    """Finds the words that are within ``allowed_edits`` of any of the terms."""

    def __init__(self, terms: Sequence[str]):
        self._tries = _Trie(terms, is_reversed=False), _Trie(terms, is_reversed=True)
        self.longest_word = max(
            (len(term) + allowed_edits(term) for term in terms), default=0
        )

    def match(self, words: Iterable[str]) -> dict[str, tuple[int, int]]:
        """Map each matched word to the index and edit distance of its closest term.

        Ties are broken by the lowest term index.
        """
        candidates = (word for word in words if len(word) <= self.longest_word)
        matches = {}
        for batch in batched(candidates, _WORDS_PER_TRAVERSAL):
            hits = sorted(
                {hit for trie in self._tries for hit in trie.walk(batch)}, reverse=True
            )
            matches |= {
                batch[word_idx]: (term_idx, edits) for edits, term_idx, word_idx in hits
            }
        return matches


class _Trie:
    """Array-backed trie rooted at node 0, with a table of allowed edges for each edit count."""

    def __init__(self, terms: Sequence[str], is_reversed: bool):
        self._direction = -1 if is_reversed else 1
        transitions, budgets, terminals = {}, [0], {}
        for term_idx, term in enumerate(terms):
            node, edits = 0, allowed_edits(term)
            midpoint = (len(term) + 1 - is_reversed) // 2
            prefix_edits = (edits - is_reversed) // 2
            for depth, char in enumerate(term[:: self._direction]):
                node = transitions.setdefault(
                    node << _LETTER_BITS | ord(char), len(budgets)
                )
                if node == len(budgets):
                    budgets.append(0)
                budgets[node] = max(
                    budgets[node], prefix_edits if depth < midpoint else edits
                )
            terminals.setdefault(node, (term_idx, edits))

        nodes = np.arange(len(budgets) + 1)
        self._terms, self._term_edits = np.array(
            [terminals.get(n, (-1, -1)) for n in nodes]
        ).T
        keys, children = (
            np.array(sorted(transitions.items()), np.int64).reshape(-1, 2).T
        )
        self._edges = []
        for edits in range(len(EDIT_LENGTHS) + 1):
            is_allowed = np.take(budgets, children) >= edits
            offsets = np.searchsorted(keys[is_allowed], nodes << _LETTER_BITS)
            self._edges.append(
                (pd.Index(keys[is_allowed]), children[is_allowed], offsets)
            )

    def walk(self, words: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield the edit count, term index and word index for every accepting path."""
        ends = lengths_to_offsets([len(word) + 1 for word in words])[1:] - 1
        text = "".join(f"{word[:: self._direction]} " for word in words)
        chars = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        chars[ends] = _END

        positions = np.concatenate([[0], ends[:-1] + 1])
        nodes = np.zeros(len(words), np.int64)
        for edits in range(len(self._edges)):
            if edits:
                positions, nodes = self._edit(chars, positions, nodes, edits)
            positions, nodes = self._follow(chars, positions, nodes, edits)
            terminal_states = np.flatnonzero(self._term_edits[nodes] >= edits)
            accepted = terminal_states[chars[positions[terminal_states]] == _END]
            terms, rows = self._terms[nodes[accepted]], np.searchsorted(
                ends, positions[accepted]
            )
            yield from (
                (edits, term, row) for term, row in zip(terms.tolist(), rows.tolist())
            )

    def _follow(
        self, chars: np.ndarray, positions: np.ndarray, nodes: np.ndarray, edits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the given states and all states reachable from them by matching characters."""
        keys, children, _ = self._edges[edits]
        all_positions, all_nodes = [positions], [nodes]
        while len(positions):
            edges = keys.get_indexer(nodes << _LETTER_BITS | chars[positions])
            matching = np.flatnonzero(edges >= 0)
            positions = positions[matching] + 1
            nodes = children[edges[matching]]
            all_positions.append(positions)
            all_nodes.append(nodes)
        return np.concatenate(all_positions), np.concatenate(all_nodes)

    def _edit(
        self, chars: np.ndarray, positions: np.ndarray, nodes: np.ndarray, edits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the states reached by one insertion, deletion or substitution."""
        _, children, offsets = self._edges[edits]
        next_positions = positions + (chars[positions] != _END)
        n_children = np.diff(offsets)[nodes]
        parents = np.repeat(np.arange(len(nodes)), n_children)
        edges = (offsets[nodes] - lengths_to_offsets(n_children)[:-1])[
            parents
        ] + np.arange(len(parents))
        inserts = np.flatnonzero((n_children > 0) | (self._term_edits[nodes] >= edits))
        return (
            np.concatenate(
                [next_positions[inserts], positions[parents], next_positions[parents]]
            ),
            np.concatenate([nodes[inserts], children[edges], children[edges]]),
        )
