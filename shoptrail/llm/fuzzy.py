"""Fuzzy matching of words against lexicon terms.

Each word has a Levenshtein automaton, simulated with one bitset per edit count (Wu and Manber,
1992): bit i is set if the input so far matches the word's first i letters. The automata for a batch
of words traverse the lexicon trie together. A word is pruned from a branch once it has no active
states, so few words get past the first levels.

An edit is an insertion, deletion, substitution or adjacent transposition (Schulz and Mihov, 2002).
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

MAX_WORD_LENGTH = 31
STEM_WILDCARD = "*"


@dataclass
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    terms: list[tuple[int, bool]] = field(default_factory=list)
    most_edits: int = 0


def _advance_states(
    states: np.ndarray, transpositions: np.ndarray, letter_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the states and pending transpositions after consuming one letter.

    ``letter_masks`` holds the letter's positions in each word. A pending transposition is a state
    that becomes active, at the cost of one more edit, if the skipped letter comes next.
    """
    shifted = states << 1
    next_states = shifted & letter_masks
    next_states[1:] |= transpositions & (letter_masks << 1)
    for edits in range(1, len(states)):
        next_states[edits] |= (
            states[edits - 1] | shifted[edits - 1] | (next_states[edits - 1] << 1)
        )
    return next_states, (shifted[:-1] << 1) & letter_masks


class LexiconTrie:
    """A trie of distinct ``terms``, each with a maximum edit distance given by ``edits``.

    A term ending in ``*`` is a stem and matches longer words with that prefix.
    """

    def __init__(self, terms: Sequence[str], edits: Sequence[int]):
        self._edits = list(edits)
        self._letters = sorted(set("".join(terms)))
        self._longest = max(
            (len(t) + e for t, e in zip(terms, edits, strict=True)), default=1
        )
        if self._longest > MAX_WORD_LENGTH:
            raise ValueError(
                f"a term and its edits may come to {MAX_WORD_LENGTH} letters at most"
            )
        self._root = _Node(most_edits=max(edits, default=0))
        for term_id, term in enumerate(terms):
            node = self._root
            for letter in term.removesuffix(STEM_WILDCARD):
                node = node.children.setdefault(letter, _Node())
                node.most_edits = max(node.most_edits, edits[term_id])
            node.terms.append((term_id, term.endswith(STEM_WILDCARD)))

    def _letter_bits(self, words: np.ndarray) -> dict[str, np.ndarray]:
        """Map each lexicon letter to a bitmask of its positions in each word, starting at bit 1."""
        code_points = (
            words.astype(f"U{self._longest}").view(np.uint32).reshape(-1, self._longest)
        )
        alphabet = [ord(letter) for letter in self._letters]
        row_lookup = np.full(max(alphabet, default=0) + 2, len(alphabet))
        row_lookup[alphabet] = np.arange(len(alphabet))
        masks = np.zeros((len(alphabet) + 1, len(words)), np.uint32)
        word_ids = np.arange(len(words))
        for pos in range(self._longest):
            masks[
                row_lookup.take(code_points[:, pos], mode="clip"), word_ids
            ] |= np.uint32(2 << pos)
        return dict(zip(self._letters, masks[:-1], strict=True))

    def nearest(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's nearest term (-1 if none) and the edit distance to it.

        Ties are broken by the lowest term index.
        """
        lengths = np.fromiter(map(len, words), np.uint32, len(words))
        term_ids = np.full(len(words), -1)
        distances = np.full(len(words), MAX_WORD_LENGTH)
        letter_masks = self._letter_bits(words)
        active_ids = np.arange(len(words))
        end_masks = np.uint32(1) << lengths
        initial_states = (
            2 << np.arange(self._root.most_edits + 1, dtype=np.uint32)
        ) - 1
        states = np.repeat(initial_states[:, None], len(active_ids), axis=1)
        stack = [(self._root, active_ids, states, np.zeros_like(states[1:]))]
        while stack:
            node, active_ids, states, transpositions = stack.pop()
            for term_id, is_stem in node.terms:
                accepts = (
                    states[: self._edits[term_id] + 1]
                    & (end_masks[active_ids] - is_stem)
                    > 0
                )
                matched = np.flatnonzero(accepts[-1])
                word_ids = active_ids[matched]
                edits = accepts[:, matched].argmax(axis=0)
                is_better = edits < distances[word_ids] + (term_id < term_ids[word_ids])
                term_ids[word_ids[is_better]], distances[word_ids[is_better]] = (
                    term_id,
                    edits[is_better],
                )
            for letter, child in node.children.items():
                max_edits = child.most_edits
                masks = letter_masks[letter][active_ids]
                next_states, next_transpositions = _advance_states(
                    states[: max_edits + 1], transpositions[:max_edits], masks
                )
                still_active = np.flatnonzero(next_states[-1])
                if len(still_active) == len(active_ids):
                    stack.append((child, active_ids, next_states, next_transpositions))
                elif len(still_active):
                    filtered = (
                        rows.take(still_active, axis=1)
                        for rows in (next_states, next_transpositions)
                    )
                    stack.append((child, active_ids[still_active], *filtered))
        return term_ids, distances
