"""Fuzzy matching of lexicon terms using a Levenshtein automaton intersected with a trie."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewmart.llm.arrays import find_true_runs
from viewmart.llm.characters import LETTER, classify_code_points
from viewmart.llm.texts import Texts, Words

# A term is allowed one edit for each length threshold it meets.
EDIT_LENGTH_THRESHOLDS = (4, 9)

_DEAD, _START, _UNKNOWN = 0, 1, -1
# Above this many states, the transition cache is cleared and rebuilt on demand.
_MAX_CACHED_STATES = 100_000


def split_words(column: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of Unicode letters and numbers."""
    texts = Texts.of(pc.utf8_lower(column))
    code_points, byte_offsets = texts.characters()
    char_offsets = np.searchsorted(byte_offsets, texts.offsets)
    starts, ends = find_true_runs(
        classify_code_points(code_points) >= LETTER, char_offsets
    )
    return Words(
        texts,
        byte_offsets[starts],
        byte_offsets[ends],
        np.searchsorted(starts, char_offsets),
    )


def allowed_edits(term: str) -> int:
    return sum(len(term) >= threshold for threshold in EDIT_LENGTH_THRESHOLDS)


class Matches(NamedTuple):
    """The index of each word's closest term (-1 if none matches) and the edit distance to it."""

    terms: np.ndarray
    edits: np.ndarray


class FuzzyLexicon:
    """A lazily built DFA that maps each word to its closest term by edit distance.

    A state is the set of trie nodes reachable from the input so far, each with its minimum edit
    count. A branch is pruned once it needs more edits than any term in its subtree allows.
    Transitions are computed on first use and cached in a table, so all words advance together in
    one vectorized lookup. Ties go to the earlier term.
    """

    def __init__(self, terms: Sequence[str]):
        self._letters = np.array(sorted({0, *map(ord, "".join(terms))}))
        self._children: list[dict[int, int]] = [{}]
        self._budgets = [len(EDIT_LENGTH_THRESHOLDS)]
        self._endings: dict[int, tuple[int, int]] = {}
        for term_id, term in enumerate(terms):
            self._insert(term_id, term)
        self._forget()

    def match(self, words: Texts) -> Matches:
        if len(self._states) > _MAX_CACHED_STATES:
            self._forget()
        code_points, byte_offsets = words.characters()
        char_offsets = np.searchsorted(byte_offsets, words.offsets)
        states = np.full(len(char_offsets) - 1, _START)
        cursors = char_offsets[:-1].copy()
        active = np.flatnonzero(cursors < char_offsets[1:])
        while len(active):
            states[active] = self._step(
                states[active], self._symbols(code_points[cursors[active]])
            )
            cursors[active] += 1
            active = active[
                (states[active] != _DEAD) & (cursors[active] < char_offsets[active + 1])
            ]
        return Matches(*self._accepted[states].T)

    def _insert(self, term_id: int, term: str) -> None:
        node = 0
        for symbol in self._symbols(np.array([ord(char) for char in term])).tolist():
            node = self._children[node].setdefault(symbol, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._budgets.append(0)
            self._budgets[node] = max(self._budgets[node], allowed_edits(term))
        self._endings.setdefault(node, (term_id, allowed_edits(term)))

    def _symbols(self, code_points: np.ndarray) -> np.ndarray:
        """Map code points to 1-based alphabet indices, or 0 for characters not in the lexicon."""
        indices = np.searchsorted(self._letters, code_points, side="right") - 1
        return indices * (self._letters[indices] == code_points)

    def _forget(self) -> None:
        self._states: list[tuple[tuple[int, int], ...]] = []
        self._numbers: dict[tuple[tuple[int, int], ...], int] = {}
        self._table = np.full((1, len(self._letters)), _UNKNOWN, np.int32)
        self._accepted = np.zeros((1, 2), np.int32)
        self._state_of([])
        self._state_of([(0, 0)])

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        uncached = self._table[states, symbols] == _UNKNOWN
        for state, symbol in set(
            zip(states[uncached].tolist(), symbols[uncached].tolist())
        ):
            frontier = []
            for node, edits in self._states[state]:
                frontier.append((node, edits + 1))
                for edge_symbol, child in self._children[node].items():
                    frontier.append((child, edits + (edge_symbol != symbol)))
            next_state = self._state_of(frontier)
            self._table[state, symbol] = next_state
        return self._table[states, symbols]

    def _state_of(self, frontier: list[tuple[int, int]]) -> int:
        """Get or create the state for these (node, edits) pairs and those reachable by deletions."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._budgets[node] + 1):
                min_edits[node] = edits
                frontier += [
                    (child, edits + 1) for child in self._children[node].values()
                ]
        state = tuple(sorted(min_edits.items()))
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if state_id == len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
                self._accepted = np.vstack([self._accepted, self._accepted])
            terminals = [
                (min_edits[node], *self._endings[node])
                for node in min_edits.keys() & self._endings
            ]
            edits, term_id, _ = min(
                (entry for entry in terminals if entry[0] <= entry[2]),
                default=(0, -1, 0),
            )
            self._accepted[state_id] = term_id, edits
        return state_id
