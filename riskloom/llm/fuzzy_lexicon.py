"""Fuzzy matching of words against a lexicon within a bounded edit distance.

The lexicon is stored as a trie and intersected with a Levenshtein automaton, so each state is a set of trie nodes with
their edit counts. States are built lazily and cached in a transition table, which advances all words in a batch in one
vectorised step. Most words reach the dead state within a few characters.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

SPACE = ord(" ")
MAX_EDITS = 2
MAX_STATES = 200_000

# Leetspeak substitutions for letters. Symbols are substituted only between two letters.
LOOKALIKE_DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
LOOKALIKE_SYMBOLS = {"@": "a", "$": "s", "!": "i", "*": "*"}

_DEAD, _START, _UNKNOWN = 0, 1, -1

# (trie node, edit count, next symbol required to complete a pending transposition or None)
_Position = tuple[int, int, int | None]


class Term(NamedTuple):
    """A normalised lexicon word, matched as a prefix if ``is_stem`` is set."""

    text: str
    is_stem: bool = False

    @property
    def max_edits(self) -> int:
        """The maximum edit distance allowed. Stems and short words must match exactly to avoid false positives."""
        return (
            0
            if self.is_stem or len(self.text) < 5
            else 1 if len(self.text) < 8 else MAX_EDITS
        )


class CharacterNormalizer:
    """Maps each character to one code point: its normalised lowercase form, or a space for non-word characters."""

    def __init__(self) -> None:
        self._table = np.zeros(0x110000, np.uint32)

    def codes(self, text: str) -> np.ndarray:
        """Return one normalised code point per character of ``text``."""
        raw_codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        codes = self._table[raw_codes]
        if not codes.all():
            uncached = np.unique(raw_codes[codes == 0])
            self._table[uncached] = [
                ord(_normalize_character(chr(code))) for code in uncached.tolist()
            ]
            codes = self._table[raw_codes]
        for symbol, letter in LOOKALIKE_SYMBOLS.items():
            offsets = np.flatnonzero(raw_codes[1:-1] == ord(symbol)) + 1
            codes[
                offsets[(codes[offsets - 1] != SPACE) & (codes[offsets + 1] != SPACE)]
            ] = ord(letter)
        return codes

    def words(self, text: str) -> list[str]:
        """Split ``text`` into normalised words."""
        return decode_code_points(self.codes(text)).split()


def decode_code_points(codes: np.ndarray) -> str:
    """Decode an array of code points into a string."""
    return codes.tobytes().decode("utf-32-le")


def word_bounds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of the words in an array of normalised code points."""
    boundaries = np.flatnonzero(np.diff(codes != SPACE, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def _normalize_character(character: str) -> str:
    if unicodedata.category(character)[0] not in "LMN":
        return " "
    normalized = unicodedata.normalize("NFKC", character).lower()[0]
    return LOOKALIKE_DIGITS.get(normalized, normalized)


class LexiconAutomaton:
    """Matches words to terms. Each insertion, deletion, substitution or adjacent transposition counts as one edit."""

    def __init__(self, terms: Sequence[Term]) -> None:
        self._terms = terms
        letters = sorted({ord(letter) for term in terms for letter in term.text})
        self._alphabet = len(letters) + 1
        self._symbol = np.zeros(0x110000, np.int32)
        self._symbol[letters] = np.arange(1, self._alphabet)
        self._children: list[dict[int, int]] = [{}]
        self._ending: list[list[int]] = [[]]
        self._budget = [MAX_EDITS]
        for term_id, term in enumerate(terms):
            self._insert(term_id, term)
        self._forget_states()

    def match(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a (word index, term index, edit distance) row for each matching word.

        Each word is matched to its closest term, with ties broken by lexicon order.
        """
        if len(self._states) > MAX_STATES:
            self._forget_states()
        final_states = np.zeros(len(starts), np.int32)
        word_ids = np.arange(len(starts))
        offsets = starts
        states = np.full(len(starts), _START, np.int32)
        while len(word_ids):
            states = self._advance(states, self._symbol[codes[offsets]])
            offsets = offsets + 1
            done = offsets == ends
            final_states[word_ids[done]] = states[done]
            active = np.flatnonzero(~done & (states != _DEAD))
            word_ids = word_ids[active]
            offsets = offsets[active]
            states = states[active]
            ends = ends[active]
        candidate_ids = np.flatnonzero(final_states)
        matches = np.column_stack(
            [candidate_ids, self._verdicts[final_states[candidate_ids]]]
        )
        return matches[matches[:, 1] != _UNKNOWN]

    def _insert(self, term_id: int, term: Term) -> None:
        node = 0
        for symbol in self._symbol[list(map(ord, term.text))].tolist():
            if symbol not in self._children[node]:
                self._children[node][symbol] = len(self._children)
                self._children.append({})
                self._ending.append([])
                self._budget.append(0)
            node = self._children[node][symbol]
            self._budget[node] = max(self._budget[node], term.max_edits)
        self._ending[node].append(term_id)

    def _forget_states(self) -> None:
        self._states: list[tuple[frozenset[_Position], int | None]] = []
        self._numbers: dict[tuple[frozenset[_Position], int | None], int] = {}
        self._table = np.full((64, self._alphabet), _UNKNOWN, np.int32)
        self._verdicts = np.full((64, 2), _UNKNOWN, np.int32)
        self._state([], None)
        self._state([(0, 0, None)], None)

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        flat_indices = states * np.intp(self._alphabet) + symbols
        next_states = self._table.take(flat_indices)
        if next_states.min() != _UNKNOWN:
            return next_states
        for flat_index in np.unique(flat_indices[next_states == _UNKNOWN]).tolist():
            state, symbol = divmod(flat_index, self._alphabet)
            positions, stem_id = self._states[state]
            next_state = self._state(
                (
                    next_pos
                    for pos in positions
                    for next_pos in self._moves(pos, symbol)
                ),
                stem_id,
            )
            self._table[state, symbol] = next_state
        return self._table.take(flat_indices)

    def _moves(self, position: _Position, symbol: int) -> Iterable[_Position]:
        node, edits, expected = position
        if expected is not None:
            if symbol == expected:
                yield node, edits, None
            return
        if symbol in self._children[node]:
            yield self._children[node][symbol], edits, None
        if edits < self._budget[node]:
            yield node, edits + 1, None
            for child_symbol, child in self._children[node].items():
                yield child, edits + 1, None
                if symbol in self._children[child]:
                    yield self._children[child][symbol], edits + 1, child_symbol

    def _state(self, positions: Iterable[_Position], stem_id: int | None) -> int:
        """Get or create the state ID for the deletion closure of ``positions`` and any stem already matched."""
        closure, stack = set(), list(positions)
        while stack:
            node, edits, expected = position = stack.pop()
            if edits <= self._budget[node] and position not in closure:
                closure.add(position)
                if expected is None and edits < self._budget[node]:
                    stack += [
                        (child, edits + 1, None)
                        for child in self._children[node].values()
                    ]
        matches = [
            (edits, term_id)
            for node, edits, expected in closure
            if expected is None
            for term_id in self._ending[node]
        ]
        matches = [
            (edits, term_id)
            for edits, term_id in matches
            if edits <= self._terms[term_id].max_edits
        ]
        matches += [] if stem_id is None else [(0, stem_id)]
        state = frozenset(closure), min(
            (term_id for _, term_id in matches if self._terms[term_id].is_stem),
            default=None,
        )
        if state not in self._numbers:
            state_id = self._numbers[state] = len(self._states)
            self._states.append(state)
            if state_id == len(self._table):
                self._table, self._verdicts = (
                    np.vstack([table, np.full_like(table, _UNKNOWN)])
                    for table in (self._table, self._verdicts)
                )
            self._verdicts[state_id] = min(matches, default=(_UNKNOWN, _UNKNOWN))[::-1]
        return self._numbers[state]
