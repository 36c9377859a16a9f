"""Fuzzy-match words against a lexicon by edit distance."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

NO_ENTRY = -1
MASK_CHAR = "*"

_UNKNOWN = -1
_DEAD, _START = 0, 1
_ANY_LETTER = 1


class LexiconEntry(NamedTuple):
    """A term that matches words within edit distance ``edits`` or, if ``stem`` is set, words with such a prefix.

    Only ``maskable`` entries match a spelling containing ``MASK_CHAR``, a single-letter wildcard that costs no edit.
    """

    letters: str
    edits: int = 0
    stem: bool = False
    maskable: bool = False


class FuzzyLexicon:
    """A deterministic automaton that intersects Levenshtein automata with a trie of entries.

    A state is a set of trie nodes, each with its minimum edit distance from the input read so far. States and
    transitions are built lazily and cached in a table, so each letter then costs one array lookup regardless of lexicon
    size. A word matches its closest entry; ties prefer whole words over stems, and then the earlier entry.
    """

    def __init__(self, entries: Sequence[LexiconEntry]) -> None:
        self._entries = entries
        # Symbol 0 represents every letter that appears in no entry.
        alphabet = [
            ord(MASK_CHAR),
            *sorted(
                {ord(letter) for entry in entries for letter in entry.letters}
                - {ord(MASK_CHAR)}
            ),
        ]
        self._symbols = np.zeros(max(alphabet) + 2, np.int32)
        self._symbols[alphabet] = np.arange(len(alphabet)) + _ANY_LETTER
        self._children: list[dict[int, int]] = [{}]
        self._ending: list[list[int]] = [[]]
        self._allowance = [0]
        for entry_id, entry in enumerate(entries):
            self._insert(entry_id, entry)

        self._numbers: dict[tuple, int] = {}
        self._states: list[tuple] = []
        self._moves = np.full((64, len(alphabet) + 1), _UNKNOWN, np.int32)
        self._verdicts = np.zeros((64, 2), np.int32)
        self._number_of([], None, False)
        self._number_of([(0, 0)], None, False)

    def look_up(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching entry index (or ``NO_ENTRY``) and edit distance for each non-empty code point range."""
        final_states = np.full(len(starts), _DEAD)
        word_indices = np.arange(len(starts))
        offsets = starts
        states = np.full(len(starts), _START)
        while len(word_indices):
            states = self._advance(
                states, self._symbols.take(code_points[offsets], mode="clip")
            )
            offsets = offsets + 1
            final_states[word_indices] = states
            active = np.flatnonzero((states != _DEAD) & (offsets < ends))
            word_indices = word_indices[active]
            offsets = offsets[active]
            states = states[active]
            ends = ends[active]
        return self._verdicts[final_states, 0], self._verdicts[final_states, 1]

    def _insert(self, entry_id: int, entry: LexiconEntry) -> None:
        path = [0]
        for symbol in self._symbols[list(map(ord, entry.letters))].tolist():
            if symbol not in self._children[path[-1]]:
                self._children[path[-1]][symbol] = len(self._children)
                self._children.append({})
                self._ending.append([])
                self._allowance.append(0)
            path.append(self._children[path[-1]][symbol])
        self._ending[path[-1]].append(entry_id)
        for node in path:
            self._allowance[node] = max(self._allowance[node], entry.edits)

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        n_symbols = self._moves.shape[1]
        transitions = states.astype(np.int64) * n_symbols + symbols
        for transition in np.unique(
            transitions[self._moves.take(transitions) == _UNKNOWN]
        ).tolist():
            next_state = self._follow(*divmod(transition, n_symbols))
            self._moves.flat[transition] = next_state
        return self._moves.take(transitions)

    def _follow(self, state: int, symbol: int) -> int:
        """Return the next state after consuming ``symbol`` as an insertion, a match or a substitution."""
        positions, best_stem, masked = self._states[state]
        is_wildcard = symbol == _ANY_LETTER
        frontier = [(node, edits + 1) for node, edits in positions]
        for node, edits in positions:
            children = self._children[node].items()
            frontier += [
                (child, edits + (label != symbol and not is_wildcard))
                for label, child in children
            ]
        return self._number_of(frontier, best_stem, masked or is_wildcard)

    def _number_of(
        self,
        frontier: list[tuple[int, int]],
        best_stem: tuple[int, bool, int] | None,
        masked: bool,
    ) -> int:
        """Get or create the state id for these nodes and those reachable by deletions, keeping the best stem match."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._allowance[node] + 1):
                min_edits[node] = edits
                frontier += [
                    (child, edits + 1) for child in self._children[node].values()
                ]
        matches = [
            (edits, self._entries[i].stem, i)
            for node, edits in min_edits.items()
            for i in self._ending[node]
        ]
        matches = [
            match for match in matches if match[0] <= self._entries[match[2]].edits
        ]
        matches = [
            match for match in matches if not masked or self._entries[match[2]].maskable
        ]
        matches += [best_stem] if best_stem else []
        best_stem = min((match for match in matches if match[1]), default=None)
        state = tuple(sorted(min_edits.items())), best_stem, masked and bool(min_edits)
        if state not in self._numbers:
            if len(self._states) == len(self._moves):
                self._moves = np.vstack(
                    [self._moves, np.full_like(self._moves, _UNKNOWN)]
                )
                self._verdicts = np.vstack([self._verdicts, self._verdicts])
            edits, _, entry_id = min(matches, default=(0, False, NO_ENTRY))
            self._verdicts[len(self._states)] = entry_id, edits
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state]
