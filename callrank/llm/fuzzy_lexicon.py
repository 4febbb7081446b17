"""Fuzzy-match words against a lexicon within a per-term maximum edit distance.

The Levenshtein automata of all terms are intersected with the lexicon's trie, so common prefixes
are processed once (Schulz and Mihov, 2002). Each state records the trie nodes reachable from the
input so far and their edit distances. States and transitions are built lazily and cached in a
transition table, which advances all words together one character at a time.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from callrank.llm import ragged
from callrank.llm.words import code_points

NO_MATCH = -1
# A term ending in this wildcard is a stem. Any suffix after the stem counts as one edit.
SUFFIX_WILDCARD = "…"

_DEAD, _START = 0, 1
_UNBUILT = -1
# To bound memory, the transition table is cleared and rebuilt once it exceeds this many cells.
_MAX_CELLS = 1 << 23


class FuzzyLexicon:
    """A set of terms, each with a maximum edit distance (insertions, deletions, substitutions)."""

    def __init__(self, max_edits: Mapping[str, int]):
        self.terms = sorted(max_edits)
        self._tolerances = [max_edits[term] for term in self.terms]
        # Symbol 0 represents any character that does not appear in a term.
        alphabet = sorted(set("".join(self.terms)))
        self._symbols = {
            character: symbol for symbol, character in enumerate(alphabet, 1)
        }
        self._children = [{}]
        self._most_edits = [0]
        self._term_at = {}
        for term_id, term in enumerate(self.terms):
            self._insert(term_id, term)
        self._forget()

    def _insert(self, term_id: int, term: str) -> None:
        path = [0]
        for character in term:
            children = self._children[path[-1]]
            path.append(
                children.setdefault(self._symbols[character], len(self._children))
            )
            if path[-1] == len(self._children):
                self._children.append({})
                self._most_edits.append(0)
        for node in path:
            self._most_edits[node] = max(
                self._most_edits[node], self._tolerances[term_id]
            )
        self._term_at[path[-1]] = term_id
        if term.endswith(SUFFIX_WILDCARD):
            self._children[path[-1]] = dict.fromkeys(
                range(len(self._symbols) + 1), path[-1]
            )

    def _forget(self) -> None:
        self._states, self._numbers, self._matches = [], {}, []
        self._table = np.full((2, len(self._symbols) + 1), _UNBUILT, np.int32)
        self._state_of([])
        self._state_of([(0, 0)])

    def _state_of(self, reachable: list[tuple[int, int]]) -> int:
        """Get or create the state id for these (node, edits) pairs, closed under deletions."""
        min_edits = {}
        for node, edits in reachable:
            if edits < min_edits.get(node, self._most_edits[node] + 1):
                min_edits[node] = edits
                if edits < self._most_edits[node]:
                    reachable += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        state = tuple(sorted(min_edits.items()))
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            candidates = [
                (edits, self._term_at[node])
                for node, edits in state
                if node in self._term_at
            ]
            matches = [
                (edits, term)
                for edits, term in candidates
                if edits <= self._tolerances[term]
            ]
            self._matches.append(min(matches, default=(NO_MATCH, NO_MATCH)))
        return self._numbers[state]

    def _follow(self, state: int, symbol: int) -> int:
        reachable = []
        for node, edits in self._states[state]:
            children = self._children[node]
            if symbol in children:
                reachable.append((children[symbol], edits))
            if edits < self._most_edits[node]:
                reachable += [
                    (target, edits + 1) for target in (node, *children.values())
                ]
        return self._state_of(reachable)

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        if len(self._table) < len(self._states):
            pad_width = [(0, len(self._states)), (0, 0)]
            self._table = np.pad(self._table, pad_width, constant_values=_UNBUILT)
        cells = states * self._table.shape[1] + symbols
        table = self._table.reshape(-1)
        for cell in np.unique(cells[table[cells] == _UNBUILT]).tolist():
            table[cell] = self._follow(*divmod(cell, self._table.shape[1]))
        return table[cells]

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the edit distance and index in `terms` of each word's closest matching term.

        Both are `NO_MATCH` if no term is within its edit limit. Ties go to the first term.
        """
        if self._table.size > _MAX_CELLS:
            self._forget()
        char_codes = code_points(ragged.unpack(words)[0])
        symbol_lookup = np.zeros(
            max([char_codes.max(initial=0), *map(ord, self._symbols)]) + 1, np.int32
        )
        symbol_lookup[[ord(character) for character in self._symbols]] = list(
            self._symbols.values()
        )
        offsets = ragged.lengths_to_offsets(pc.utf8_length(words).to_numpy())

        states = np.full(len(words), _START)
        cursors = offsets[:-1].copy()
        active = np.flatnonzero(np.diff(offsets))
        while len(active):
            states[active] = self._step(
                states[active], symbol_lookup[char_codes[cursors[active]]]
            )
            cursors[active] += 1
            has_more = cursors[active] < offsets[active + 1]
            active = active[has_more & (states[active] != _DEAD)]
        return tuple(np.array(self._matches)[states].T)
