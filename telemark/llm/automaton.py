"""Match words against a lexicon with a Levenshtein automaton over its trie."""

from __future__ import annotations

from typing import NamedTuple


class Term(NamedTuple):
    """A lexicon entry: a whole word, or a stem that any ending may follow."""
    text: str
    stem: bool = False
    edits: int = 0


class Match(NamedTuple):
    term: int
    edits: int


class Automaton:
    """Accepts words within each term's number of edits.

    A state is the set of trie nodes a word may have reached and the edits
    spent on the way.  States and their transitions are made when first met,
    so most words end in the dead state after a few letters.
    """

    def __init__(self, terms: list[Term]):
        self._children: list[dict[str, int]] = [{}]
        self._budget = [0]
        self._ends: list[list[int]] = [[]]
        self._terms = terms
        for number, term in enumerate(terms):
            node = 0
            self._budget[0] = max(self._budget[0], term.edits)
            for letter in term.text:
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                    self._budget.append(0)
                    self._ends.append([])
                node = self._children[node][letter]
                self._budget[node] = max(self._budget[node], term.edits)
            self._ends[node].append(number)
        self._numbers: dict[frozenset, int] = {}
        self._sets: list[frozenset] = []
        self._next: list[dict[str, int]] = []
        self._whole: list[Match | None] = []
        self._stems: list[Match | None] = []
        self._dead = self._state(set())
        self._start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        waiting = list(places)
        while waiting:  # a letter of the term may be missing in the word
            node, spent = waiting.pop()
            for child in self._children[node].values():
                if spent < self._budget[child] and (child, spent + 1) not in places:
                    places.add((child, spent + 1))
                    waiting.append((child, spent + 1))
        key = frozenset(places)
        if key not in self._numbers:
            self._numbers[key] = len(self._sets)
            self._sets.append(key)
            self._next.append({})
            ends = sorted((spent, term) for node, spent in key for term in self._ends[node] if spent <= self._terms[term].edits)
            self._whole.append(next((Match(term, spent) for spent, term in ends), None))
            self._stems.append(next((Match(term, spent) for spent, term in ends if self._terms[term].stem), None))
        return self._numbers[key]

    def _step(self, state: int, letter: str) -> int:
        places = set()
        for node, spent in self._sets[state]:
            for edge, child in self._children[node].items():
                if edge == letter:
                    places.add((child, spent))
                elif spent < self._budget[child]:
                    places.add((child, spent + 1))
            if spent < self._budget[node]:
                places.add((node, spent + 1))
        self._next[state][letter] = found = self._state(places)
        return found

    def match(self, word: str) -> Match | None:
        """The closest term for ``word``, if any is within its edits."""
        state, best = self._start, None
        for letter in word:
            after = self._next[state].get(letter)
            state = self._step(state, letter) if after is None else after
            if state == self._dead:
                return best
            stem = self._stems[state]
            if stem and (best is None or stem.edits < best.edits):
                best = stem
        whole = self._whole[state]
        return whole if whole and (best is None or whole.edits < best.edits) else best
