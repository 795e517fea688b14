"""Generalised suffix automaton over word sequences, with matching statistics."""

from __future__ import annotations

import re
from collections.abc import Hashable, Iterable, Iterator, Sequence

# Letters and digits of ASCII and every character beyond it.
_WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def words_of(text: str | None) -> list[str]:
    """Words of a text: A-Z lower-cased, runs of letters, digits and non-ASCII characters."""
    return _WORD.findall(lower_ascii(text)) if text else []


def lower_ascii(text: str) -> str:
    """Lower-case A-Z and leave every other character as it is."""
    return text.lower() if text.isascii() else text.translate(_LOWER)


class SuffixAutomaton:
    """Recognises every run of words that occurs in one of the added sequences.

    State 0 is the empty run.  ``length[s]`` is the longest run of state ``s``; ``link[s]`` holds its
    longest suffix that occurs in more places.
    """

    def __init__(self) -> None:
        self.next: list[dict[Hashable, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, sequence: Iterable[Hashable]) -> None:
        """Add all runs of one sequence."""
        last = 0
        for symbol in sequence:
            last = self._extend(last, symbol)

    def _state(self, length: int, link: int, edges: dict[Hashable, int]) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, parent: int, symbol: Hashable) -> int:
        """The state of the parent's longest run followed by the symbol, split off if need be."""
        target = self.next[parent][symbol]
        if self.length[target] == self.length[parent] + 1:
            return target
        part = self._state(self.length[parent] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = part
        while parent >= 0 and self.next[parent].get(symbol) == target:
            self.next[parent][symbol] = part
            parent = self.link[parent]
        return part

    def _extend(self, last: int, symbol: Hashable) -> int:
        if symbol in self.next[last]:
            return self._split(last, symbol)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and symbol not in self.next[last]:
            self.next[last][symbol] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, symbol)
        return new

    def walk(self, words: Sequence[Hashable], shortest: int = 1) -> Iterator[tuple[int, int, int]]:
        """Matching statistics: (index, state, length) of the longest run ending at each word.

        Only runs of at least ``shortest`` words are given.
        """
        edges, link, length = self.next, self.link, self.length
        state = matched = 0
        here = edges[0]
        for at, word in enumerate(words):
            target = here.get(word)
            if target is None:
                if not state:
                    continue
                while state and target is None:
                    state = link[state]
                    target = edges[state].get(word)
                matched = length[state]
                if target is None:
                    matched, here = 0, edges[0]
                    continue
            state = target
            matched += 1
            here = edges[state]
            if matched >= shortest:
                yield at, state, matched
