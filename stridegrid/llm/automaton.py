"""Suffix automaton over word sequences, for matching statistics up to a length."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


class SuffixAutomaton:
    """Accepts every run of words of the sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict[Hashable, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, link: int, step: dict[Hashable, int]) -> int:
        self.next.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def add(self, words: Sequence[Hashable]) -> None:
        """Add all runs of one sequence; none spans two sequences."""
        step, link, length = self.next, self.link, self.length
        last = 0
        for word in words:
            known = step[last].get(word)
            if known is not None:
                last = known if length[known] == length[last] + 1 else self._split(last, word, known)
                continue
            new = self._state(length[last] + 1, 0, {})
            at = last
            while at != -1 and word not in step[at]:
                step[at][word] = new
                at = link[at]
            if at != -1:
                known = step[at][word]
                link[new] = known if length[known] == length[at] + 1 else self._split(at, word, known)
            last = new

    def _split(self, at: int, word: Hashable, known: int) -> int:
        """Part the runs that end in ``at`` and then ``word`` from longer ones in the same state."""
        step, link, length = self.next, self.link, self.length
        copy = self._state(length[at] + 1, link[known], dict(step[known]))
        link[known] = copy
        while at != -1 and step[at].get(word) == known:
            step[at][word] = copy
            at = link[at]
        return copy

    def matches(self, words: Sequence[Hashable], window: int) -> list[int]:
        """First words of the windows of ``words`` that occur in an added sequence.

        Streams the words once, keeping the longest run that ends here and occurs; it is cut to
        ``window`` words as soon as a state for shorter runs holds those.
        """
        step, link, length = self.next, self.link, self.length
        found = []
        at = run = 0
        for i, word in enumerate(words):
            while at and word not in step[at]:
                at = link[at]
                run = length[at]
            if word in step[at]:
                at = step[at][word]
                run += 1
            while at and length[link[at]] >= window:
                at = link[at]
                run = length[at]
            if run >= window:
                found.append(i - window + 1)
        return found
