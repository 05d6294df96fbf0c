"""Suffix automata of reference shards, and matching statistics of texts streamed through them.

An automaton has a state for each class of strings that end at the same places of the shard, and is linear in the shard's
length.  A streamed text moves from state to state by one symbol at a time; what the state stands for is the longest match
that ends there.  Cut down to a given length, equal matches are in equal states.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """An automaton of several sequences of integers."""

    def __init__(self, sequences: Iterable[list[int]] = ()):
        self.step: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            self.add(sequence)

    def _copy(self, state: int, below: int, symbol: int) -> int:
        """Split off the part of ``state`` that one symbol after ``below`` reaches."""
        step, link = self.step, self.link
        copy = len(step)
        step.append(step[state].copy())
        link.append(link[state])
        self.length.append(self.length[below] + 1)
        link[state] = copy
        while below >= 0 and step[below].get(symbol) == state:
            step[below][symbol] = copy
            below = link[below]
        return copy

    def add(self, sequence: list[int]) -> None:
        step, link, length = self.step, self.link, self.length
        last = 0
        for symbol in sequence:
            known = step[last].get(symbol)
            if known is not None:
                last = known if length[known] == length[last] + 1 else self._copy(known, last, symbol)
                continue
            new = len(step)
            step.append({})
            link.append(0)
            length.append(length[last] + 1)
            below = last
            while below >= 0 and symbol not in step[below]:
                step[below][symbol] = new
                below = link[below]
            if below >= 0:
                known = step[below][symbol]
                link[new] = known if length[known] == length[below] + 1 else self._copy(known, below, symbol)
            last = new

    def matches(self, sequence: list[int], most: int) -> Iterator[tuple[int, int]]:
        """After each symbol, the state and length of the longest match that ends there, ``most`` symbols at most."""
        step, link, length = self.step, self.link, self.length
        state, size = 0, 0
        for symbol in sequence:
            while state and symbol not in step[state]:
                state = link[state]
                size = length[state]
            state = step[state].get(symbol, 0)
            size = min(size + 1, most) if state else 0
            while state and length[link[state]] >= most:
                state = link[state]
            yield state, size
