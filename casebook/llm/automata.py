"""Probabilistic automata inferred from example strings by merging compatible prefix-tree states."""

from __future__ import annotations

from collections.abc import Iterable
from math import inf, log, log2, sqrt


class FormatAutomaton:
    """A deterministic automaton with a probability for every symbol and for the end in each state.

    The examples' prefix tree is folded state by state (the ALERGIA method):
    two states merge if the shares of their symbols and ends, and those of all
    states below, differ no more than chance allows at level ``alpha``.
    """

    def __init__(self, examples: Iterable[str], alpha: float = 0.05):
        self._ends = [0]
        self._next: list[dict[str, int]] = [{}]
        self._passes: list[dict[str, int]] = [{}]
        for example in examples:
            self._add(example)
        self._bound = sqrt(0.5 * log(2 / alpha))
        self._fold()

    def likelihood(self, text: str) -> float:
        """Mean log2 probability per symbol, the end included; minus infinity for what no example allows."""
        state, total = 0, 0.0
        for symbol in text:
            passes = self._passes[state].get(symbol)
            if not passes:
                return -inf
            total += log2(passes / self._arrivals(state))
            state = self._next[state][symbol]
        ends = self._ends[state]
        return (total + log2(ends / self._arrivals(state))) / (len(text) + 1) if ends else -inf

    def longest(self, text: str, start: int, stops: set[int], least: float) -> int:
        """The last of ``stops`` up to which the text from ``start`` has a likelihood of at least ``least``, or 0."""
        state, total, found = 0, 0.0, 0
        for i in range(start, len(text)):
            passes = self._passes[state].get(text[i])
            if not passes:
                break
            total += log2(passes / self._arrivals(state))
            state = self._next[state][text[i]]
            ends = self._ends[state]
            if ends and i + 1 in stops and (total + log2(ends / self._arrivals(state))) / (i + 2 - start) >= least:
                found = i + 1
        return found

    @property
    def states(self) -> int:
        """Number of states that can be reached."""
        return len(self._reachable())

    def _add(self, example: str) -> None:
        state = 0
        for symbol in example:
            if symbol not in self._next[state]:
                self._next[state][symbol] = len(self._ends)
                self._ends.append(0)
                self._next.append({})
                self._passes.append({})
            self._passes[state][symbol] = self._passes[state].get(symbol, 0) + 1
            state = self._next[state][symbol]
        self._ends[state] += 1

    def _arrivals(self, state: int) -> int:
        return self._ends[state] + sum(self._passes[state].values())

    def _reachable(self) -> set[int]:
        seen, stack = {0}, [0]
        while stack:
            new = set(self._next[stack.pop()].values()) - seen
            seen |= new
            stack += new
        return seen

    def _fold(self) -> None:
        settled = [0]
        while open_edges := [
            (state, symbol, target)
            for state in settled
            for symbol, target in self._next[state].items()
            if target not in settled
        ]:
            state, symbol, target = min(open_edges, key=lambda edge: edge[2])
            for candidate in settled:
                if self._compatible(candidate, target):
                    self._next[state][symbol] = candidate
                    self._merge(candidate, target)
                    break
            else:
                settled.append(target)

    def _compatible(self, a: int, b: int) -> bool:
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            n, m = self._arrivals(a), self._arrivals(b)
            if not n or not m:
                continue
            allowed = self._bound * (1 / sqrt(n) + 1 / sqrt(m))
            if abs(self._ends[a] / n - self._ends[b] / m) > allowed:
                return False
            for symbol in self._passes[a].keys() | self._passes[b].keys():
                if abs(self._passes[a].get(symbol, 0) / n - self._passes[b].get(symbol, 0) / m) > allowed:
                    return False
                if symbol in self._next[a] and symbol in self._next[b]:
                    stack.append((self._next[a][symbol], self._next[b][symbol]))
        return True

    def _merge(self, into: int, tree: int) -> None:
        stack = [(into, tree)]
        while stack:
            into, tree = stack.pop()
            self._ends[into] += self._ends[tree]
            for symbol, target in self._next[tree].items():
                self._passes[into][symbol] = self._passes[into].get(symbol, 0) + self._passes[tree][symbol]
                if symbol in self._next[into]:
                    stack.append((self._next[into][symbol], target))
                else:
                    self._next[into][symbol] = target
