"""One deterministic automaton for many byte patterns, run over thousands of texts side by side.

The patterns become a nondeterministic automaton, subset construction makes it
deterministic, and merging equivalent states makes it small.  What remains are two
arrays: the next state for every state and byte, and the patterns that end in each
state.  Scanning is one array lookup per byte, whatever the number of patterns.
"""

from __future__ import annotations

import re._parser as regex_parser
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

import numpy as np

LANE_BYTES = 512


@dataclass(frozen=True)
class Automaton:
    """``following[state * 256 + byte]`` is the next state, ``ends[state]`` a bit per pattern; state 0 is the start.

    Texts are never cut between two bytes of ``joined``, so that what follows a match in these bytes stays with it.
    """

    following: np.ndarray
    ends: np.ndarray
    joined: np.ndarray

    @cached_property
    def cuts(self) -> np.ndarray:
        return self.breaks()

    def breaks(self) -> np.ndarray:
        """For a byte and the next one, whether a text can be cut between them.

        That holds when the next byte leads to the same state from wherever the first one led as from the start, so that
        no match contains both.  Characters of several bytes stay whole.
        """
        columns, classes = np.unique(self.following.reshape(-1, 256), axis=1, return_inverse=True)
        free = np.stack([(columns[columns[:, k]] == columns[0]).all(0) for k in range(columns.shape[1])])
        free = free[classes.ravel()][:, classes.ravel()]
        free[:, 128:192] = False
        free[np.ix_(self.joined, self.joined)] = False
        return free.ravel()

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretches of the texts with a match: start, end and a bit per pattern found.

        Texts are cut only where no match can cross (see :func:`breaks`), so the stretches can run side by side.
        """
        safe = np.flatnonzero(self.cuts.take(data[:-1].astype(np.int64) << 8 | data[1:])) + 1
        wanted = np.searchsorted(safe, np.arange(0, len(data), LANE_BYTES))
        edges = np.unique(np.concatenate([offsets, safe[wanted[wanted < len(safe)]]]))
        starts, lengths = edges[:-1], np.diff(edges)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        states, found = np.zeros(len(starts), np.int64), np.zeros(len(starts), self.ends.dtype)
        active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths.max(initial=0)), "right")
        for step, n in enumerate(active):
            states = self.following.take((states[:n] << 8) | data.take(starts[:n] + step))
            found[:n] |= self.ends.take(states)
        hit = np.flatnonzero(found)
        return starts[hit], starts[hit] + lengths[hit], found[hit]


class _Builder:
    """Nondeterministic automaton from parsed patterns."""

    def __init__(self) -> None:
        self.free: dict[int, list[int]] = defaultdict(list)
        self.moves: dict[int, list[tuple[np.ndarray, int]]] = defaultdict(list)
        self.size = 1

    def state(self) -> int:
        self.size += 1
        return self.size - 1

    def add(self, tokens, at: int, any_case: bool) -> int:
        """Add the tokens after state ``at``; returns the state in which they end."""
        for token, value in tokens:
            name = str(token)
            if name in ("LITERAL", "IN"):
                allowed, after = _byte_set(name, value, any_case), self.state()
                self.moves[at].append((allowed, after))
                at = after
            elif name == "SUBPATTERN":
                at = self.add(value[3], at, any_case or bool(value[1] & re_ignorecase))
            elif name == "BRANCH":
                after = self.state()
                for option in value[1]:
                    self.free[self.add(option, at, any_case)].append(after)
                at = after
            elif name == "MAX_REPEAT":
                least, most, inner = value
                for _ in range(least):
                    at = self.add(inner, at, any_case)
                if most is regex_parser.MAXREPEAT:
                    loop = self.state()
                    self.free[at].append(loop)
                    self.free[self.add(inner, loop, any_case)].append(loop)
                    at = loop
                else:
                    after = self.state()
                    self.free[at].append(after)
                    for _ in range(most - least):
                        at = self.add(inner, at, any_case)
                        self.free[at].append(after)
                    at = after
            else:
                raise ValueError(f"pattern element {name} is not supported")
        return at

    def closure(self, states) -> frozenset[int]:
        waiting, seen = list(states), set(states)
        while waiting:
            for state in self.free[waiting.pop()]:
                if state not in seen:
                    seen.add(state)
                    waiting.append(state)
        return frozenset(seen)


re_ignorecase = int(regex_parser.SRE_FLAG_IGNORECASE)


def _byte_set(name: str, value, any_case: bool) -> np.ndarray:
    allowed = np.zeros(256, bool)
    for kind, item in [(name, value)] if name == "LITERAL" else [(str(k), v) for k, v in value]:
        if kind == "LITERAL":
            allowed[item] = True
        elif kind == "RANGE":
            allowed[item[0] : item[1] + 1] = True
        else:
            raise ValueError(f"set element {kind} is not supported")
    if any_case:
        either = allowed[65:91] | allowed[97:123]
        allowed[65:91] = allowed[97:123] = either
    return allowed


def compile_patterns(patterns: list[bytes], joined: bytes = b"") -> Automaton:
    """Combine up to 16 patterns of literals, sets, groups, alternatives and repeats."""
    builder, last = _Builder(), {}
    for bit, pattern in enumerate(patterns):
        begin = builder.state()
        builder.free[0].append(begin)
        last[builder.add(regex_parser.parse(pattern), begin, False)] = 1 << bit
    sets = {allowed.tobytes(): allowed for moves in builder.moves.values() for allowed, _ in moves}
    _, example, classes = np.unique(np.stack(list(sets.values())), axis=1, return_index=True, return_inverse=True)
    start = builder.closure([0])
    numbers, rows, waiting = {start: 0}, [], [start]
    for subset in waiting:
        moves = [move for state in subset for move in builder.moves[state]]
        row = []
        for byte in example:
            target = builder.closure({0, *(after for allowed, after in moves if allowed[byte])})
            if target not in numbers:
                numbers[target] = len(numbers)
                waiting.append(target)
            row.append(numbers[target])
        rows.append(row)
    following = np.array(rows)
    ends = np.array([sum({last.get(s, 0) for s in subset}) for subset in waiting], np.uint16)
    return Automaton(*_merged(following, ends, classes.ravel()), np.isin(np.arange(256), list(joined)))


def _merged(following: np.ndarray, ends: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no continuation tells apart, and spread byte classes over all bytes."""
    group = np.unique(ends, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([group, group[following]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    _, first = np.unique(group, return_index=True)
    rank = np.empty(len(first), int)
    rank[np.argsort(first)] = np.arange(len(first))  # the start state stays number 0
    first = np.sort(first)
    return rank[group][following[first]][:, classes].astype(np.int32).ravel(), ends[first]
