"""Finite automata over bytes, compiled from simple regular expressions.

Patterns may hold characters, escapes, ``[...]`` classes, groups with ``|``,
and the repetitions ``? * + {m} {m,} {m,n}``. Several patterns compile into one
deterministic automaton: subset construction follows all of them at once, and
minimisation merges states that no input can tell apart.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

EVERY = None


class Parser:
    """Reads a pattern into nested tuples: set, chain, choice and repeat."""

    def __init__(self, pattern: str):
        self.rest = list(reversed(pattern))

    def peek(self) -> str:
        return self.rest[-1] if self.rest else ""

    def choice(self) -> tuple:
        options = [self.chain()]
        while self.peek() == "|":
            self.rest.pop()
            options.append(self.chain())
        return ("choice", options)

    def chain(self) -> tuple:
        parts = []
        while self.peek() not in ("", "|", ")"):
            parts.append(self.repeat(self.single()))
        return ("chain", parts)

    def single(self) -> tuple:
        character = self.rest.pop()
        if character == "(":
            inside = self.choice()
            self.rest.pop()
            return inside
        return ("set", self.members() if character == "[" else frozenset([self.code(character)]))

    def code(self, character: str) -> int:
        if character != "\\":
            return ord(character)
        character = self.rest.pop()
        if character == "x":
            return int(self.rest.pop() + self.rest.pop(), 16)
        return ord({"n": "\n", "t": "\t", "r": "\r"}.get(character, character))

    def members(self) -> frozenset[int]:
        found: set[int] = set()
        while (character := self.rest.pop()) != "]":
            first = last = self.code(character)
            if self.peek() == "-" and self.rest[-2] != "]":
                self.rest.pop()
                last = self.code(self.rest.pop())
            found.update(range(first, last + 1))
        return frozenset(found)

    def repeat(self, part: tuple) -> tuple:
        simple = {"?": (0, 1), "*": (0, EVERY), "+": (1, EVERY)}
        if self.peek() in simple:
            return ("repeat", part, *simple[self.rest.pop()])
        if self.peek() != "{":
            return part
        self.rest.pop()
        bounds = ""
        while (character := self.rest.pop()) != "}":
            bounds += character
        least, comma, most = bounds.partition(",")
        return ("repeat", part, int(least), int(most) if most else EVERY if comma else int(least))


@dataclass
class Branches:
    """A nondeterministic automaton: steps by byte sets, and steps that read nothing."""

    steps: list[list[tuple[frozenset[int], int]]] = field(default_factory=list)
    free: list[list[int]] = field(default_factory=list)

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, part: tuple, then: int, backward: bool) -> int:
        """The state from which ``part`` leads to ``then``."""
        kind = part[0]
        if kind == "set":
            start = self.state()
            self.steps[start].append((part[1], then))
            return start
        if kind == "choice":
            start = self.state()
            self.free[start] = [self.add(option, then, backward) for option in part[1]]
            return start
        if kind == "chain":
            for one in part[1] if backward else reversed(part[1]):
                then = self.add(one, then, backward)
            return then
        _, one, least, most = part
        if most is EVERY:
            loop = self.state()
            self.free[loop] = [self.add(one, loop, backward), then]
            then = loop
        else:
            for _ in range(most - least):
                option = self.state()
                self.free[option] = [self.add(one, then, backward), then]
                then = option
        for _ in range(least):
            then = self.add(one, then, backward)
        return then

    def closed(self, states: set[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            new = [x for x in self.free[todo.pop()] if x not in found]
            found.update(new)
            todo += new
        return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """``table[state, byte]`` is the next state; ``accepts[state]`` has a bit per pattern.

    Scanning starts in state 0.
    """

    table: np.ndarray
    accepts: np.ndarray

    def rows(self) -> list[list]:
        """The states as lists whose first 256 entries are the next states' lists.

        Entry 256 holds the accepted patterns, and entry 257 whether no input
        leads to a match any more. Following a byte is then a single lookup.
        """
        rows: list[list] = [[] for _ in self.accepts]
        for state, row in enumerate(rows):
            stuck = not self.accepts[state] and bool((self.table[state] == state).all())
            row += [rows[x] for x in self.table[state].tolist()] + [int(self.accepts[state]), stuck]
        return rows


def build(patterns: list[str], backward: bool = False, anywhere: bool = False) -> Automaton:
    """One minimal automaton for all ``patterns``.

    ``backward`` reads from the last byte to the first. With ``anywhere`` a
    match may begin at every byte read, otherwise only at the first.
    """
    graph = Branches()
    ends = [graph.state() for _ in patterns]
    starts = {graph.add(Parser(p).choice(), end, backward) for p, end in zip(patterns, ends)}
    sets = {s for steps in graph.steps for s, _ in steps}
    kinds: dict[tuple, int] = {}
    kind_of = [kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)]
    example = [kind_of.index(k) for k in range(len(kinds))]

    first = graph.closed(starts)
    known, todo, table = {first: 0}, [first], []
    for states in todo:
        row = []
        for byte in example:
            reached = {to for x in states for s, to in graph.steps[x] if byte in s}
            after = graph.closed(reached | starts if anywhere else reached)
            if after not in known:
                known[after] = len(known)
                todo.append(after)
            row.append(known[after])
        table.append(row)
    accepts = np.array([sum(1 << i for i, end in enumerate(ends) if end in states) for states in todo])
    small, accepts = minimal(np.array(table), accepts)
    return Automaton(small[:, kind_of], accepts)


def minimal(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states: split groups until all members go to the same groups."""
    group, count = np.unique(accepts, return_inverse=True)[1], 0
    while group.max() + 1 > count:
        count = group.max() + 1
        group = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
    order = np.unique(group, return_index=True)[1]
    names = np.argsort(np.argsort(order))  # the group of the first state becomes state 0
    keep = np.sort(order)
    return names[group[table[keep]]], accepts[keep]
