"""One deterministic automaton for many regular expressions over bytes.

Rules are compiled together: each expression becomes a nondeterministic
automaton, subset construction merges them all into one deterministic
automaton, and minimisation merges states that no input tells apart.  What is
left is an array of transitions and, per state, the rules that match there.

The expressions may use literals, ``\\`` escapes of punctuation and ``\\xNN``,
classes ``[...]`` with ranges and ``^``, ``.``, groups, ``|`` and the
repetitions ``? * + {m} {m,} {m,n}``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ALL = frozenset(range(256))


class _Nfa:
    """Thompson's construction; a fragment is a pair of start and end state."""

    def __init__(self) -> None:
        self.empty: list[list[int]] = []
        self.moves: list[list[tuple[frozenset[int], int]]] = []

    def state(self) -> int:
        self.empty.append([])
        self.moves.append([])
        return len(self.empty) - 1

    def build(self, tree: tuple) -> tuple[int, int]:
        start, end = self.state(), self.state()
        kind = tree[0]
        if kind == "class":
            self.moves[start].append((tree[1], end))
        elif kind == "sequence":
            at = start
            for part in tree[1]:
                first, last = self.build(part)
                self.empty[at].append(first)
                at = last
            self.empty[at].append(end)
        elif kind == "either":
            for part in tree[1]:
                first, last = self.build(part)
                self.empty[start].append(first)
                self.empty[last].append(end)
        else:
            _, part, least, most = tree
            at = start
            for i in range(max(least, 1 if most is None else most)):
                first, last = self.build(part)
                if i >= least:
                    self.empty[at].append(end)
                self.empty[at].append(first)
                at = last
                if most is None and i + 1 >= least:
                    self.empty[last].append(first)
            self.empty[at].append(end)
        return start, end

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for nxt in self.empty[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        return frozenset(seen)


class _Parser:
    def __init__(self, pattern: str, ignore_case: bool) -> None:
        self.text, self.at, self.ignore_case = pattern, 0, ignore_case

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def either(self) -> tuple:
        options = [self.sequence()]
        while self.peek() == "|":
            self.take()
            options.append(self.sequence())
        return options[0] if len(options) == 1 else ("either", options)

    def sequence(self) -> tuple:
        parts = []
        while self.peek() not in ("", "|", ")"):
            parts.append(self.repeated(self.single()))
        return ("sequence", parts)

    def single(self) -> tuple:
        c = self.take()
        if c == "(":
            inner = self.either()
            if self.peek() != ")":
                raise ValueError(f"unclosed group in {self.text!r}")
            self.take()
            return inner
        if c == "[":
            return ("class", self.members())
        if c == ".":
            return ("class", _ALL - {10})
        return ("class", self.folded({self.byte(c)}))

    def byte(self, c: str) -> int:
        if c == "\\":
            c = self.take()
            if c == "x":
                self.at += 2
                return int(self.text[self.at - 2 : self.at], 16)
            if c.isalnum():
                raise ValueError(f"unknown escape \\{c} in {self.text!r}")
        return ord(c)

    def members(self) -> frozenset[int]:
        other = self.peek() == "^"
        if other:
            self.take()
        found: set[int] = set()
        while self.peek() != "]" or not found:
            low = high = self.byte(self.take())
            if self.peek() == "-" and self.text[self.at + 1 : self.at + 2] != "]":
                self.take()
                high = self.byte(self.take())
            found.update(range(low, high + 1))
        self.take()
        return _ALL - self.folded(found) if other else self.folded(found)

    def folded(self, members: set[int]) -> frozenset[int]:
        if self.ignore_case:
            members = members | {ord(chr(b).swapcase()) for b in members if b < 128}
        return frozenset(members)

    def repeated(self, part: tuple) -> tuple:
        while self.peek() and self.peek() in "?*+{":
            c = self.take()
            if c == "{":
                end = self.text.index("}", self.at)
                least, _, most = self.text[self.at : end].partition(",")
                comma = "," in self.text[self.at : end]
                self.at = end + 1
                low, high = int(least), (int(most) if most else None) if comma else int(least)
            else:
                low, high = {"?": (0, 1), "*": (0, None), "+": (1, None)}[c]
            part = ("repeat", part, low, high)
        return part


@dataclass(frozen=True)
class Automaton:
    """``moves[state, byte]`` is the next state, ``rules[state]`` the rules matching there.

    State 0 is the start, and state ``dead`` matches nothing any more.
    """

    moves: np.ndarray
    rules: tuple[frozenset[int], ...]
    dead: int


def compile_rules(patterns: list[tuple[str, bool]], *, anywhere: bool) -> Automaton:
    """Compile ``(pattern, ignore_case)`` rules into one minimal automaton.

    With ``anywhere`` a rule may start at any byte read so far, else only at
    the first.
    """
    nfa = _Nfa()
    start, ends = nfa.state(), {}
    for rule, (pattern, ignore_case) in enumerate(patterns):
        parser = _Parser(pattern, ignore_case)
        first, last = nfa.build(parser.either())
        if parser.at != len(pattern):
            raise ValueError(f"unexpected {parser.peek()!r} in {pattern!r}")
        nfa.empty[start].append(first)
        ends[last] = rule

    opening = nfa.closure({start})
    numbers, subsets, rows = {opening: 0}, [opening], []
    for subset in subsets:
        targets: list[set[int]] = [set() for _ in range(256)]
        for state in subset:
            for members, nxt in nfa.moves[state]:
                for b in members:
                    targets[b].add(nxt)
        row, known = [], {}
        for target in map(frozenset, targets):
            if target not in known:
                full = nfa.closure(set(target)) | (opening if anywhere else frozenset())
                if full not in numbers:
                    numbers[full] = len(subsets)
                    subsets.append(full)
                known[target] = numbers[full]
            row.append(known[target])
        rows.append(row)
    moves = np.array(rows, dtype=np.int32)
    rules = [frozenset(ends[s] for s in subset if s in ends) for subset in subsets]
    return _minimal(moves, rules)


def _minimal(moves: np.ndarray, rules: list[frozenset[int]]) -> Automaton:
    """Merge equivalent states: split classes by where their bytes lead until none splits."""
    kinds = {r: i for i, r in enumerate(dict.fromkeys(rules))}
    group = np.array([kinds[r] for r in rules])
    while True:
        _, first, finer = np.unique(
            np.column_stack([group, group[moves]]), axis=0, return_index=True, return_inverse=True
        )
        finer = finer.reshape(-1)
        if len(first) == group.max() + 1:
            break
        group = finer
    order = np.argsort(first)
    order = np.concatenate([[finer[0]], order[order != finer[0]]])
    number = np.empty(len(order), dtype=np.int32)
    number[order] = np.arange(len(order))
    states = first[order]
    merged = number[finer[moves[states]]].astype(np.int32)
    kept = tuple(rules[s] for s in states)
    stuck = [s for s in range(len(kept)) if not kept[s] and (merged[s] == s).all()]
    return Automaton(merged, kept, stuck[0] if stuck else -1)
