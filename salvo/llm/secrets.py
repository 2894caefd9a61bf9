"""Find credentials in texts with one pass of one automaton for all rules.

All rules are compiled into a single deterministic automaton whose transition
arrays every task walks byte by byte; a text it never accepts, nearly every text, is done
after that pass.  In the others the same rules, anchored, are walked from each
possible start to settle the exact spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salvo.llm.automaton import Automaton, compile_rules


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``start``, then ``body`` bytes; leftmost, longest and without overlaps.

    A match counts when it has at least ``least`` body bytes.  Shorter ones
    are dropped, but their text is used up all the same.
    """

    kind: str
    start: str
    body: str
    least: int
    ignore_case: bool = False


#: Key and token formats as their issuers publish them.
RULES = (
    Rule(
        "assign",
        """(password|passwd|secret|token|api_?key)["']?\\x20*[:=]\\x20*["']?""",
        "[A-Za-z0-9+/_.=-]",
        6,
        ignore_case=True,
    ),
    Rule("access", "AKIA", "[A-Z0-9]", 16),
    Rule("hex", "", "[0-9a-f]", 24),
    Rule("github", "gh[pousr]_", "[A-Za-z0-9]", 36),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 10),
    Rule("pem", "-----BEGIN ([A-Z]+ )*PRIVATE KEY", "-", 5),
)


class Scanner:
    """The rules' automata, ready to walk texts."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        # Counting the bodies of rules that can start inside each other would
        # multiply states, so only a rule without a start counts here.
        hints = [(r.start + r.body if r.start else f"{r.body}{{{r.least}}}", r.ignore_case) for r in rules]
        self.all_rules = _linked(compile_rules(hints, anywhere=True))
        self.walks = [_Walk(rule) for rule in rules]

    def suspicious(self, text: bytes) -> bool:
        """Whether any rule can match: one step of the common automaton per byte."""
        row = self.all_rules
        for byte in text:
            row = row[byte]
        return row[256]

    def spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """``start, rule, end`` in bytes, sorted."""
        return sorted((start, rule, end) for rule, walk in enumerate(self.walks) for start, end in walk.spans(text))


class _Walk:
    """One rule's automaton, walked from each place where the rule can start."""

    def __init__(self, rule: Rule) -> None:
        automaton = compile_rules([(f"{rule.start}{rule.body}+", rule.ignore_case)], anywhere=False)
        self.moves, self.dead = automaton.moves.tolist(), automaton.dead
        self.matches = [bool(r) for r in automaton.rules]
        opening = bytes(b for b in range(256) if self.moves[0][b] != self.dead)
        self.opening = re.compile(b"[" + re.escape(opening) + b"]")
        self.start = re.compile(rule.start.encode(), re.IGNORECASE if rule.ignore_case else 0)
        self.least = rule.least

    def spans(self, text: bytes) -> Iterator[tuple[int, int]]:
        first = self.opening.search(text)
        while first:
            start, state, end = first.start(), 0, 0
            for place in range(start, len(text)):
                state = self.moves[state][text[place]]
                if state == self.dead:
                    break
                if self.matches[state]:
                    end = place + 1
            if end and end - self.start.match(text, start).end() >= self.least:
                yield start, end
            first = self.opening.search(text, max(end, start + 1))


def _linked(automaton: Automaton) -> list:
    """The start state's row: the next row per byte, then whether the state matches.

    A matching state leads to itself, so the last row tells whether any matched.
    """
    rows: list[list] = [[] for _ in automaton.rules]
    for row, moves, matched in zip(rows, automaton.moves.tolist(), automaton.rules, strict=True):
        row.extend(row if matched else rows[state] for state in moves)
        row.append(bool(matched))
    return rows[0]


_SCANNERS: dict[tuple[Rule, ...], Scanner] = {}


def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    """One scanner per Python worker and set of rules."""
    if rules not in _SCANNERS:
        _SCANNERS[rules] = Scanner(rules)
    return _SCANNERS[rules]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, secrets`` for every document, secrets being its spans by start, then rule order.

    A span is ``kind, start, end`` in code points, end exclusive.  Rules are
    independent: spans of two kinds may overlap.  A NULL or empty text has none,
    and an empty table gives an empty result; other columns are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(rules)
        for batch in batches:
            out = []
            for value in batch.column(1):
                text = value.as_py()
                spans = scanner.spans(text) if scanner.suspicious(text) else []
                if spans and not text.isascii():
                    starts = np.frombuffer(text, np.uint8) & 0xC0 != 0x80
                    place = np.concatenate([[0], np.cumsum(starts)]).tolist()
                    spans = [(place[s], r, place[e]) for s, r, e in spans]
                out.append([{"kind": rules[r].kind, "start": s, "end": e} for s, r, e in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(span))], ["doc_id", "secrets"])

    texts = docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, secrets array<struct<kind string, start bigint, end bigint>>")
