"""Secrets in texts, found by one automaton for all rules."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwtally.llm.automaton import Automaton


def any_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)


SECRET_NAMES = "|".join(map(any_case, ("password", "passwd", "secret", "token", "api_key", "apikey")))
# Kind, pattern, and the least length of the match or, if it has one, of the group "value".
# Hexadecimal strings have theirs in the pattern: any text is full of shorter ones.
RULES = (
    ("assign", rf"""(?:{SECRET_NAMES})["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""", 12),
    ("access", "AKIA[A-Z0-9]+", 18),
    ("hex", "[0-9a-f]{16,}", 16),
    ("github", "gh[opsur]_[A-Za-z0-9]+", 24),
    ("slack", "xox[abeprs]-[A-Za-z0-9-]+", 15),
    ("key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 0),
)
BASE_KINDS = ("assign", "access", "hex")


class SecretScanner:
    """All rules compiled together, to read a text once."""

    def __init__(self, rules=RULES):
        self.rules = [(kind, re.compile(pattern.encode()), least) for kind, pattern, least in rules]
        self.forward = Automaton([p for _, p, _ in rules], anywhere=True)
        self.backward = [Automaton([p], backward=True) for _, p, _ in rules]

    def spans(self, text: str | None) -> list[tuple[int, int, int]]:
        """``(start, rule number, end)`` in characters, ordered; end exclusive.

        For each rule these are the leftmost matches that don't overlap, each
        as long as possible. Too short ones are left out after they have been
        passed over.
        """
        data = (text or "").encode()
        table, state, accepting = self.forward.table, self.forward.start, self.forward.accepting
        ends: list[list[int]] = [[] for _ in self.rules]
        for at, byte in enumerate(data, 1):
            state = table[state + byte]
            if state >= accepting:
                for rule in self.forward.ends[state]:
                    if ends[rule] and ends[rule][-1] == at - 1:
                        ends[rule][-1] = at
                    else:
                        ends[rule].append(at)
        found = []
        for rule, (_, pattern, least) in enumerate(self.rules):
            passed = 0
            for end in ends[rule]:
                start = self.start_of(rule, data, end, passed)
                if start is None:
                    continue
                passed = end
                value = pattern.fullmatch(data, start, end)
                if len(value["value"] if "value" in pattern.groupindex else value[0]) >= least:
                    found.append((start, rule, end))
        return in_characters(data, sorted(found))

    def start_of(self, rule: int, data: bytes, end: int, passed: int) -> int | None:
        """Where the longest match of ``rule`` that ends at ``end`` begins, at ``passed`` or later."""
        reader, found = self.backward[rule], None
        table, state = reader.table, reader.start
        for at in range(end - 1, passed - 1, -1):
            state = table[state + data[at]]
            if state in reader.ends:
                found = at
            elif not state:
                break
        return found


def in_characters(data: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of UTF-8 bytes as spans of characters."""
    places, at, count = {}, 0, 0
    for place in sorted({x for start, _, end in spans for x in (start, end)}):
        count += len(data[at:place].decode())
        places[place], at = count, place
    return [(places[start], rule, places[end]) for start, rule, end in spans]


def find_secrets(docs: DataFrame, rules=RULES) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` for every document.

    ``spans`` lists ``kind:start:end`` in characters, end exclusive, ordered by
    start and then by rule; ``base_sha256`` is the SHA-256 of the same list for
    assignments, access keys and hexadecimal strings only, and the counts are
    theirs. Other rules find further kinds of keys.

    Null texts count as empty. Every row is read for itself, also when
    ``doc_id`` is null or repeated; an empty table gives no rows. Other columns
    are ignored.
    """
    scanner = SecretScanner(rules)
    kinds = [kind for kind, _, _ in rules]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                spans = [(kinds[r], f"{kinds[r]}:{a}:{b}") for a, r, b in scanner.spans(text.as_py())]
                base = [(k, s) for k, s in spans if k in BASE_KINDS]
                counts = [sum(k == kind for k, _ in base) for kind in BASE_KINDS]
                digest = hashlib.sha256(",".join(s for _, s in base).encode()).hexdigest()
                rows.append((*counts, digest, ",".join(s for _, s in spans)))
            columns = [[r[i] for r in rows] for i in range(5)]
            types = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.record_batch(
                [batch.column(0), *map(pa.array, columns, types)],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )
