"""Repair of conversations with missing, blank, repeated or cut-off turns, or roles out of turn.

Every way to edit a conversation is a path through a lattice: one column for
each turn, with a node for each role that may have spoken last. Edits are arcs
with whole costs. An auction gives every node its price, the cost of the
cheapest way on from there, and the arcs that the prices leave no slack are
those of the cheapest repairs.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Who spoke last. A sound conversation is empty, or has user and assistant in
# turn from a user to an assistant, after at most one system turn.
START, SYSTEM, USER, ASSISTANT = range(4)
SPEAKS_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
MAY_END = (START, ASSISTANT)
FOLLOW = ("su", "ua", "au")
ROLES = {USER: "user", ASSISTANT: "assistant"}

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_OFF = 1

# A turn as a small number: whose it is, plus marks for what is wrong with it.
SPEAKERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
TRUNCATED, UNUSABLE = 4, 8
WHITE = " \t\n\v\f\r"
ROWS_OUT = 2000

REPAIRED = "conv_id long, turn long, role string, text string, fault string, edit string, new_role string"
FAULTS = ("blank", "duplicate", "truncated")
REPORTS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired_sha256 string"
)

Prices = tuple[int, ...]


def edits_of(turn: int | None, last: int) -> Iterator[tuple[str, int, bool, int]]:
    """``(edit, cost, moves on, who spoke last then)``: the arcs of a node; ``turn`` is None after the last one."""
    yield INSERT, COSTS[INSERT], False, SPEAKS_NEXT[last]
    if turn is None:
        if last in MAY_END:
            yield "", 0, True, last
        return
    yield DELETE, COSTS[DELETE], True, last
    if not turn & UNUSABLE:
        extra, speaker = CUT_OFF * bool(turn & TRUNCATED), turn % 4
        yield REROLE, COSTS[REROLE] + extra, True, SPEAKS_NEXT[last]
        if speaker == SPEAKS_NEXT[last] or (speaker == SYSTEM and last == START):
            yield KEEP, extra, True, speaker


def auction(turn: int | None, after: Prices) -> Prices:
    """Prices of the four nodes of a column; ``after`` are those of the next one.

    A path starts at each node in turn. Where its last node costs less than the
    cheapest way on, the price rises to that and the path steps back; otherwise
    it goes that way. Nodes on a path that reaches a settled node are settled.
    """
    prices, settled = [0] * 4, set()
    for origin in range(4):
        path = [origin]
        while path[-1] not in settled:
            node = path[-1]
            price, on, to = min((c + (after if on else prices)[to], on, to) for _, c, on, to in edits_of(turn, node))
            if prices[node] < price:
                prices[node] = price
                if len(path) > 1:
                    path.pop()
            elif on:
                break
            else:
                path.append(to)
        settled.update(path)
    return tuple(prices)


@lru_cache(maxsize=100_000)
def column(turn: int | None, after: Prices) -> tuple[Prices, int, tuple[tuple[str, int], ...]]:
    """Prices of a column less the lowest, the lowest, and the first of the cheapest edits from each node."""
    prices = auction(turn, after)
    steps = []
    for last in range(4):
        edits, on = "", False
        while not on:
            tight = (
                (edit, on, to)
                for edit, cost, on, to in edits_of(turn, last)
                if prices[last] == cost + (after if on else prices)[to]
            )
            edit, on, last = min(tight)
            edits += edit
        steps.append((edits, last))
    low = min(prices)
    return tuple(p - low for p in prices), low, tuple(steps)


def cheapest_edits(turns: Sequence[int]) -> tuple[int, list[str]]:
    """Cost of the cheapest repair and its edits: for each turn, then for the end, insertions first.

    Of equally cheap repairs, the first in the alphabet is taken. Only the
    differences between the four prices matter for the turn before, so turns
    that are alike with alike prices behind them are settled once.
    """
    prices, low, step = column(None, (0, 0, 0, 0))
    cost, steps = low, [step]
    for turn in reversed(turns):
        prices, low, step = column(turn, prices)
        cost += low
        steps.append(step)
    cost += prices[START]
    last, edits = START, []
    while steps:
        edit, last = steps.pop()[last]
        edits.append(edit)
    return cost, edits


def outline(turns: Iterable[dict]) -> tuple[list[int], list[str | None]]:
    """Each turn as a number, and its first fault, from rows with ``kind`` and ``said``."""
    kinds, faults, seen = [], [], set()
    for turn in turns:
        kind, said = turn["kind"], bytes.fromhex(turn["said"])
        new = said not in seen
        seen.add(said)
        kinds.append(kind if new else kind | UNUSABLE)
        faults.append(
            "blank" if kind & UNUSABLE else "duplicate" if not new else "truncated" if kind & TRUNCATED else None
        )
    return kinds, faults


def repair_conversations(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id, turn, role, text``) with the cheapest edits that make each conversation sound.

    Returns ``conv_id, turn, role, text, fault, edit, new_role`` for every
    turn and every inserted one, in order: conversations lie whole in one
    partition, by ``turn`` with nulls first; equal turns are ordered by role
    and a hash of the text. ``edit`` is K (keep), R (another role), D (delete)
    or I (insert); ``new_role`` is null for deleted turns, and rows that have
    one make up the repaired conversation. ``fault`` is the first of ``blank``,
    ``duplicate`` (role and text as in an earlier turn) and ``truncated`` (no
    ``.``, ``!`` or ``?`` at the end) that applies. Roles are told by their
    first letter.

    Null roles and texts count as one space. Rows with a null ``conv_id`` are
    left out, repeated rows are duplicates, an empty table gives no rows, and
    other columns are ignored.

    A task first reads an outline of a conversation, about 200 bytes a turn,
    and then its texts one by one, so long conversations need little memory.
    """
    bare = F.rtrim("text", F.lit(WHITE))
    speaker = F.left("role", F.lit(1))
    kind = (
        F.coalesce(*(F.when(speaker == s, n) for s, n in SPEAKERS.items()), F.lit(START))
        + F.when(bare == "", UNUSABLE).otherwise(0)
        + F.when(F.right(bare, F.lit(1)).isin(".", "!", "?"), 0).otherwise(TRUNCATED)
    )
    # Every turn comes twice: all outlines of a conversation, then all texts.
    rows = (
        turns.where("conv_id is not null")
        .select(
            F.col("conv_id").cast("long"),
            F.col("turn").cast("long"),
            *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")),
        )
        .withColumns({"kind": kind, "said": F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text"))})
        .withColumn("whole", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("text", F.when(F.col("whole"), F.col("text")))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "whole", F.col("turn").asc_nulls_first(), "role", "said")
    )
    return _by_rows(rows, _repaired, REPAIRED)


def conversation_reports(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`, with what was wrong and what was done.

    ``gaps`` counts the turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` count faults; ``illegal`` counts
    neighbouring turns whose speakers may not follow each other. ``cost`` is
    that of the edits, ``audit`` lists them, and ``repaired_sha256`` is the
    SHA-256 of the repaired turns as lines ``role:text``.

    Takes the rows as they come from the repair, without another shuffle.
    """
    return _by_rows(repaired, _reported, REPORTS)


def _by_rows(df: DataFrame, change: Callable[[Iterator[dict]], Iterator[tuple]], schema: str) -> DataFrame:
    """``change`` applied to the rows of each partition, in order and few at a time."""
    names = [field.split()[0] for field in schema.split(", ")]
    types = [{"long": pa.int64(), "string": pa.string()}[field.split()[1]] for field in schema.split(", ")]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        changed = change(row for batch in batches for row in batch.to_pylist())
        while some := list(islice(changed, ROWS_OUT)):
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*some), types)], names)

    return df.mapInArrow(each, schema)


def _repaired(rows: Iterator[dict]) -> Iterator[tuple]:
    for (conv_id, whole), part in groupby(rows, itemgetter("conv_id", "whole")):
        if not whole:
            kinds, faults = outline(part)
            edits = cheapest_edits(kinds)[1]
            continue
        last = START
        for row, kind, fault, some in zip(chain(part, [{}]), [*kinds, None], [*faults, None], edits):
            for edit in some:
                speaker = kind % 4 if edit == KEEP else SPEAKS_NEXT[last]
                if edit == INSERT:
                    yield conv_id, None, None, "", None, edit, ROLES[speaker]
                else:
                    role = {KEEP: row["role"], REROLE: ROLES.get(speaker), DELETE: None}[edit]
                    yield conv_id, row["turn"], row["role"], row["text"], fault, edit, role
                last = last if edit == DELETE else speaker


def _reported(rows: Iterator[dict]) -> Iterator[tuple]:
    for conv_id, part in groupby(rows, itemgetter("conv_id")):
        counts, cost, audit, digest = Counter(), 0, [], hashlib.sha256()
        first = turn = speaker = None
        numbers, between = 0, b""
        for row in part:
            audit.append(row["edit"])
            cost += COSTS[row["edit"]] + CUT_OFF * (row["fault"] == "truncated" and row["edit"] != DELETE)
            if row["new_role"] is not None:
                digest.update(between + f"{row['new_role']}:{row['text']}".encode())
                between = b"\n"
            if row["edit"] == INSERT:
                continue
            counts[row["fault"]] += 1
            if speaker is not None:
                counts["illegal"] += speaker + row["role"][:1] not in FOLLOW
            speaker = row["role"][:1]
            if row["turn"] is not None and row["turn"] != turn:
                turn = row["turn"]
                first = turn if first is None else first
                numbers += 1
        gaps = turn - first + 1 - numbers if numbers else 0
        yield conv_id, gaps, *(counts[f] for f in FAULTS), counts["illegal"], cost, "".join(audit), digest.hexdigest()
