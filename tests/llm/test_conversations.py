"""Conversation repair against a search through all edits, on made-up chat turns."""

import hashlib
from heapq import heappop, heappush
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from kwtally.llm.conversations import conversation_reports, repair_conversations

TURNS = "conv_id long, turn long, role string, text string, fault int"


def cheapest(rows):
    """Cost, edits and result of the cheapest repair, by trying edits in order of cost, then of their letters."""
    seen, faults = set(), []
    for role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("delete" if not bare or (role, text) in seen else "cut" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, edits, at, lines = heappop(heap)
        said = "".join(line[0][:1] for line in lines)
        body = said[1:] if said[:1] == "s" else said
        if at == len(rows) and (not said or body and len(body) % 2 == 0):
            return cost, edits, "\n".join(":".join(line) for line in lines)
        # Alternation makes the last letter and the position all that matters from here on.
        if (at, said[-1:]) in done:
            continue
        done.add((at, said[-1:]))
        follow = "assistant" if said[-1:] == "u" else "user"
        heappush(heap, (cost + 2, edits + "I", at, (*lines, (follow, ""))))
        if at < len(rows):
            role, text = rows[at]
            heappush(heap, (cost + 3, edits + "D", at + 1, lines))
            if faults[at] != "delete":
                more = faults[at] == "cut"
                heappush(heap, (cost + 2 + more, edits + "R", at + 1, (*lines, (follow, text))))
                if role[:1] == follow[0] or role[:1] == "s" and not said:
                    heappush(heap, (cost + more, edits + "K", at + 1, (*lines, (role, text))))


def reports(spark, rows, schema=TURNS):
    repaired = repair_conversations(spark.createDataFrame(rows, schema))
    return {r.conv_id: r for r in conversation_reports(repaired).collect()}


def test_every_short_conversation_gets_the_cheapest_repair(spark):
    turns = [("system", "Be kind."), ("user", "Why?"), ("assistant", "So."), ("assistant", "cut"), ("tool", " ")]
    chats = [chat for n in range(1, 5) for chat in product(turns, repeat=n)]
    rows = [(i, at, *turn, None) for i, chat in enumerate(chats) for at, turn in enumerate(chat)]
    found = reports(spark, rows)
    for number, chat in enumerate(chats):
        cost, edits, text = cheapest(chat)
        report = found[number]
        assert (report.cost, report.audit) == (cost, edits), chat
        assert report.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([1, 2, 3, 4, 5, 6, 7, 8, 13, 0]), max_size=40))
def test_prices_are_the_cost_of_the_edits(kinds):
    from kwtally.llm.conversations import COSTS, TRUNCATED, cheapest_edits

    cost, edits = cheapest_edits(kinds)
    told = "".join(edits)
    assert len(edits) == len(kinds) + 1 and sum(e != "I" for e in told) == len(kinds)
    cut = sum(bool(k & TRUNCATED) for k, e in zip(kinds, edits) if e[-1] != "D")
    assert cost == sum(COSTS[e] for e in told) + cut


def test_faults_gaps_and_odd_rows(spark):
    rows = [
        (1, 5, "user", "Hi.", None), (1, 5, "user", "Hi.", None), (1, 9, None, "Oh.", None), (1, None, "assistant", None, None),
        (2, None, "user", "Hm.", None), (None, 1, "user", "Lost.", None),
    ]
    found = reports(spark, rows)
    assert set(found) == {1, 2}
    assert (found[1].gaps, found[1].blank, found[1].duplicate, found[1].truncated, found[1].illegal) == (3, 1, 1, 0, 2)
    assert (found[2].gaps, found[2].cost, found[2].audit) == (0, 2, "KI")
    assert reports(spark, []) == {}


def test_very_long_conversation(spark):
    turns = [(7, i, ("user", "assistant")[i % 2], f"Line {i}." + "x." * 2000 * (i == 50), None) for i in range(20_001)]
    report = reports(spark, turns)[7]
    assert report.cost == 2 and report.audit == "K" * 20_001 + "I"
