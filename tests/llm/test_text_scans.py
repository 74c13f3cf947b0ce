"""Secrets, personal data and token counts against plain forms of the same rules.

All secrets, addresses and numbers below are made up for the tests.
"""

import random
import re

import pytest

from kwtally.llm.personal_data import find_personal_data, known_forms, luhn
from kwtally.llm.secrets import SecretScanner, find_secrets
from kwtally.llm.token_counts import WordTrie, token_counts


def joined(parts, count, seed):
    draw = random.Random(seed)
    return ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(count)]


def test_secrets_equal_plain_patterns():
    rules = (
        (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        ("AKIA[A-Z0-9]+", 0, 18),
        ("[0-9a-f]+", 0, 16),
    )
    parts = ["token", "secret", "PassWd", "api_key", "apikey", "=", ":", " ", '"', "abc", "0123456789abcdef", "é", "AKIA", "AKIAABCDEFGHIJKLMN", "-", "x" * 12]
    scanner = SecretScanner()
    for text in joined(parts, 3000, 1):
        want = [
            (m.start(), i, m.end())
            for i, (pattern, group, least) in enumerate(rules)
            for m in re.finditer(pattern, text, re.ASCII)
            if len(m[group]) >= least
        ]
        assert [s for s in scanner.spans(text) if s[1] < 3] == sorted(want)


def test_many_secrets_in_one_text():
    text = "0123456789abcdef " * 50_000
    assert SecretScanner().spans(text) == [(at, 2, at + 16) for at in range(0, len(text), 17)]


def test_personal_data_equals_plain_patterns():
    rules = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    good = {
        "email": lambda m: True,
        "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 13 <= len(d := re.sub("[ -]", "", m)) <= 19 and luhn(d),
        "phone": lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15,
    }
    parts = ["a", "b.c", "@", "@x.org", ".", "-", " ", "+", "+1 (555) 010-9999", "10.0.0.1", "256", "4111111111111111", "12", "7", "é", "٣", "0000"]
    for text in joined(parts, 5000, 2):
        want = [(k, *m.span()) for k, p in rules.items() for m in re.finditer(p, text) if good[k](m[0])]
        assert known_forms(text) == want


def test_context_finds_unknown_identifiers(spark):
    seeds = [(i, f"Please write to member mail: user{i}@example.org today.") for i in range(20)]
    rest = [(50, "Please write to member mail: user77_at_home today."), (51, "Part number x99887766 is sold out."), (52, None), (53, ""), (54, "Please write to member mail: somebody 12 times.")]
    docs = spark.createDataFrame([*seeds, *rest], "doc_id long, text string").selectExpr("*", "1 as spans")
    rows = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert rows[50].spans == "context:29:43" and rows[50].n_email == 0
    assert [rows[i].spans for i in (51, 52, 53, 54)] == [""] * 4
    assert all(rows[i].n_email == 1 and rows[i].spans.startswith("email:29:") for i in range(20))
    assert find_personal_data(docs.limit(0)).count() == 0


def test_context_finds_names_and_groups(spark):
    context = "Please write to member mail:"
    hidden = ["ann_lee", "annLee", "ann(at)example.org", "ann[at]example", "x7q", "12 345 678", "555-0100"]
    plain = ["today", "Monday,", "him.", "(soon)", "USA"]
    seeds = [(i, f"{context} user{i}@example.org today.") for i in range(40)]
    rest = [(100 + i, f"{context} {word} or call.") for i, word in enumerate(hidden + plain)]
    # Elsewhere the same words say nothing.
    rest += [(200 + i, f"We met the other {word} there.") for i, word in enumerate(hidden)]
    docs = spark.createDataFrame(seeds + rest, "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in find_personal_data(docs).where("doc_id >= 100").collect()}
    start = len(context) + 1
    want = {100 + i: f"context:{start}:{start + len(word)}" for i, word in enumerate(hidden)}
    assert spans == dict.fromkeys(spans, "") | want


def test_secret_rows(spark):
    docs = spark.createDataFrame([(1, 'é token = "abcdefghijkl"'), (1, None), (None, "AKIA" + "A" * 14)], "doc_id long, text string")
    rows = sorted(find_secrets(docs).collect(), key=lambda r: r.spans)
    assert [(r.doc_id, r.n_assign, r.n_access, r.n_hex, r.spans) for r in rows] == [
        (1, 0, 0, 0, ""),
        (None, 0, 1, 0, "access:0:18"),
        (1, 1, 0, 0, "assign:2:23"),
    ]


def plain_tokens(word, pieces, unknown):
    """The best segmentation, by trying every last piece of every prefix."""
    marked = "▁" + word
    best = [(0.0, 0)]
    for end in range(1, len(marked) + 1):
        ways = [(pieces[marked[b:end]] + best[b][0], b) for b in range(end) if marked[b:end] in pieces]
        if ways:
            score, begin = max(ways, key=lambda x: (x[0], -x[1]))
            best.append((score, best[begin][1] + 1))
        else:
            size = len(marked[end - 1].encode())
            best.append((best[-1][0] + size * unknown, best[-1][1] + size))
    return best[-1][1]


@pytest.mark.parametrize("max_nodes", [10, 100_000])
def test_tokens_equal_plain_segmentation(spark, max_nodes):
    draw = random.Random(3)
    pieces = {"".join(draw.choices("▁abc", k=draw.randint(1, 4))): -draw.random() * 9 for _ in range(60)} | {"▁": -9.5}
    trie = WordTrie(pieces, max_nodes)
    words = ["".join(draw.choices("abcdé", k=draw.randint(1, 12))) for _ in range(2000)]
    assert [trie[w] for w in words] == [plain_tokens(w, pieces, trie.unknown) for w in words]
    long = "".join(draw.choices("abcdé", k=3000))
    assert trie[long] == plain_tokens(long, pieces, trie.unknown) and long not in trie
    docs = spark.createDataFrame([(1, " ".join(words)), (2, None), (2, "")], "doc_id long, text string")
    assert [tuple(r) for r in token_counts(docs, pieces).collect()] == [(1, 2000, sum(trie[w] for w in words)), (2, 0, 0), (2, 0, 0)]
