"""Closer looks at keyword use, compared with plain Python over the stored tables."""

import math
import os
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest

import model
from kwtally.operators.bursts import best_periods
from kwtally.operators.placement import visible_text
from kwtally.operators.versions import changed_lines
from kwtally.plans import corpus_queries, keyword_list_queries, page_queries


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def rows(df):
    found = [tuple(r) for r in df.collect()]
    assert len(set(found)) == len(found)
    return set(found)


def test_phrases(spark, data_dir):
    want = Counter()
    for _, _, entity, line in model.lines(data_dir):
        words = [t.lower() for t in model.tokens(line)]
        for phrase in page_queries.SAMPLE_PHRASES:
            n = phrase.count(" ") + 1
            want[entity, phrase] += sum(" ".join(words[i : i + n]) == phrase for i in range(len(words)))
    assert rows(page_queries.keyword_phrase_counts(spark, data_dir)) == {(*k, n) for k, n in want.items() if n}


def test_shared_lines(spark, data_dir):
    regions, want = defaultdict(set), defaultdict(lambda: [0, 0])
    lines = model.lines(data_dir)
    for _, _, entity, line in lines:
        regions[line].add(re.sub(r"\.(html|txt|gz)$", "", entity))
    for row in lines:
        for (entity, keyword), n in model.counts([row]).items():
            want[entity, keyword][len(regions[row[3]]) > 1] += n
    assert rows(page_queries.shared_line_keyword_counts(spark, data_dir)) == {(*k, *n) for k, n in want.items()}


def test_misspellings(spark, data_dir):
    entries = {k.lower() for k in model.table(data_dir, "keyword_lists").keyword if isinstance(k, str)}
    keywords = {k for k in entries if model.tokens(k) == [k]}
    counts, entities = Counter(), defaultdict(set)
    for _, _, entity, line in model.lines(data_dir):
        for token in model.tokens(line):
            counts[token.lower()] += 1
            entities[token.lower()].add(entity)
    forms = {f for f in counts if f not in keywords and all(unicodedata.category(c)[0] == "L" for c in f)}
    letters = set("".join(keywords | forms))
    want = set()
    for k in (k for k in keywords if len(k) >= 5):
        cut = [(k[:i], k[i:]) for i in range(len(k) + 1)]
        near = {a + b[1:] for a, b in cut if b} | {a + b[1] + b[0] + b[2:] for a, b in cut if len(b) > 1}
        near |= {a + c + rest for a, b in cut for c in letters for rest in (b, b[1:])}
        want |= {(k, f, counts[f], len(entities[f])) for f in near & forms}
    assert rows(page_queries.misspelled_keyword_hits(spark, data_dir)) == want


def test_version_changes(spark, data_dir):
    texts, versions, want = defaultdict(Counter), defaultdict(list), set()
    for path, _, _, line in model.lines(data_dir):
        if line is not None:
            texts[path][line] += 1
    for row in model.table(data_dir, "crawl_files").itertuples():
        if model.entity(row.path)[:1] not in ("_", "."):
            versions[model.entity(row.path)].append((row.modified_at, row.path.encode(), row.path))
    hits = lambda lines: sum(model.counts([("", line)] * n).total() for line, n in lines.items())
    for entity, pages in versions.items():
        pages.sort()
        for (*_, old), (*_, new) in zip(pages, pages[1:]):
            added, removed = texts[new] - texts[old], texts[old] - texts[new]
            kept = (texts[new] & texts[old]).total()
            want.add((entity, new, old, kept, added.total(), removed.total(), hits(added), hits(removed)))
    assert rows(page_queries.page_version_changes(spark, data_dir)) == want


def test_changed_lines_of_odd_rows(spark):
    found = [("a", 0, "x"), ("a", 0, "x"), ("a", 2, "x"), ("a", 4, None), ("b", 0, "x"), ("b", 2, ""), ("b", 3, "Sports")]
    lines = spark.createDataFrame(found + [("unlisted", 0, "x"), (None, 0, "x")], "path string, offset long, line string")
    # b is listed twice, and the second time replaces itself; c has no lines.
    listed = [("e", "a", None), ("e", "b", "a"), ("e", "b", "b"), ("e", "c", "b")]
    changes = changed_lines(lines, spark.createDataFrame(listed, "entity string, path string, previous_path string"))
    assert rows(changes) == {
        ("b", "x", 0, 2, 3), ("b", "", 0, 2, 1), ("b", "Sports", 1, 2, 1),
        ("c", "x", 0, 0, 1), ("c", "", 0, 0, 1), ("c", "Sports", 1, 0, 1),
    }
    assert rows(changed_lines(lines.limit(0), spark.createDataFrame(listed, "entity string, path string, previous_path string"))) == set()


def test_top_tokens(spark, data_dir):
    counts = defaultdict(Counter)
    for _, _, entity, line in model.lines(data_dir):
        counts[entity].update(t.lower() for t in model.tokens(line))
    first = lambda found: sorted(found.items(), key=lambda x: (-x[1], x[0].encode()))[:10]
    want = {(e, i, token, n) for e, found in counts.items() for i, (token, n) in enumerate(first(found), 1)}
    assert rows(corpus_queries.top_tokens_per_entity(spark, data_dir)) == want


def test_keyword_list_ranking(spark, data_dir):
    entries = model.table(data_dir, "keyword_lists")
    lists = {(i, k.lower()) for i, k in zip(entries.list_id, entries.keyword) if isinstance(k, str) and model.tokens(k) == [k]}
    top = defaultdict(list)
    for keyword, rank, entity, n in model.top_k(model.counts(model.lines(data_dir), {k for _, k in lists})):
        top[keyword].append((rank, entity, n))
    want = {(i, k, *row) for i, k in lists for row in top[k]}
    assert rows(keyword_list_queries.keyword_list_ranking(spark, data_dir)) == want


def test_bursts_total_the_most(spark, data_dir):
    scores = [1.0, -0.5, 2.0, -3.0, 0.4, 0.9, -0.1, 1.5]
    choices = [()]
    for n in (1, 2, 3):
        for ends in combinations(range(len(scores) + 1), 2 * n):
            choices.append(tuple((a, b - 1) for a, b in zip(ends[::2], ends[1::2])))
    for cost in (0.1, 0.7, 2.0, 9.0):
        total = lambda runs: sum(sum(scores[a : b + 1]) - cost for a, b in runs)
        assert total(best_periods(scores, cost)) == pytest.approx(max(map(total, choices)))
    days = model.table(data_dir, "crawl_files").set_index("path").modified_at.dt.date
    tokens, hits = Counter(), Counter()
    for path, _, entity, line in model.lines(data_dir):
        if path in days:
            tokens[days[path]] += len(model.tokens(line))
            for (_, keyword), n in model.counts([(entity, line)]).items():
                hits[keyword, days[path]] += n
    order, want = sorted(d for d, n in tokens.items() if n), []
    for k in model.KEYWORDS:
        share = sum(hits[k, d] for d in order) / sum(tokens.values())
        for a, b in best_periods([hits[k, d] * math.log(2) - share * tokens[d] for d in order], math.log(len(order))):
            run = order[a : b + 1]
            want.append((k, run[0], run[-1], sum(hits[k, d] for d in run), round(share * sum(tokens[d] for d in run), 6)))
    found = [(*r[:4], round(r[4], 6)) for r in rows(page_queries.keyword_bursts(spark, data_dir))]
    assert sorted(found) == sorted(want)


def test_visible_text(spark, data_dir):
    cases = {
        "a<b>c</b>d": "a c d", "x <!-- > <p> --> y": "x   y", "<SCRIPT src='x'>if (a<b) the()</Script >z": " z", "a < b <3 c": "a < b <3 c",
        "<scripts>the</scripts>": " the ", "a<!-- open the": "a ", "<style>p{}": " ", "<p the": " ", "&lt;the&gt;": "&lt;the&gt;",
        "<script": " ", "<script>a</scripty>b</script>c": " c",
    }
    df = spark.createDataFrame(list(cases.items()), "html string, want string")
    assert [r.html for r in df.where(visible_text("html") != df.want).collect()] == []
    found = page_queries.visible_keyword_counts(spark, data_dir).collect()
    whole = Counter()
    for page in model.table(data_dir, "pages").itertuples():
        if page.url is not None:
            for (url, keyword), n in model.counts([(page.url, page.html)], page_queries.SAMPLE_KEYWORDS).items():
                whole[url, keyword] += n
    assert {(r.url, r.keyword): r.visible + r.markup for r in found} == whole
    assert any(r.markup for r in found) and any(r.visible for r in found)
