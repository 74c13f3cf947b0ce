"""Keyword context, token index, history and report checks, against the plain-Python model."""

import collections
import datetime as dt
import re

import model as M
import pytest
from kwtally.operators import token_index as T
from kwtally.operators.token_index import indexed_keyword_counts
from kwtally.plans import corpus_queries as Q
from kwtally.plans import report_queries as R


def rows(df):
    found = [tuple(r) for r in df.collect()]
    assert found and len(found) == len(set(found))
    return set(found)


def test_missed_forms(spark, sf_small):
    cnt, entities = collections.Counter(), collections.defaultdict(set)
    for _, _, entity, line in M.lines(sf_small):
        for form in map(str.lower, M.tokens(line)):
            for k in M.KEYWORDS:
                if k in form and form != k:
                    cnt[k, form] += 1
                    entities[k, form].add(entity)
    assert rows(Q.missed_keyword_forms(spark, sf_small)) == {(*x, n, len(entities[x])) for x, n in cnt.items()}


def test_neighbours(spark, sf_small):
    times, before, after = collections.Counter(), collections.Counter(), collections.Counter()
    for *_, line in M.lines(sf_small):
        words = [t.lower() for t in M.tokens(line)]
        times.update(words)
        for a, b in zip(words, words[1:]):
            before[b, a] += b in M.KEYWORDS
            after[a, b] += a in M.KEYWORDS
    pairs = +before | +after
    got = {(r.keyword, r.neighbour): r for r in Q.keyword_neighbours(spark, sf_small).collect()}
    assert pairs and set(got) == set(pairs)
    for (k, w), r in got.items():
        n = before[k, w] + after[k, w]
        assert (r.before, r.after) == (before[k, w], after[k, w])
        assert r.lift == pytest.approx(n * times.total() / (2 * times[k] * times[w]))


def test_token_index(spark, sf_small):
    cnt, lines = collections.Counter(), collections.Counter()
    for path, _, entity, line in M.lines(sf_small):
        words = [t.lower() for t in M.tokens(line)]
        cnt.update((w, path, entity) for w in words)
        lines.update((w, path, entity) for w in set(words))
    index = Q.corpus_token_index(spark, sf_small)
    assert rows(index) == {(*k, n, lines[k]) for k, n in cnt.items()}
    assert {(r.entity, r.keyword): r.cnt for r in indexed_keyword_counts(index).collect()} == M.counts(M.lines(sf_small))


def test_token_index_divides_a_larger_corpus_among_more_tasks(spark, workdir, monkeypatch):
    """Made-up lines, some of them twice, in two blocks of each file."""
    monkeypatch.setattr(T, "TASK_BYTES", 400)
    rows = [(f"x/F{i % 3}", (i // 3) * T.BLOCK_BYTES // 50, f"F{i % 3}", f"Word{i} word{i} all") for i in range(300)]
    corpus = spark.createDataFrame([*rows, *rows[:50], ("x/F0", 1, "F0", None)], "path string, offset long, entity string, line string")
    assert T.task_count(corpus) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert T.task_count(corpus.where("false")) == 1
    assert T.token_index(corpus).rdd.getNumPartitions() == T.task_count(corpus)
    T.write_token_index(corpus, f"{workdir}/index")
    index = spark.read.parquet(f"{workdir}/index")
    want = {(f"word{i}", f"x/F{i % 3}", f"F{i % 3}", 2, 1) for i in range(300)} | {("all", f"x/F{i}", f"F{i}", 100, 100) for i in range(3)}
    assert sorted(map(tuple, index.collect())) == sorted(want)


def test_history(spark, sf_small):
    listing = M.table(sf_small, "crawl_files")
    modified = {p: t.date() for p, t in zip(listing.path, listing.modified_at)}
    days = collections.defaultdict(list)
    for line in M.lines(sf_small):
        if line[0] in modified:
            days[modified[line[0]]].append(line)
    total, want = collections.Counter(), set()
    for day in sorted(days):
        new = M.counts(days[day])
        total.update(new)
        want |= {(day, *r) for r in M.top_k(total) if r[0] in {k for _, k in new}}
    assert rows(Q.ranking_history(spark, sf_small)) == want


def test_reports_against_corpus(spark, sf_small):
    reported, keywords = collections.defaultdict(collections.Counter), set()
    for r in M.table(sf_small, "report_lines").drop_duplicates(["path", "offset"]).itertuples():
        found = re.fullmatch(r"([^\t]*):([^\t:]+)\t *([+-]?[0-9]+) *", r.value)
        if found and -(1 << 63) <= int(found[3]) < 1 << 63:
            reported[r.path.rpartition("/")[0]][found[1], found[2]] += int(found[3])
            keywords.add(found[2])
    fresh = M.counts(M.lines(sf_small), keywords)
    want = set()
    for run, keys in reported.items():
        used = {k for _, k in keys}
        same = sum(fresh.get(k) == n for k, n in keys.items())
        gone = sum(k not in fresh for k in keys)
        missing = sum(k[1] in used and k not in keys for k in fresh)
        want.add((run, same, len(keys) - same - gone, gone, missing))
    assert rows(R.report_corpus_check(spark, sf_small)) == want
