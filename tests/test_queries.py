"""Queries over the stored tables against the plain-Python model."""

import collections
import math
import os

import pytest

import model as M
from kwtally.plans import corpus_queries as Q
from kwtally.plans import keyword_list_queries as KL
from kwtally.plans import report_queries as RQ
from kwtally.plans import table_queries as TQ

SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SETS)
def tables(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, M.lines(d)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def same(got, want):
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_keyword_counts_and_totals(spark, tables):
    d, lines = tables
    found = M.counts(lines)
    same(rows(Q.keyword_counts(spark, d)), [(e, k, n) for (e, k), n in found.items()])
    totals = collections.Counter()
    for (_, k), n in found.items():
        totals[k] += n
    same(rows(Q.keyword_totals(spark, d)), list(totals.items()))


def test_keyword_filter(spark, tables):
    d, lines = tables
    want = []
    for p, o, e, line in lines:
        per = collections.Counter(t.lower() for t in M.tokens(line) if t.lower() in M.KEYWORDS)
        want += [(p, o, e, k, n) for k, n in per.items()]
    same(rows(Q.keyword_filter(spark, d)), want)


def test_token_frequencies(spark, tables):
    d, lines = tables
    raw = collections.Counter(t for *_, line in lines for t in M.tokens(line))
    same(rows(Q.tokenize(spark, d)), list(raw.items()))
    low = collections.Counter(t.lower() for *_, line in lines for t in M.tokens(line))
    same(rows(Q.lowercase_tokens(spark, d)), list(low.items()))
    total = sum(low.values())
    same(rows(Q.heavy_hitter_tokens(spark, d)), [(t, n) for t, n in low.items() if n * 1000 > total])


def test_rankings(spark, tables):
    d, lines = tables
    found = M.counts(lines)
    same(rows(Q.top_k_per_keyword(spark, d)), M.top_k(found))
    ordered = sorted(found.items(), key=lambda kv: (kv[0][0].encode(), kv[0][1].encode()))
    same(rows(Q.sort_counts(spark, d)), [(i + 1, e, k, n) for i, ((e, k), n) in enumerate(ordered)])
    within = M.top_k(found, k=10**9)
    same(rows(Q.sort_within_keyword(spark, d)), within)
    ties = [(k, 1 + sum(1 for (_, k2), m in found.items() if k2 == k and m > n), e, n) for (e, k), n in found.items()]
    same(rows(Q.top_k_with_ties(spark, d)), [t for t in ties if t[1] <= 3])


def test_top_k_is_prefix_of_next(spark, tables):
    from kwtally.operators.ranking import top_k_per_keyword

    d, _ = tables
    counts = Q.counts(spark, d)
    three, four = set(rows(top_k_per_keyword(counts, 3))), set(rows(top_k_per_keyword(counts, 4)))
    assert three == {r for r in four if r[1] <= 3}


def test_entity_tables(spark, tables):
    d, lines = tables
    files, n = collections.defaultdict(set), collections.Counter()
    vocab, total = collections.defaultdict(set), collections.Counter()
    for p, _, e, line in lines:
        files[e].add(p)
        n[e] += 1
        for t in M.tokens(line):
            vocab[e].add(t.lower())
            total[e] += 1
    same(rows(Q.entity_from_filename(spark, d)), [(e, len(files[e]), n[e]) for e in files])
    same(rows(Q.distinct_tokens_per_entity(spark, d)), [(e, total[e], len(vocab[e])) for e in vocab])
    approx = dict(rows(Q.approx_distinct_tokens_per_entity(spark, d)))
    errors = sorted(abs(approx[e] - len(vocab[e])) / len(vocab[e]) for e in vocab)
    assert set(approx) == set(vocab)
    assert errors[-1] <= 0.15 and errors[int(0.95 * (len(errors) - 1))] <= 0.05


def test_similar_entities_brute_force(spark, tables):
    d, lines = tables
    found = M.counts(lines)
    vec = collections.defaultdict(lambda: [0] * 4)
    for (e, k), n in found.items():
        vec[e][M.KEYWORDS.index(k)] = n
    want = []
    for a, va in vec.items():
        na = math.sqrt(sum(x * x for x in va))
        sims = sorted(
            ((sum(x * y for x, y in zip(va, vb)) / (na * math.sqrt(sum(y * y for y in vb))), b) for b, vb in vec.items() if b != a),
            key=lambda s: (-s[0], s[1].encode()),
        )
        want += [(a, i + 1, b, round(s, 9)) for i, (s, b) in enumerate(sims[:3])]
    got = [(a, r, b, round(s, 9)) for a, r, b, s in rows(Q.similar_entities(spark, d))]
    same(got, want)


def test_keyword_lists(spark, tables):
    d, lines = tables
    kl = M.table(d, "keyword_lists")
    sep = set(' .:;-_,+#&<>[]()/\\"\r\n')
    lists = collections.defaultdict(set)
    for lid, word in zip(kl.list_id, kl.keyword):
        if word is not None and word.lower() and not set(word.lower()) & sep:
            lists[int(lid)].add(word.lower())
    found = M.counts(lines, set().union(*lists.values()))
    want = [(lid, e, k, n) for lid, ks in lists.items() for (e, k), n in found.items() if k in ks]
    same(rows(KL.keyword_list_counts(spark, d)), want)
    totals = collections.Counter()
    for (_, k), n in found.items():
        totals[k] += n
    vocab = {w.lower() for lid, w in zip(kl.list_id, kl.keyword) if lid == 4 and w}
    same(rows(KL.sketched_vocabulary_counts(spark, d)), [(k, totals.get(k, 0)) for k in vocab])


def test_sample_tables(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = rows(TQ.documents_source_ranking(spark, d))
    assert got == sorted(
        [
            ("orre", 1, "src19", 650), ("orre", 2, "src6", 6), ("orre", 3, "src1", 5),
            ("que", 1, "src17", 200), ("que", 2, "src3", 118), ("que", 3, "src16", 107),
            ("the", 1, "src19", 1450), ("the", 2, "src14", 965), ("the", 3, "src13", 936),
            ("und", 1, "src11", 128), ("und", 2, "src3", 121), ("und", 3, "src0", 104),
        ],
        key=repr,
    )


def test_report_merge(spark, tables):
    d, _ = tables
    scanned = rows(RQ.counts_report_scan(spark, d))
    merged = collections.defaultdict(lambda: [0, set()])
    for _, _, run, e, k, n in scanned:
        merged[(e, k)][0] += n
        merged[(e, k)][1].add(run)
    same(rows(RQ.merge_counts(spark, d)), [(e, k, v[0], len(v[1])) for (e, k), v in merged.items()])


def test_results_do_not_depend_on_session_time_zone(spark, sf_small):
    from pyspark.sql import functions as F

    def instants(df, tcols):
        cols = [F.unix_micros(c).alias(c) if c in tcols else F.col(c) for c in df.columns]
        return sorted(tuple(r) for r in df.select(*cols).collect())

    def run():
        return (
            rows(Q.daily_keyword_counts(spark, sf_small)),
            instants(Q.late_files(spark, sf_small), ["modified_at", "listed_at", "max_seen"]),
            instants(Q.keyword_first_seen(spark, sf_small), ["first_seen", "last_seen"]),
        )

    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert run() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
