"""Distributed numbering, running maxima and report parsing on larger made-up inputs."""

import datetime as dt
import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kwtally.operators.hits import keyword_filter
from kwtally.operators.ranking import sort_counts, sort_within_keyword, top_k_with_ties
from kwtally.sources.reports import parse_report_lines


def test_numbering_across_many_partitions(spark):
    rng = random.Random(3)
    # Made-up counts: 4,000 rows, heavy ties, names that sort differently as bytes and as text.
    rows = [(f"{rng.choice(['src', 'Src', 'é'])}{rng.randrange(600)}", rng.choice(["a", "b", "c"]), rng.randrange(1, 9))
            for _ in range(4000)]
    rows = list({(e, k): (e, k, n) for e, k, n in rows}.values())
    counts = spark.createDataFrame(rows, "entity string, keyword string, cnt long").repartition(13)
    by_key = sorted(rows, key=lambda r: (r[0].encode(), r[1].encode()))
    got = sorted(tuple(r) for r in sort_counts(counts).collect())
    assert got == sorted((i + 1, e, k, n) for i, (e, k, n) in enumerate(by_key))
    want = []
    for kw in "abc":
        ranked = sorted((r for r in rows if r[1] == kw), key=lambda r: (-r[2], r[0].encode()))
        want += [(kw, i + 1, e, n) for i, (e, _, n) in enumerate(ranked)]
    assert sorted(tuple(r) for r in sort_within_keyword(counts).collect()) == sorted(want)


PIECES = ["Ohio", "New York", "a:b", "", ":", "\t", "sports", " ", "+", "-", "7", "12", "x", "99999999999999999999", "1.5"]


def _model(value):
    if value == "":
        return None
    tabs = value.count("\t")
    if tabs == 0:
        return "no_tab"
    if tabs > 1:
        return "extra_field"
    key, num = value.split("\t")
    if ":" not in key or key.rsplit(":", 1)[1] == "":
        return "no_colon"
    if not re.fullmatch(r" *[+-]?[0-9]+ *", num) or not -(2**63) <= int(num.strip()) < 2**63:
        return "bad_count"
    return ("ok", key.rsplit(":", 1)[0], key.rsplit(":", 1)[1], int(num.strip()))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=7).map("".join), min_size=1, max_size=40))
def test_parser_matches_model(spark, values):
    rows = [("file:/r/run-1/part-r-00000", i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "path string, offset long, value string")
    for r in parse_report_lines(df, keep_empty=True).collect():
        want = _model(values[r["offset"]])
        if isinstance(want, tuple):
            assert r["reason"] is None and (r["entity"], r["keyword"], r["cnt"]) == want[1:]
        else:
            assert r["reason"] == want


def test_ties_at_the_cut_are_kept(spark):
    counts = [("a", 9), ("b", 5), ("c", 5), ("d", 5), ("e", 5), ("f", 1)]
    table = spark.createDataFrame([(e, "k", n) for e, n in counts], "entity string, keyword string, cnt long")
    got = sorted((r.entity, r.rnk) for r in top_k_with_ties(table, 3).collect())
    assert got == [("a", 1), ("b", 2), ("c", 2), ("d", 2), ("e", 2)]


def test_many_keywords_are_counted(spark):
    corpus = spark.createDataFrame([("A", "w10000 w1 other w1")], "entity string, line string")
    hits = keyword_filter(corpus, [f"w{i}" for i in range(10_001)])
    assert sorted(r.keyword for r in hits.collect()) == ["w1", "w1", "w10000"]
