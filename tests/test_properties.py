"""Properties of counting: a Python model, splits and partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import model as M
from kwtally.operators.counts import keyword_counts, merge_counts
from kwtally.operators.hits import keyword_filter

WORDS = ["sports", "Sports", "POLITICS", "education", "agriculture", "esports", "x", "", "İ", "ΣΠΟΡ"]
SEPS = [" ", ".", "-", "_", "\t", "\n", "\r", "!", "<", "'", "﻿"]
line = st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(SEPS)), max_size=12).map(
    lambda parts: "".join(w + s for w, s in parts)
)
corpus_rows = st.lists(st.tuples(st.sampled_from(["A", "B", "c d"]), st.one_of(st.none(), line)), max_size=25)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _spark_counts(spark, rows, parts=1):
    corpus = spark.createDataFrame(rows, "entity string, line string").repartition(parts)
    return {(r[0], r[1]): r[2] for r in keyword_counts(keyword_filter(corpus)).collect()}


@SETTINGS
@given(corpus_rows)
def test_counts_match_model(spark, rows):
    assert _spark_counts(spark, rows) == dict(M.counts(rows))


@SETTINGS
@given(corpus_rows, st.integers(min_value=1, max_value=5))
def test_partitioning_changes_nothing(spark, rows, parts):
    assert _spark_counts(spark, rows, parts) == _spark_counts(spark, rows, 1)


@SETTINGS
@given(corpus_rows, st.integers(min_value=0, max_value=25))
def test_merging_split_counts_gives_whole(spark, rows, cut):
    first, second = rows[:cut], rows[cut:]
    schema = "entity string, line string"
    parts = [keyword_counts(keyword_filter(spark.createDataFrame(p, schema))) for p in (first, second)]
    merged = {(r[0], r[1]): r[2] for r in merge_counts(*parts).collect()}
    assert merged == dict(M.counts(rows))


def test_copies_of_a_line_count_once(spark):
    rows = [("f", 0, "A", "sports sports"), ("f", 0, "A", "sports sports"), ("f", 9, "A", "sports")]
    corpus = spark.createDataFrame(rows, "path string, offset long, entity string, line string")
    got = keyword_counts(keyword_filter(corpus)).collect()
    assert [tuple(r) for r in got] == [("A", "sports", 3)]
    per_line = keyword_filter(corpus).orderBy("offset").select("offset", "hits").collect()
    assert [tuple(r) for r in per_line] == [(0, 2), (9, 1)]


def test_keyword_table_counts_copies_once(spark):
    from kwtally.operators.hits import keyword_table_counts

    # Made-up lines: offset 0 is captured twice.
    rows = [("f", 0, "A", "Sports sports x"), ("f", 0, "A", "Sports sports x"), ("f", 9, "A", "x sports")]
    corpus = spark.createDataFrame(rows, "path string, offset long, entity string, line string")
    words = spark.createDataFrame([("sports",), ("x",), (None,)], "keyword string")
    got = sorted(tuple(r) for r in keyword_table_counts(corpus, words).collect())
    assert got == [("A", "sports", 3), ("A", "x", 2)]
