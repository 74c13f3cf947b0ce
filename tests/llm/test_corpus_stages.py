"""Quality, boilerplate, decontamination and mixing on small made-up documents."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kwtally.llm import decontamination, queries, tables
from kwtally.llm.decontamination import candidate_pairs, leaked_items, windows_with_slots, without_leaks
from kwtally.llm.line_dedup import drop_boilerplate
from kwtally.llm.mixing import DOMAINS, mix_to_targets, rates_for_targets, with_rates
from kwtally.llm.quality import good_documents, score_documents
from kwtally.llm.simhash import one_of_each_group

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(draw, words=60):
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def corpus(spark):
    """Prose, every fourth text shouted and every fifth with an insult made up for the test."""
    draw = random.Random(5)
    rows = []
    for i in range(400):
        text = prose(draw)
        text = text.upper().replace(" ", "!! ") if i % 4 == 0 else text + " gromph" * 3 if i % 5 == 0 else text
        rows.append((i, text, "en", f"s{i % 3}", len(text)))
    rows += [(1000, None, None, None, None), (1001, "", "en", "s0", 0), (1001, "", "en", "s0", 0), (None, "x", "en", "s1", 1)]
    labels = [(i, int(i % 4 > 0), int(i % 4 > 0 and i % 5 == 0)) for i in range(400) if i % 7] + [(0, None, None), (None, 1, 0)]
    return spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_on_held_out_documents(spark, corpus):
    docs, labels = corpus
    rows = score_documents(docs.withColumn("score", F.lit("clash")), labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.held_out and r.doc_id < 400]
    assert held_out and all((r.predicted == 1) == (r.doc_id % 4 > 0) for r in held_out)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows if r.doc_id is not None)
    assert good_documents(docs, labels).columns == docs.columns
    assert {r.score for r in score_documents(docs, labels.limit(0)).collect()} == {0.5}
    assert score_documents(docs.limit(0), labels).count() == 0


def test_quality_tells_wording(spark):
    """Advertising and reports made up for the test, alike but for their words."""
    draw = random.Random(8)
    words = {0: "offer cheap bonus click winner prize casino deals", 1: "river valley stone bridge winter village harvest church"}
    common = "with that from over when they have been".split()
    text = lambda kind: " ".join(draw.choice(words[kind].split() if draw.random() < 0.5 else common) for _ in range(80)).capitalize() + "."
    docs = spark.createDataFrame([(i, text(i % 2)) for i in range(600)], "doc_id long, text string")
    rows = score_documents(docs, docs.selectExpr("doc_id", "int(doc_id % 2) quality")).where("held_out").collect()
    assert len(rows) > 80 and sum(r.predicted == r.doc_id % 2 for r in rows) >= 0.98 * len(rows)


def test_boilerplate_lines(spark):
    rows = [(i, f"own {i}\n\n shared \nfoot {i % 2}", "s", 0) for i in range(20)]
    rows += [(100 + i, "copied page", "s", 0) for i in range(10)]
    rows += [(200, None, "s", 0), (201, "shared", None, 0), (202, "", "s", 0), (203, "shared", "s", 0), (204, "shared", "t", 0)]
    rows += [(300 + i, f"first {i}\r\n\r\nlast {i}\r", "u", 0) for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, dropped_lines int")
    got = {r.doc_id: (r.text, r.dropped_lines) for r in drop_boilerplate(docs, max_share=0.5).collect()}
    want = {i: (text, 0) for i, text, _, _ in rows}
    want |= {i: (f"own {i}\n\nfoot {i % 2}", 1) for i in range(20)} | {203: ("", 1)}
    assert got == want
    assert drop_boilerplate(docs.limit(0)).count() == 0


def test_headers_and_footers_of_a_mixed_site(spark):
    """Pages made up for the test: one in 25 is French, one in 200 carries a licence; body lines recur by chance."""
    rows = []
    for i in range(2000):
        body = [f"line {j} of page {i}" for j in range(8)]
        if i % 250 == 0:
            body[4] = "Thanks."
        if i % 700 == 0:
            body[0] = "Hello."
        head = "Accueil | Contact" if i % 25 == 0 else "Home | Contact"
        foot = ["All rights reserved."] if i % 200 == 7 else []
        rows.append((i, "\n".join([head, *body, *foot]), "\n".join(body), "s"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, body string, source string")
    assert drop_boilerplate(docs).where("text != body").count() == 0


def test_leaks_with_other_values(spark):
    item = "Ann has 12 apples and gives 5 kg of them to her brother Bob. How many does Ann keep for 12 days?"
    other = item.replace("12", "34").replace("Ann", "Eve").replace("5 kg", "7 lbs".replace("lbs", "pounds"))
    colours = "red blue green gold grey pink white".split()
    repeated = " then ".join(f"7 {c}" for c in colours)
    mixed = " then ".join(f"{i} {c}" for i, c in enumerate(colours))
    draw = random.Random(6)
    texts = [f"{prose(draw)} {item} {prose(draw)}", f"{prose(draw)} {other}", f"{prose(draw)} {mixed}", prose(draw), item[:40], "", None, repeated.replace("7", "8")]
    docs = spark.createDataFrame([(i, t, "c") for i, t in enumerate(texts)] * 2, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(7, item), (8, prose(draw)), (9, None), (10, "too short"), (11, repeated), (None, item)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed for r in leaked_items(docs, benchmark).collect()}
    assert got == {(0, 7): False, (1, 7): True, (7, 11): True}
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 2, 3, 3, 4, 4, 5, 5, 6, 6]
    assert leaked_items(docs, benchmark.limit(0)).count() == leaked_items(docs.limit(0), benchmark).count() == 0


@pytest.mark.parametrize("most, join", [(tables.BROADCAST_IDS, "BroadcastHashJoin"), (0, "SortMergeJoin")])
def test_texts_stay_in_place_when_documents_are_left_out(spark, monkeypatch, most, join):
    monkeypatch.setattr(tables, "BROADCAST_IDS", most)
    item = "How many of the 12 red apples does Ann keep for her brother Bob when she gives 5 away?"
    draw = random.Random(7)
    texts = [prose(draw), prose(draw), f"{prose(draw)} {item}"]
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[0]), (None, texts[1])], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for kept, ids in ((one_of_each_group(docs), {0, 1, 2, None}), (without_leaks(docs, benchmark), {0, 1, 3, None})):
            assert {r.doc_id for r in kept.collect()} == ids
            plan = kept._jdf.queryExecution().executedPlan().toString()
            assert {x for x in ("BroadcastHashJoin", "SortMergeJoin") if x in plan} == {join}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def drill(*values):
    return "{} had {} red pens and {} blue pens, {} took {} of them home and left {} on the desk by the door".format(*values)


def test_leaks_among_versions_of_one_question(spark):
    item, one, two = drill("Ann", 12, 5, "Bob", 3, 14), drill("Eve", 20, 8, "Tom", 6, 22), drill("Kim", 31, 9, "Lea", 7, 33)
    texts = [f"{one}. {two}.", f"{one}. {item}. {two}.", f"{one}. {one}. {two}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = {r.doc_id: (r.share, r.changed) for r in leaked_items(docs, benchmark).collect()}
    assert got == {0: (1.0, True), 1: (1.0, False), 2: (1.0, True)}


def test_leaks_in_other_letter_case(spark):
    item = "Ann has 12 apples. Her brother Bob lives in Große Straße. He gets 5 kg. How many does Ann keep for Eve?"
    docs = spark.createDataFrame([(1, item.lower()), (2, item.upper()), (3, item.title())], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = {r.doc_id: (r.share, r.changed) for r in leaked_items(docs, benchmark).collect()}
    assert got[1] == (1.0, False) and got[3] == (1.0, False)
    assert got[2][0] == 1.0


def test_names_and_units_in_both_readings(spark):
    texts = spark.createDataFrame([(1, "Ann gave 5 Kg to Ohio"), (2, "eve gave 7 lbs to ohio"), (3, "")], "doc_id long, text string")
    rows = {(r.doc_id, r.kind, r.at): (r.window, r.slots) for r in windows_with_slots(texts, "doc_id").collect()}
    assert {k: v[1] for k, v in rows.items()} == {
        (1, "named", 0): ["ann", "5", "kg"], (1, "named", 1): ["5", "kg", "ohio"], (1, "plain", 0): ["5", "kg"], (1, "plain", 1): ["5", "kg"],
        (2, "named", 0): ["7"], (2, "named", 1): ["7"], (2, "plain", 0): ["7"], (2, "plain", 1): ["7"],
    }
    assert rows[2, "named", 0][0] == rows[2, "plain", 0][0] != rows[1, "plain", 0][0] != rows[1, "named", 0][0]


def test_documents_are_searched_in_compiled_code(spark, monkeypatch):
    """Functions over arrays are interpreted for every window, which takes most of the time on large tables."""
    plans = {}

    def saved(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return tables.saved(df, name)

    monkeypatch.setattr(decontamination, "saved", saved)
    item = "How many of the 12 red apples does Ann keep for her brother Bob when she gives 5 away?"
    docs = spark.createDataFrame([(1, item)], "doc_id long, text string")
    assert leaked_items(docs, docs.withColumnRenamed("doc_id", "item_id")).count() == 1
    assert "lambda" not in plans["suspect-documents"]


def test_leaks_of_short_items(spark):
    texts = ["So what is it? CAPITAL of France? Paris.", "the capital of Spain", "Parisian", None, "x " * 100_000 + "paris"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = [(1, "Capital of France?"), (2, "Paris"), (3, "?!"), (4, "of"), (5, "France, Paris.")]
    got = leaked_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(0, 1), (0, 2), (0, 4), (0, 5), (1, 4), (4, 2)]


def test_items_that_open_alike_meet_only_their_own_documents(spark):
    draw = random.Random(9)
    opening = "read the following text with care and then answer the question below in one sentence"
    pairs = {}
    for size in (20, 40):
        items = [(i, f"{opening} {prose(draw, 12).lower()}") for i in range(size)]
        docs = spark.createDataFrame(items, "doc_id long, text string")
        benchmark = spark.createDataFrame([*items, (-1, "Was it so?")], "item_id long, text string")
        assert {(r.doc_id, r.item_id) for r in leaked_items(docs, benchmark).collect()} == {(i, i) for i in range(size)}
        held = windows_with_slots(docs, "doc_id")
        known = windows_with_slots(benchmark, "item_id")
        sizes = known.groupBy("item_id", "kind").agg(F.countDistinct("window").alias("all_windows"))
        pairs[size] = candidate_pairs(held, known, sizes, 0.8).count()
    assert pairs == {20: 40, 40: 80}


def test_rare_domain_reaches_its_target(spark):
    rows = [(i, "s", 10, [1.0, 0.0, 0.0] if i % 1000 else [0.0, 1.0, 0.0]) for i in range(4000)]
    members = spark.createDataFrame(rows, "doc_id long, source string, n_tokens long, domains array<double>")
    rates = {r.domains[1]: r.rate for r in rates_for_targets(members, {"clean": 0.99, "toxic": 0.01}).collect()}
    assert rates[1.0] == pytest.approx(10, rel=0.01) and rates[0.0] == pytest.approx(0.99 / 0.999, rel=0.01)


@pytest.mark.parametrize("targets", [{"clean": 0.6, "toxic": 0.3, "poor": 0.1}, {"clean": 0.02, "toxic": 0.97, "poor": 0.01}])
def test_rates_equal_plain_least_squares(spark, targets):
    draw = np.random.default_rng(3)
    domains, tokens = draw.dirichlet([2, 1, 0.5], 300), draw.integers(1, 50, 300)
    rows = [(i, "s", int(n), p.tolist()) for i, (n, p) in enumerate(zip(tokens, domains))]
    members = spark.createDataFrame(rows, "doc_id long, source string, n_tokens long, domains array<double>")
    found = np.array([r.rate for r in rates_for_targets(members, targets).orderBy("doc_id").collect()])
    matrix, share = (domains * tokens[:, None] / tokens.sum()).T, np.array([targets[d] for d in DOMAINS])
    scale = np.sqrt(matrix.sum(axis=1))
    rates, weight = np.ones(300), tokens / tokens.sum()
    for _ in range(100_000):
        rates = np.maximum(0, rates - matrix.T @ ((matrix @ rates - share) / scale**2) / weight)
    error = lambda r: np.linalg.norm((matrix @ r - share) / scale)
    # The second targets are out of reach; only a few documents would come closest.
    assert error(found) < error(rates) + 0.1 * (error(np.ones(300)) - error(rates)) and found.min() >= 0


def test_rates_reach_targets(spark, corpus):
    docs, labels = corpus
    targets = {"clean": 0.7, "toxic": 0.2, "poor": 0.1}
    rows = mix_to_targets(docs, labels, targets).collect()
    assert len(rows) == docs.count() and all(r.rate >= 0 for r in rows)
    total = sum(r.n_tokens for r in rows)
    for i, domain in enumerate(DOMAINS):
        assert abs(sum(r.rate * r.n_tokens * r.domains[i] for r in rows) / total - targets[domain]) < 0.01
    assert {r.rate for r in mix_to_targets(docs.limit(0), labels).collect()} == set()
    assert with_rates(docs, labels.limit(0)).columns == [*docs.columns, "rate"]


def test_pipeline(spark, sf_small):
    result = corpus_pipeline.run(spark, sf_small)
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    assert result.columns == [*docs.columns, "rate"]
    assert 0 < result.count() < docs.count()
    leaks = {r.doc_id for r in queries.benchmark_leaks(spark, sf_small).collect()}
    assert not leaks & {r.doc_id for r in result.collect()}
