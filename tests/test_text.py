"""Tokenizing, matching, file names and keyword cleaning."""

import string

import pytest
from pyspark.sql import functions as F

from kwtally.functions.text import DELIMITERS, clean_keywords, entity_of_path, is_hidden, strip_bom
from kwtally.operators.hits import keyword_filter

# Made-up lines, each with the hits of the default keywords, in order.
CASES = [
    ('sports .:;-_,+#&<>[]()/\\"politics', ["sports", "politics"]),
    ("Sports SPORTS sPoRtS", ["sports", "sports", "sports"]),
    ("higher_education e-sports", ["education", "sports"]),
    ('<a href="#Politics">Politics</a>', ["politics", "politics"]),
    ("sports&amp;politics", ["sports", "politics"]),
    ("sports\npolitics\r\neducation\ragriculture", ["sports", "politics", "education", "agriculture"]),
    ("sports\tpolitics", []),
    ("sports politics", []),
    ("sports! politics? education's id=sports {sports} sports|x", []),
    ("educational esports sport sports2", []),
    ("POLİTİCS", []),
    ("ＳＰＯＲＴＳ", []),
    (" ... ", []),
    ("", []),
    (None, []),
]


def _hits(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    corpus = spark.createDataFrame(rows, "entity string, line string").select(
        F.col("entity").cast("string").alias("entity"), "line"
    )
    found = keyword_filter(corpus).groupBy("entity", "keyword").agg(F.sum("hits").alias("n")).collect()
    return {(int(r["entity"]), r["keyword"]): r["n"] for r in found}


def test_tokenizer_cases(spark):
    got = _hits(spark, [t for t, _ in CASES])
    for i, (_, expected) in enumerate(CASES):
        want = {}
        for kw in expected:
            want[kw] = want.get(kw, 0) + 1
        assert {k: n for (j, k), n in got.items() if j == i} == want, CASES[i]


def test_every_ascii_separator(spark):
    chars = [chr(c) for c in range(128)]
    got = _hits(spark, ["sports" + c + "politics" for c in chars])
    two = {c for i, c in enumerate(chars) if got.get((i, "sports")) == 1 and got.get((i, "politics")) == 1}
    assert two == set(DELIMITERS) | {"\r", "\n"}
    assert len(two) == 21


def test_entity_from_path(spark):
    paths = [
        "file:/data/inputdata/New%20York",
        "file:/data/inputdata/drop/a+b",
        "file:/data/inputdata/50%25",
        "file:/data/inputdata/Québec.txt",
        "file:/x/_notes",
        "file:/x/.swp",
        "file:/x/bad%zz",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = [tuple(r) for r in df.select(entity_of_path("path"), is_hidden(entity_of_path("path"))).collect()]
    assert got == [
        ("New York", False),
        ("a+b", False),
        ("50%", False),
        ("Québec.txt", False),
        ("_notes", True),
        (".swp", True),
        ("bad%zz", False),
    ]


def test_bom_only_at_file_start(spark):
    df = spark.createDataFrame([("﻿sports", 0), ("﻿sports", 7)], "line string, offset long")
    assert [r[0] for r in df.select(strip_bom("line", "offset")).collect()] == ["sports", "﻿sports"]


def test_clean_keywords():
    # A made-up messy keyword list as a user might type it.
    messy = ["Sports", " politics", "EDUCATION", "e-sports", "", None, "sports", "Agriculture ", "ＳＰＯＲＴＳ"]
    assert clean_keywords(messy) == ["sports", "education", "ｓｐｏｒｔｓ"]


def test_rejects_unusable_keywords(spark):
    corpus = spark.createDataFrame([("a", "x")], "entity string, line string")
    with pytest.raises(ValueError):
        keyword_filter(corpus, ["", "a b", None])


def test_printable_non_separators_stay_inside_tokens():
    kept = set(string.printable) - set(DELIMITERS) - {"\r", "\n"}
    assert "\t" in kept and "'" in kept and "!" in kept and "=" in kept


def test_entity_from_filename_labels_lines(spark):
    from kwtally.sources.lines import entity_from_filename

    lines = spark.createDataFrame([("file:/in/New%20York", "x")], "path string, line string")
    assert entity_from_filename(lines).select("entity").first()[0] == "New York"


def test_custom_separators(spark):
    from kwtally.operators.tokens import tokenize

    rows = [("a", "sports\tpolitics|x'y"), ("b", "Sports.politics e-sports"), ("c", None)]
    corpus = spark.createDataFrame(rows, "entity string, line string")

    def toks(separators):
        return sorted((r["entity"], r["token"]) for r in tokenize(corpus, separators).collect())

    assert toks(DELIMITERS) == toks(None)
    assert toks("\t|") == [
        ("a", "politics"), ("a", "sports"), ("a", "x'y"), ("b", "Sports.politics e-sports"),
    ]
    got = {(r["entity"], r["keyword"]): r["hits"] for r in keyword_filter(corpus, ["sports", "e-sports"], "\t| ").collect()}
    assert got == {("a", "sports"): 1, ("b", "e-sports"): 1}


def test_token_count_matches_tokens(spark):
    from kwtally.functions.text import token_count, tokens

    # Made-up lines starting and ending with separators, empty, null and separator-only.
    texts = ["", ".", " a", "a ", " a.b- ", "..a..", None, "sports", "\\t x \\t", "\r\n"]
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    got = [tuple(r) for r in df.select(token_count("line"), F.size(tokens("line"))).collect()]
    assert all(a == b for a, b in got), got


def test_entity_matches_percent_decoding(spark):
    from urllib.parse import quote, unquote

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("ab Z.+-_%é50") + ["%20", "%25", "%2B", "%zz", "%4"])

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(st.lists(alphabet, min_size=1, max_size=8).map("".join), min_size=1, max_size=30))
    def check(names):
        # Made-up file names, written into paths the way a listing encodes them.
        paths = [f"file:/in/drop/{n}" for n in names] + [f"file:/in/{quote(n, safe='+é')}" for n in names]
        df = spark.createDataFrame([(p,) for p in paths], "path string")
        got = [r[0] for r in df.select(entity_of_path("path")).collect()]

        def decode(p):
            name = p.rsplit("/", 1)[-1]
            try:
                return unquote(name, errors="strict") if "%" in name else name
            except UnicodeDecodeError:
                return name

        want = []
        for p in paths:
            name = p.rsplit("/", 1)[-1]
            bad = any(
                name[i] == "%" and not all(c in "0123456789abcdefABCDEF" for c in name[i + 1:i + 3]) or
                name[i] == "%" and len(name[i + 1:i + 3]) < 2
                for i in range(len(name))
            )
            want.append(name if bad else decode(p))
        assert got == want

    check()
