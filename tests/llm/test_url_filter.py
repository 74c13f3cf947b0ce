"""URL rules against plain Python, and mined rules on held-out addresses."""

from kwtally.llm.url_filter import BLOCK, RULES, filter_urls, mine_rules, url_tokens


def listed(url):
    """Host, path, rule and verdict by the rule list alone."""
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, path = rest[:end].lower(), rest[end:]
    path = path[: min([path.find(c) for c in "?#" if c in path] or [len(path)])]
    fitting = [
        (len(rule), rule, verdict)
        for verdict, rule in RULES
        if ("." + host).endswith("." + rule.split("/")[0]) and path.startswith("/" + rule.split("/", 1)[1])
    ]
    return host, path, *(max(fitting)[1:] if fitting else (None, None))


def test_listed_rules(spark):
    urls = [
        "https://www.example.com/en/1", "http://a.www.example.com/en/", "https://blog.example.com/en/2?x=/y", "https://example.com/de/",
        "https://EXAMPLE.com/en/#a", "https://notexample.com/en/", "https://x.net/es/1", "https://x.net/es", "http://x.com", "http://x.com?/en/",
        "net/es/", "", None, "a://b://c.net/fr/", "https://org/", "http://x.com/" + "long/" * 20_000,
    ]
    rows = [(i, u, "clashing") for i, u in enumerate(urls)] + [(0, urls[0], "clashing")]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    found = filter_urls(pages, pages.where("false")).collect()
    assert len(found) == len(rows)
    for r in found:
        host, path, rule, verdict = listed(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert verdict in (None, r.verdict) and r.verdict in ("allow", "block")


def test_mined_rules_judge_held_out_addresses(spark):
    topics = ["casino", "news", "garden", "casino", "music"]
    known = [(f"https://{t}-{i % 7}x.example.com/de/{i}", BLOCK if t == "casino" else "allow") for i, t in enumerate(topics * 60)]
    unseen = [(i, f"https://site{i}.example.org/{t}/{i}") for i, t in enumerate(["casino", "garden"] * 20)]
    pages = spark.createDataFrame(unseen, "page_id long, url string")
    found = filter_urls(pages, spark.createDataFrame([*known, (None, BLOCK), (unseen[1][1], None)], "url string, verdict string"))
    verdicts = {r.page_id: r.verdict for r in found.collect()}
    assert verdicts == {i: BLOCK if "casino" in url else "allow" for i, url in unseen}


def test_mined_rules_equal_counting(spark):
    rows = [("a b c", "block")] * 9 + [("a b", "allow")] + [("b c", "block")] * 5 + [("d", "allow")] * 5
    data = spark.createDataFrame([(t.split(), v) for t, v in rows], "tokens array<string>, verdict string")
    found = {(tuple(r.tokens), r.verdict): round(r.confidence, 6) for r in mine_rules(data, 0.2, 0.9, min_addresses=4).collect()}
    # "b c", "a c" and "a b c" say no more than "c"; "b" alone is right in 14 of 15 rows.
    assert found == {(("c",), "block"): 1.0, (("d",), "allow"): 1.0, (("b",), "block"): 0.933333, (("a",), "block"): 0.9}


def test_every_word_of_a_long_address_teaches(spark):
    """The telling word is the last of over forty, and most of the others always occur together."""
    template = "/".join(f"part{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40))
    words = ["zcasino", "zgarden", "zmusic"] * 30
    known = [(f"https://example.org/{template}/{w}/{i}", BLOCK if w == "zcasino" else "allow") for i, w in enumerate(words)]
    pages = spark.createDataFrame([(i, f"https://other.org/{w}") for i, w in enumerate(words)], "page_id long, url string")
    found = filter_urls(pages, spark.createDataFrame(known, "url string, verdict string")).collect()
    assert {r.page_id: (r.verdict, r.mined_rule) for r in found} == {
        i: (BLOCK if w == "zcasino" else "allow", [w]) for i, w in enumerate(words)
    }


def test_tokens_that_occur_together_share_rules(spark):
    rows = [("a b c", "block")] * 10 + [("a b", "allow")] * 10 + [("c", "allow")] * 10
    data = spark.createDataFrame([(t.split(), v) for t, v in rows], "tokens array<string>, verdict string")
    found = {(tuple(r.tokens), r.verdict, r.indexed_by) for r in mine_rules(data, 0.2, 0.9, min_addresses=4).collect()}
    assert found == {(("a", "c"), "block", "a"), (("b", "c"), "block", "b")}


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, url string, verdict string")
    assert filter_urls(none, none).count() == 0
    assert spark.sql("select 'HTTPS://A.b/C1?d=2' u").select(url_tokens("u")).first()[0] == ["a", "b", "c1", "d"]
