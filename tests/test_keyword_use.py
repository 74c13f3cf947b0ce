"""When and where entities use keywords, against the plain-Python model."""

import collections
import datetime as dt

import model as M
from kwtally.plans import corpus_queries as Q


def uses(data_dir):
    for path, offset, entity, line in M.lines(data_dir):
        found = collections.Counter(t.lower() for t in M.tokens(line))
        for keyword in M.KEYWORDS:
            if found[keyword]:
                yield path, offset, entity, keyword, found[keyword], line


def test_weekly_hits(spark, sf_small):
    listing = M.table(sf_small, "crawl_files")
    modified = {p: t.date() for p, t in zip(listing.path, listing.modified_at)}
    want = collections.Counter()
    for path, _, entity, keyword, hits, _ in uses(sf_small):
        if path in modified:
            day = modified[path]
            want[entity, keyword, day - dt.timedelta(days=day.weekday())] += hits
    got = {(r.entity, r.keyword, r.week_start): r.cnt for r in Q.entity_keyword_weekly(spark, sf_small).collect()}
    assert want and got == want


def test_example_lines(spark, sf_small):
    groups = collections.defaultdict(list)
    for path, offset, entity, keyword, _, line in uses(sf_small):
        groups[entity, keyword].append((path.encode(), offset, path, line))
    want = {(*k, i, p, o, x) for k, rows in groups.items() for i, (_, o, p, x) in enumerate(sorted(rows), 1)}
    got = [tuple(r) for r in Q.keyword_example_lines(spark, sf_small).collect()]
    assert len(got) == len(want) and set(got) == want
