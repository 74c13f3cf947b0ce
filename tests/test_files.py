"""Whole jobs over real folders of text files."""

import gzip
import os

import pytest

from kwtally.plans.jobs import count_job_on_folder, keyword_ranking, rank_job
from kwtally.sources.lines import corpus_scan
from kwtally.sources.reports import read_report_folder

# A made-up input folder: one page per region, with markup, CRLF, odd names,
# files without hits, a hidden file and a four-way tie on sports.
FILES = {
    "Alabama": "Education and EDUCATION, education.\nSports; politics\n",
    "Iowa": '<a href="/wiki/Agriculture_in_Iowa">Agriculture</a>\nagriculture-education (sports)\n',
    "New York": "politics politics Politics politics\r\nsports/sports education:education\r\n",
    "Ohio.txt": "sports\neducation education education education education",
    "Texas": "agriculture & sports\n",
    "Utah": "educational esports politics? agriculture's\n",
    "Wyoming": "",
    "_notes": "sports sports sports\n",
}

COUNTS_REPORT = [
    "Alabama:education\t3",
    "Alabama:politics\t1",
    "Alabama:sports\t1",
    "Iowa:agriculture\t3",
    "Iowa:education\t1",
    "Iowa:sports\t1",
    "New York:education\t2",
    "New York:politics\t4",
    "New York:sports\t2",
    "Ohio.txt:education\t5",
    "Ohio.txt:sports\t1",
    "Texas:agriculture\t1",
    "Texas:sports\t1",
]

RANKING_REPORT = [
    "agriculture:3\tIowa",
    "agriculture:1\tTexas",
    "education:5\tOhio.txt",
    "education:3\tAlabama",
    "education:2\tNew York",
    "politics:4\tNew York",
    "politics:1\tAlabama",
    "sports:2\tNew York",
    "sports:1\tAlabama",
    "sports:1\tIowa",
]


def _write(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        data = text if isinstance(text, bytes) else text.encode("utf-8")
        with open(path, "wb") as fh:
            fh.write(gzip.compress(data) if name.endswith(".gz") else data)


def _report(spark, path):
    return [r["value"] for r in read_report_folder(spark, path).orderBy("line_no").collect()]


def test_count_then_rank(spark, workdir):
    corpus = os.path.join(workdir, "in")
    _write(corpus, FILES)
    counts_path = os.path.join(workdir, "counts")
    count_job_on_folder(spark, corpus, counts_path)
    assert _report(spark, counts_path) == COUNTS_REPORT
    ranking_path = os.path.join(workdir, "ranking")
    rank_job(spark, counts_path, ranking_path)
    assert _report(spark, ranking_path) == RANKING_REPORT


def test_whole_program(spark, workdir):
    corpus = os.path.join(workdir, "in")
    _write(corpus, FILES)
    out = keyword_ranking(corpus_scan(spark, corpus), os.path.join(workdir, "c"), os.path.join(workdir, "r"))
    assert len(out.collect()) == len(RANKING_REPORT)
    assert _report(spark, os.path.join(workdir, "c")) == COUNTS_REPORT
    assert _report(spark, os.path.join(workdir, "r")) == RANKING_REPORT
    with pytest.raises(Exception):
        keyword_ranking(corpus_scan(spark, corpus), os.path.join(workdir, "c"), os.path.join(workdir, "r2"))


def test_rank_job_names_malformed_line(spark, workdir):
    report = os.path.join(workdir, "report")
    _write(report, {"part-r-00000": "Ohio:sports\t4\nOhio:sports 4\n"})
    with pytest.raises(ValueError, match="Ohio:sports 4"):
        rank_job(spark, report, os.path.join(workdir, "out"))


def test_file_names_and_encodings(spark, workdir):
    corpus = os.path.join(workdir, "in")
    _write(
        corpus,
        {
            "New York": "sports\n",
            "a+b": "sports\n",
            "50%": "sports\n",
            "Québec": "sports\n",
            "z.gz": "sports\n",
            "bom": "﻿sports\n",
            "bad": b"sports \xff sports\xff\n",
            "_hid": "sports\n",
            ".hid": "sports\n",
            "empty": "",
            "sub/in": "sports\n",
        },
    )
    flat = corpus_scan(spark, corpus)
    from kwtally.operators.counts import keyword_counts
    from kwtally.operators.hits import keyword_filter

    got = {r["entity"]: r["cnt"] for r in keyword_counts(keyword_filter(flat)).collect()}
    assert got == {"New York": 1, "a+b": 1, "50%": 1, "Québec": 1, "z.gz": 1, "bom": 1, "bad": 1}
    deep = {r["entity"] for r in keyword_counts(keyword_filter(corpus_scan(spark, corpus, recursive=True))).collect()}
    assert "in" in deep and "_hid" not in deep
