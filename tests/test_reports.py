"""Report lines: parsing, validation, sinks and round trips."""

import glob
import os
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from kwtally.plans import report_queries
from kwtally.plans.jobs import rank_runs
from kwtally.sources.reports import (
    counts_report_scan,
    counts_report_sink,
    counts_report_validate,
    parse_report_lines,
    ranking_report_sink,
    read_report_folder,
    report_lines_from_folder,
)
from kwtally.sources.storage import checkpoint_dir

# Made-up report lines, each with its parse, "skipped" or the reason it is rejected.
LINES = [
    ("Ohio:sports\t4", ("Ohio", "sports", 4)),
    ("New York:sports\t 7 ", ("New York", "sports", 7)),
    ("Ohio:sports\t3000000000", ("Ohio", "sports", 3000000000)),
    ("Ohio:tourism\t-1", ("Ohio", "tourism", -1)),
    ("Ohio:sports\t+12", ("Ohio", "sports", 12)),
    ("", "skipped"),
    ("Ohio:sports 4", "no_tab"),
    ("Ohio\t4", "no_colon"),
    ("Ohio:\t4", "no_colon"),
    ("Ohio:sports\tmany", "bad_count"),
    ("Ohio:sports\t1.5", "bad_count"),
    ("Ohio:sports\t", "bad_count"),
    ("Ohio:sports\t99999999999999999999", "bad_count"),
    ("a:b:sports\t2", ("a:b", "sports", 2)),
    ("https://x.example/w:politics\t3", ("https://x.example/w", "politics", 3)),
    ("Ohio:sports\t4\textra", "extra_field"),
]


def _table(spark):
    rows = [("file:/r/run-1/part-r-00000", i, v) for i, (v, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, "path string, offset long, value string")


def test_parse_cases(spark):
    parsed = {r["offset"]: r for r in parse_report_lines(_table(spark), keep_empty=True).collect()}
    for i, (_, want) in enumerate(LINES):
        row = parsed[i]
        if want == "skipped":
            assert row["reason"] is None and row["entity"] is None
        elif isinstance(want, str):
            assert row["reason"] == want, LINES[i]
        else:
            assert (row["entity"], row["keyword"], row["cnt"]) == want, LINES[i]
            assert row["run"] == "file:/r/run-1"


def test_scan_quarantines_malformed(spark, workdir):
    quarantine = os.path.join(workdir, "bad")
    good = counts_report_scan(_table(spark), quarantine=quarantine)
    bad = spark.read.parquet(quarantine)
    assert good.count() == sum(1 for _, w in LINES if isinstance(w, tuple))
    assert bad.count() == sum(1 for _, w in LINES if isinstance(w, str) and w != "skipped")
    assert bad.count() == counts_report_validate(_table(spark)).count()


def test_copies_count_once(spark):
    rows = [("file:/r/run-1/p", 0, "a:sports\t1"), ("file:/r/run-1/p", 0, "a:sports\t1")]
    df = spark.createDataFrame(rows, "path string, offset long, value string")
    assert counts_report_scan(df).count() == 1


def _counts(spark):
    rows = [("src10", "the", 3), ("src1", "the", 5), ("New York", "und", 2), ("Zed", "que", 7), ("a+b", "the", 1)]
    return spark.createDataFrame(rows, "entity string, keyword string, cnt long")


def test_counts_report_order_and_round_trip(spark, workdir):
    out = os.path.join(workdir, "counts")
    counts_report_sink(_counts(spark).repartition(5), out)
    lines = [r["value"] for r in read_report_folder(spark, out).orderBy("line_no").collect()]
    assert lines == ["New York:und\t2", "Zed:que\t7", "a+b:the\t1", "src1:the\t5", "src10:the\t3"]
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    in_name_order = []
    for part in parts:
        with open(os.path.join(out, part), encoding="utf-8") as fh:
            in_name_order += fh.read().splitlines()
    assert in_name_order == lines
    back = counts_report_scan(report_lines_from_folder(spark, out)).select("entity", "keyword", "cnt")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, _counts(spark).collect()))


def test_sink_refuses_existing_folder(spark, workdir):
    out = os.path.join(workdir, "counts")
    counts_report_sink(_counts(spark), out)
    with pytest.raises(Exception):
        counts_report_sink(_counts(spark), out)


def test_single_file_ranking(spark, workdir):
    out = os.path.join(workdir, "ranking")
    ranking = _counts(spark).withColumn("rnk", F.lit(1).cast("long"))
    ranking_report_sink(ranking, out, single_file=True)
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 1


def test_entity_with_tab_fails(spark, workdir):
    bad = spark.createDataFrame([("a\tb", "the", 1)], "entity string, keyword string, cnt long")
    with pytest.raises(Exception):
        counts_report_sink(bad, os.path.join(workdir, "bad"))


def test_read_counts_report_folder(spark, workdir):
    from kwtally.sources.reports import read_counts_report

    out = os.path.join(workdir, "counts")
    counts_report_sink(_counts(spark), out)
    back = read_counts_report(spark, out).select("entity", "keyword", "cnt")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, _counts(spark).collect()))


def test_rank_runs_writes_one_sorted_report_per_sound_run(spark, workdir):
    # Made-up saved reports: r/run-1 and s/run-1 are sound, run-2 holds a malformed line.
    rows = [
        ("file:/r/run-1/part-r-00000", 0, "A:sports\t3"),
        ("file:/r/run-1/part-r-00000", 11, "B:sports\t5"),
        ("file:/r/run-1/part-r-00001", 0, "A:politics\t2"),
        ("file:/r/run-1/part-r-00001", 13, "C:sports\t5"),
        ("file:/r/run-2/part-r-00000", 0, "A:sports\t9"),
        ("file:/r/run-2/part-r-00000", 11, "broken line"),
        ("file:/s/run-1/part-r-00000", 0, "D:sports\t1"),
    ]
    lines = spark.createDataFrame(rows, "path string, offset long, value string")
    out, failed = os.path.join(workdir, "rankings"), os.path.join(workdir, "failed")
    ranking = rank_runs(lines, out, failed)
    assert sorted(tuple(r) for r in ranking.collect()) == [
        ("file:/r/run-1", "politics", 1, "A", 2),
        ("file:/r/run-1", "sports", 1, "B", 5),
        ("file:/r/run-1", "sports", 2, "C", 5),
        ("file:/r/run-1", "sports", 3, "A", 3),
        ("file:/s/run-1", "sports", 1, "D", 1),
    ]
    written = {}
    for row in spark.read.text(out).select("run", "value", "_metadata.file_name").orderBy("file_name").collect():
        written.setdefault(row.run, []).append(row.value)
    assert written == {
        "file:/r/run-1": ["politics:2\tA", "sports:5\tB", "sports:5\tC", "sports:3\tA"],
        "file:/s/run-1": ["sports:1\tD"],
    }
    assert [tuple(r) for r in spark.read.parquet(failed).select("run", "value", "reason").collect()] == [
        ("file:/r/run-2", "broken line", "no_tab")
    ]


def test_rank_runs_divides_many_reports_among_tasks(spark, workdir):
    lines = spark.range(250).selectExpr("concat('r/run-', id, '/part-0') path", "0L offset", "'A:sports\t3' value")
    assert rank_runs(lines, f"{workdir}/rankings", f"{workdir}/failed").count() == 250
    files = [os.path.basename(f) for f in glob.glob(f"{workdir}/rankings/run=*/part-*")]
    assert len(files) == 250 and len({f.split("-")[1] for f in files}) == 3


def test_lines_of_unknown_files_are_ranked(spark):
    # Made-up lines: one file isn't known, and r holds a malformed line.
    found = [(None, 0, "A:sports\t3"), ("r/part-0", 0, "B:sports\t5"), ("r/part-0", 9, "broken")]
    ranking, failures = report_queries.ranked_runs(spark.createDataFrame(found, "path string, offset long, value string"))
    assert [tuple(r) for r in ranking.collect()] == [("", "sports", 1, "A", 3)] and failures.count() == 1


def test_rank_runs_without_lines(spark, workdir):
    lines = spark.createDataFrame([("r/run-1/part-0", 0, "")], "path string, offset long, value string")
    assert rank_runs(lines, f"{workdir}/rankings", f"{workdir}/failed").count() == 0
    assert glob.glob(f"{workdir}/rankings/run=*") == []


def test_single_file_is_in_order(spark, workdir):
    counts = spark.range(20_000).selectExpr("cast(id * 7919 % 20000 as string) entity", "'k' keyword", "id cnt").repartition(9)
    counts_report_sink(counts, f"{workdir}/report", single_file=True)
    files = [f for f in os.listdir(f"{workdir}/report") if f.startswith("part-")]
    lines = open(f"{workdir}/report/{files[0]}", encoding="utf-8").read().splitlines()
    assert len(files) == 1 and lines == sorted(lines, key=lambda x: x.split(":")[0]) and len(lines) == 20_000


def test_carriage_return_after_a_count_is_malformed(spark):
    lines = spark.createDataFrame([("f", 0, "A:sports\t5\r"), ("f", 9, "A:sports\t5 ")], "path string, offset long, value string")
    assert {r.offset: r.reason for r in parse_report_lines(lines).collect()} == {0: "bad_count", 9: None}


def test_query_sets_malformed_lines_aside(spark, sf_small):
    before = set(glob.glob(f"{local_path(checkpoint_dir(spark))}/malformed-report-lines-*"))
    report_queries.counts_report_scan(spark, sf_small)
    (new,) = set(glob.glob(f"{local_path(checkpoint_dir(spark))}/malformed-report-lines-*")) - before
    want = sorted(map(tuple, report_queries.counts_report_validate(spark, sf_small).collect()))
    assert want and sorted(map(tuple, spark.read.parquet(new).collect())) == want


def local_path(uri):
    return urlparse(uri).path
