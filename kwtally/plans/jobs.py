"""End-to-end jobs: corpus to counts report, counts report to ranking report.

Every job writes its output folders itself, refuses folders that already
exist and lets any failure propagate, so a failed step fails the run.
Counts that feed two outputs are checkpointed to the session's checkpoint
folder once, so the corpus is tokenized a single time and a lost executor
does not force a rescan.
"""

from __future__ import annotations

from collections.abc import Iterable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtally.functions.text import DEFAULT_TOP_K
from kwtally.operators.counts import keyword_counts
from kwtally.operators.hits import keyword_filter
from kwtally.operators.ranking import top_k_per_keyword
from kwtally.plans.report_queries import ranked_runs
from kwtally.sources.lines import corpus_scan
from kwtally.sources.reports import (
    counts_report_sink,
    parse_report_lines,
    ranking_line,
    ranking_report_sink,
    report_lines_from_folder,
)
from kwtally.sources.storage import checkpoint_dir

# How many runs' reports one task writes, on average. Each is a file, which takes longer to create than to fill.
REPORTS_PER_TASK = 100


def _counts(corpus: DataFrame, keywords: Iterable[str] | None) -> DataFrame:
    checkpoint_dir(corpus.sparkSession)
    return keyword_counts(keyword_filter(corpus, keywords)).checkpoint(eager=True)


def count_job(
    corpus: DataFrame, counts_path: str, keywords: Iterable[str] | None = None, single_file: bool = False
) -> DataFrame:
    """Count keyword hits per entity and write the sorted counts report.

    Returns the counts that were written (``entity, keyword, cnt``).
    """
    counts = _counts(corpus, keywords)
    counts_report_sink(counts, counts_path, single_file)
    return counts


def count_job_on_folder(
    spark: SparkSession,
    corpus_path: str,
    counts_path: str,
    keywords: Iterable[str] | None = None,
    recursive: bool = False,
) -> DataFrame:
    """:func:`count_job` over a folder of text or HTML files."""
    return count_job(corpus_scan(spark, corpus_path, recursive), counts_path, keywords)


def keyword_ranking(
    corpus: DataFrame,
    counts_path: str,
    ranking_path: str,
    keywords: Iterable[str] | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """The whole program: write the counts report and the top-``k`` ranking report.

    Returns the ranking ``keyword, rnk, entity, cnt``, computed from the same
    checkpointed counts that went into the counts report.
    """
    counts = _counts(corpus, keywords)
    counts_report_sink(counts, counts_path)
    ranking = top_k_per_keyword(counts, k)
    ranking_report_sink(ranking, ranking_path)
    return ranking


def rank_job(spark: SparkSession, counts_path: str, ranking_path: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Rank a saved counts report folder without reading the corpus again.

    Every line is validated first; a malformed line fails the job with its
    file and text. Repeated keys are ranked as separate lines.
    """
    checkpoint_dir(spark)
    parsed = parse_report_lines(report_lines_from_folder(spark, counts_path)).checkpoint(eager=True)
    bad = parsed.where(F.col("reason").isNotNull()).select("path", "value", "reason").limit(1).collect()
    if bad:
        row = bad[0]
        raise ValueError(f"malformed report line ({row['reason']}) in {row['path']}: {row['value']!r}")
    ranking = top_k_per_keyword(parsed.select("entity", "keyword", "cnt"), k)
    ranking_report_sink(ranking, ranking_path)
    return ranking


def rank_runs(report_lines: DataFrame, ranking_path: str, failures_path: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Rank every run of a report-line table alone and write one report per run.

    Runs holding a malformed line are not ranked; their lines are written to
    ``failures_path`` (Parquet, with path, offset, value and reason). The
    ranking reports go to ``ranking_path/run=<path of the run's folder>/``, so
    runs that share a folder name keep apart.
    """
    checkpoint_dir(report_lines.sparkSession)
    ranking, failures = ranked_runs(report_lines, k)
    ranking = ranking.checkpoint(eager=True)
    failures.write.mode("errorifexists").parquet(failures_path)
    # Without a number, Spark would join partitions by their few bytes until one task writes all files.
    tasks = max(1, ceil(ranking.select("run").distinct().count() / REPORTS_PER_TASK))
    lines = ranking.repartition(tasks, "run").sortWithinPartitions("run", "keyword", "rnk")
    lines.select("run", ranking_line().alias("value")).write.mode("errorifexists").partitionBy("run").text(ranking_path)
    return ranking
