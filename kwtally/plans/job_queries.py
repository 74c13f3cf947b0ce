"""The jobs run over the stored tables, writing into the checkpoint folder.

Each function writes fresh output folders under the session's checkpoint
folder and returns what the job returns (or, for the sinks, the written
lines read back in file order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kwtally.operators.counts import keyword_counts
from kwtally.operators.hits import keyword_filter
from kwtally.operators.ranking import top_k_per_keyword
from kwtally.plans import jobs
from kwtally.plans.corpus_queries import lines
from kwtally.plans.report_queries import report_lines
from kwtally.sources.reports import counts_report_sink as write_counts
from kwtally.sources.reports import ranking_report_sink as write_ranking
from kwtally.sources.reports import read_report_folder
from kwtally.sources.storage import fresh_path


def count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``entity, keyword, cnt`` after writing the sorted counts report."""
    return jobs.count_job(lines(spark, data_dir), fresh_path(spark, "counts-report"))


def keyword_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """``keyword, rnk, entity, cnt`` after writing the counts and ranking reports."""
    return jobs.keyword_ranking(
        lines(spark, data_dir), fresh_path(spark, "counts-report"), fresh_path(spark, "ranking-report")
    )


def counts_report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_no, value``: the written counts report read back in file order."""
    out = fresh_path(spark, "counts-report")
    write_counts(keyword_counts(keyword_filter(lines(spark, data_dir))), out)
    return read_report_folder(spark, out)


def ranking_report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_no, value``: the written ranking report read back in file order."""
    out = fresh_path(spark, "ranking-report")
    write_ranking(top_k_per_keyword(keyword_counts(keyword_filter(lines(spark, data_dir))), 3), out)
    return read_report_folder(spark, out)


def rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``run, keyword, rnk, entity, cnt`` after writing one ranking report per sound run."""
    return jobs.rank_runs(
        report_lines(spark, data_dir), fresh_path(spark, "ranking-reports"), fresh_path(spark, "failed-runs")
    )
