"""Queries over saved counts reports, read back as lines (``report_lines``).

A run is one report folder: the path up to its last ``/``. Lines repeating
``(path, offset)`` count once. Malformed lines are set aside by the parser
(see :func:`kwtally.sources.reports.parse_report_lines`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtally.operators.counts import merge_counts as add_counts
from kwtally.operators.hits import keyword_table_counts
from kwtally.operators.ranking import number_rows, top_k, top_k_per_keyword
from kwtally.plans.corpus_queries import lines
from kwtally.sources.lines import read_table
from kwtally.sources.reports import counts_report_scan as scan_reports
from kwtally.sources.reports import counts_report_validate as validate_reports
from kwtally.sources.reports import parse_report_lines
from kwtally.sources.storage import checkpoint_dir, fresh_path


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored report lines ``path, offset, value``."""
    return read_table(spark, data_dir, "report_lines")


def counts_report_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, offset, run, entity, keyword, cnt`` of every well-formed line.

    Malformed lines go to a new folder ``malformed-report-lines-...`` under the
    session's checkpoint folder.
    """
    return scan_reports(report_lines(spark, data_dir), fresh_path(spark, "malformed-report-lines"))


def counts_report_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, offset, run, value, reason`` of every malformed line."""
    return validate_reports(report_lines(spark, data_dir))


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``entity, keyword, cnt, runs``: all saved reports added together."""
    return add_counts(scan_reports(report_lines(spark, data_dir)), with_runs=True)


def merged_report_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """``keyword, rnk, entity, cnt``: top three over all reports added together."""
    return top_k_per_keyword(add_counts(scan_reports(report_lines(spark, data_dir))), 3)


def report_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``run, entity, keyword, lines, min_cnt, max_cnt`` for keys written twice in a run."""
    good = scan_reports(report_lines(spark, data_dir))
    return (
        good.groupBy("run", "entity", "keyword")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("cnt").alias("min_cnt"),
            F.max("cnt").alias("max_cnt"),
        )
        .where(F.col("lines") >= 2)
    )


def report_keyword_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``run, keyword, lines, total``: each keyword's total within each report."""
    good = scan_reports(report_lines(spark, data_dir))
    return good.groupBy("run", "keyword").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("cnt").cast("long").alias("total")
    )


def report_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``run, part_files, lines, empty_lines, malformed, entities, status`` per report."""
    parsed = parse_report_lines(report_lines(spark, data_dir), keep_empty=True)
    summary = parsed.groupBy("run").agg(
        F.count_distinct("path").alias("part_files"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("value") == "", 1)).alias("empty_lines"),
        F.count("reason").alias("malformed"),
        F.count_distinct("entity").alias("entities"),
    )
    return summary.withColumn(
        "status", F.when(F.col("malformed") == 0, F.lit("ok")).otherwise(F.lit("failed"))
    )


def ranked_runs(report_lines_df: DataFrame, k: int = 3) -> tuple[DataFrame, DataFrame]:
    """Rank each run alone: ``(ranking, failures)``.

    ``ranking`` is ``run, keyword, rnk, entity, cnt`` for runs whose lines
    are all well-formed; each line is a candidate, repeated keys included.
    ``failures`` lists each malformed line of the other runs.
    """
    parsed = parse_report_lines(report_lines_df)
    failures = validate_reports(parsed)
    # A large run's keywords are ranked in several tasks. Leaving out failed runs first would bring all its lines together.
    good = parsed.where(F.col("reason").isNull()).repartition("run", "keyword")
    best = top_k(good, ["run", "keyword"], [F.desc("cnt"), "entity"], k)
    ranking = best.join(failures.select("run").distinct(), "run", "left_anti")
    return ranking.select("run", "keyword", "rnk", "entity", "cnt"), failures


def report_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What moved between consecutive saved reports.

    Runs are taken in folder-name order (run folders are numbered). Each
    run's counts add its well-formed lines per ``(entity, keyword)``. For
    every run after the first: ``run, previous_run, entity, keyword,
    previous_cnt, cnt, change`` for each key whose count differs from the
    run before, a key missing from a run counting 0.
    """
    good = scan_reports(report_lines(spark, data_dir))
    per_run = good.groupBy("run", "entity", "keyword").agg(F.sum("cnt").cast("long").alias("cnt"))
    runs = number_rows(good.select("run").distinct(), ["run"], name="idx")
    order = runs.select("run", "idx")
    current = per_run.join(order, "run")
    following = current.select(
        (F.col("idx") + 1).alias("idx"), "entity", "keyword", F.col("cnt").alias("previous_cnt")
    )
    last = runs.agg(F.max("idx")).scalar()
    paired = current.join(following, ["idx", "entity", "keyword"], "full_outer").where(
        (F.col("idx") > 1) & (F.col("idx") <= last)
    )
    names = order.select(F.col("idx"), F.col("run").alias("_run"))
    previous = order.select((F.col("idx") + 1).alias("idx"), F.col("run").alias("previous_run"))
    out = paired.join(names, "idx").join(previous, "idx").select(
        F.col("_run").alias("run"),
        "previous_run",
        "entity",
        "keyword",
        F.coalesce("previous_cnt", F.lit(0)).cast("long").alias("previous_cnt"),
        F.coalesce("cnt", F.lit(0)).cast("long").alias("cnt"),
    )
    return out.withColumn("change", F.col("cnt") - F.col("previous_cnt")).where(F.col("change") != 0)



def report_corpus_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """``run, same, changed, gone, missing``: each saved report against a fresh count of the corpus.

    Keys (entity and keyword) are reported with the count they have now, with
    another, without any hit now, or missing from the report although it has
    their keyword. The changed ones go, with both counts, to a new folder
    ``changed-report-keys-...`` under the session's checkpoint folder.
    """
    checkpoint_dir(spark)
    good = scan_reports(report_lines(spark, data_dir))
    # Sums of 64-bit counts may need more than 64 bits.
    total = F.sum(F.col("cnt").cast("decimal(20,0)")).alias("reported")
    reported = good.groupBy("run", "entity", "keyword").agg(total).checkpoint()
    counted = keyword_table_counts(lines(spark, data_dir), reported.select("keyword"))
    counted = counted.withColumnRenamed("cnt", "fresh").checkpoint()
    compared = reported.join(counted, ["entity", "keyword"], "left")
    changed = compared.where("reported <> fresh").select("run", "entity", "keyword", "reported", "fresh")
    changed.write.parquet(fresh_path(spark, "changed-report-keys"))
    keys = counted.groupBy("keyword").agg(F.count("*").alias("keys"))
    per_keyword = compared.groupBy("run", "keyword").agg(
        F.count_if(F.col("reported") == F.col("fresh")).alias("same"),
        F.count_if(F.col("reported") != F.col("fresh")).alias("changed"),
        F.count_if(F.col("fresh").isNull()).alias("gone"),
    )
    missing = F.coalesce("keys", F.lit(0)) - F.col("same") - F.col("changed")
    return (
        per_keyword.join(keys, "keyword", "left")
        .withColumn("missing", missing)
        .groupBy("run")
        .agg(*(F.sum(c).alias(c) for c in ("same", "changed", "gone", "missing")))
    )
