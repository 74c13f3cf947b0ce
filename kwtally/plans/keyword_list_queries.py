"""Counting for stored keyword lists (``keyword_lists``), all lists in one pass.

Entries are lower-cased; null, empty and entries holding a separator never
match. The corpus is matched once against the union of all lists' keywords
and the counts are then fanned out to the lists, so adding a list does not
add a pass over the text. A vocabulary matches most tokens, so copies of a
line are removed before tokenizing rather than per hit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtally.functions.text import keyword_column
from kwtally.operators.hits import keyword_table_counts
from kwtally.operators.ranking import top_k
from kwtally.plans.corpus_queries import lines
from kwtally.sources.lines import read_table

# List of the large vocabulary used for approximate corpus counts.
VOCABULARY_LIST_ID = 4


def list_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """``list_id, keyword``: the usable, distinct keywords of every list."""
    kw = read_table(spark, data_dir, "keyword_lists").select(
        "list_id", keyword_column("keyword").alias("keyword")
    )
    return kw.where(F.col("keyword").isNotNull()).distinct()


def _all_list_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    kws = list_keywords(spark, data_dir)
    counts = keyword_table_counts(lines(spark, data_dir), kws)
    return kws.join(counts, "keyword")


def keyword_list_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``list_id, entity, keyword, cnt`` for every keyword of every list."""
    return _all_list_counts(spark, data_dir).select("list_id", "entity", "keyword", "cnt")


def keyword_list_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """``list_id, keyword, rnk, entity, cnt``: top three entities per list keyword."""
    ranked = top_k(_all_list_counts(spark, data_dir), ["list_id", "keyword"], [F.desc("cnt"), "entity"], 3)
    return ranked.select("list_id", "keyword", "rnk", "entity", "cnt")


def sketched_vocabulary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``keyword, est_cnt`` over all lines for each keyword of the vocabulary list.

    The counts are exact: tokens meet the vocabulary in a semi-join (a
    measured broadcast, a shuffle join beyond it) and are aggregated per
    task before any shuffle, so memory per task stays bounded. Keywords without hits get 0, including entries holding a
    separator, which no token can equal.
    """
    entries = read_table(spark, data_dir, "keyword_lists").where(F.col("list_id") == VOCABULARY_LIST_ID)
    vocab = entries.select(F.lower("keyword").alias("keyword")).where(
        F.col("keyword").isNotNull() & (F.col("keyword") != "")
    )
    totals = keyword_table_counts(lines(spark, data_dir), vocab).groupBy("keyword").agg(
        F.sum("cnt").alias("cnt")
    )
    return vocab.distinct().join(totals, "keyword", "left").select(
        "keyword", F.coalesce("cnt", F.lit(0)).cast("long").alias("est_cnt")
    )
