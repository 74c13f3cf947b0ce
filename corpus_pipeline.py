"""From raw documents to a weighted training corpus, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written to the cluster's shared folder and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtally.llm.decontamination import without_leaks
from kwtally.llm.line_dedup import drop_boilerplate
from kwtally.llm.mixing import with_rates
from kwtally.llm.quality import good_documents
from kwtally.llm.simhash import one_of_each_group
from kwtally.llm.tables import saved
from kwtally.sources.lines import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return good_documents(docs, read_table(spark, data_dir, "labels"))


def drop_site_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take boilerplate lines of each source out of its documents."""
    cleaned = drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def add_rates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add how often to take each document so that domains reach their target shares."""
    return with_rates(docs, read_table(spark, data_dir, "labels"))


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_site_lines),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_leaks),
    ("mixing", add_rates),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; the last result, one row for each document left."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
