"""Keyword rankings over plain tables with a text column.

Every row of these tables counts, repeats included; rows with a null entity
are dropped and null text has no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kwtally.operators.counts import keyword_counts
from kwtally.operators.hits import keyword_filter
from kwtally.operators.ranking import top_k_per_keyword
from kwtally.sources.lines import read_table, text_corpus

# Keywords for the multilingual sample tables: a frequent English word, German
# and Spanish function words, and a rare word that ties across the rank cut.
SAMPLE_KEYWORDS = ("the", "und", "que", "orre")


def table_counts(
    spark: SparkSession, data_dir: str, table: str, entity: str, text: str, keywords=SAMPLE_KEYWORDS
) -> DataFrame:
    """``entity, keyword, cnt`` for the text column of any stored table."""
    corpus = text_corpus(read_table(spark, data_dir, table), entity, text)
    return keyword_counts(keyword_filter(corpus, keywords))


def documents_source_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """``keyword, rnk, entity, cnt``: the three sources using each keyword most."""
    return top_k_per_keyword(table_counts(spark, data_dir, "documents", "source", "text"), 3)


def pages_url_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """``keyword, rnk, entity, cnt``: the three pages using each keyword most, markup included."""
    return top_k_per_keyword(table_counts(spark, data_dir, "pages", "url", "html"), 3)


def conversations_role_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``entity, keyword, cnt``: keyword hits per speaker role over all turns."""
    return table_counts(spark, data_dir, "conversations", "role", "text")
