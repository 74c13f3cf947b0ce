"""Queries that look closer at how pages use keywords: where, when, in which forms, and what changed.

Each function takes a session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtally.functions.text import DEFAULT_KEYWORDS
from kwtally.operators import bursts, phrases, placement, spelling, tokens, versions
from kwtally.plans.corpus_queries import lines
from kwtally.plans.keyword_list_queries import list_keywords
from kwtally.plans.table_queries import SAMPLE_KEYWORDS
from kwtally.sources.lines import read_table
from kwtally.sources.storage import fresh_path
from kwtally.sources.timeline import utc_day

# Sample phrases: frequent and rare ones, one within another, and one that compounds hide.
SAMPLE_PHRASES = (
    "sports politics",
    "politics education",
    "sports politics education agriculture",
    "in education",
    "the sports",
    "agri culture",
)


def visible_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``url, keyword, visible, markup``: hits that readers of a web page see, and hits in its markup."""
    return placement.visible_and_markup_hits(read_table(spark, data_dir, "pages"), "url", "html", SAMPLE_KEYWORDS)


def shared_line_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``entity, keyword, own, shared``: hits in an entity's own text, and in menus and footers that other regions have too."""
    return placement.own_and_shared_hits(lines(spark, data_dir))


def keyword_phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``entity, phrase, cnt``: how often each entity uses keywords of several words."""
    return phrases.phrase_counts(lines(spark, data_dir), SAMPLE_PHRASES)


def misspelled_keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """``keyword, form, cnt, entities``: likely misspellings of all stored keywords."""
    found = tokens.entity_token_counts(tokens.lowercase_tokens(tokens.tokenize(lines(spark, data_dir))))
    return spelling.misspellings(found, list_keywords(spark, data_dir))


def keyword_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``keyword, start_day, end_day, hits, expected``: periods in which a keyword was used far more than usual.

    Days are those on which listed files were modified, as long as the files hold text.
    """
    listing = read_table(spark, data_dir, "crawl_files").select("path", utc_day("modified_at").alias("day"))
    files = tokens.file_token_use(lines(spark, data_dir), DEFAULT_KEYWORDS).join(listing, "path")
    days = files.groupBy("day").agg(*(F.sum(c).alias(c) for c in ("tokens", *DEFAULT_KEYWORDS))).where("tokens > 0")
    uses = F.array(*(F.struct(F.lit(k).alias("keyword"), F.col(k).alias("hits")) for k in DEFAULT_KEYWORDS))
    return bursts.keyword_bursts(days.select("day", "tokens", F.inline(uses)))


def page_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and keyword hits that each saved version of a page added and removed.

    The lines themselves are written as a table to the checkpoint folder first.
    """
    pages = versions.page_versions(read_table(spark, data_dir, "crawl_files"))
    out = fresh_path(spark, "changed-lines")
    versions.changed_lines(lines(spark, data_dir), pages).write.parquet(out)
    return versions.version_changes(pages, spark.read.parquet(out))
