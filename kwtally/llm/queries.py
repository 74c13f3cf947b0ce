"""The corpus operators applied to whole stored tables.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtally.llm.collocations import collocations
from kwtally.llm.decontamination import leaked_items
from kwtally.llm.embedding_dedup import near_duplicate_vectors
from kwtally.llm.line_dedup import drop_boilerplate
from kwtally.llm.mixing import mix_to_targets
from kwtally.llm.personal_data import find_personal_data
from kwtally.llm.quality import score_documents
from kwtally.llm.secrets import find_secrets
from kwtally.llm.simhash import near_duplicates
from kwtally.llm.token_counts import read_pieces, token_counts
from kwtally.llm.url_filter import ALLOW, BLOCK, filter_urls
from kwtally.llm.warc import archive_pages
from kwtally.sources.lines import read_table


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct links and linked group of every row of ``embeddings``, within its label."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    return drop_boilerplate(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which items of ``benchmark``."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain posteriors and sampling rate of every document."""
    return mix_to_targets(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every document, with the pieces that the folder TOKENIZER_DIR holds."""
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts(read_table(spark, data_dir, "documents"), pieces)


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record in the archives written from ``pages``, as a capture history."""
    return archive_pages(read_table(spark, data_dir, "pages"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens."""
    return find_secrets(read_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return find_personal_data(read_table(spark, data_dir, "documents"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked.

    The number that ends an address's path is that of the page's document, so
    ``labels`` tells which addresses led to poor or toxic texts.
    """
    pages = read_table(spark, data_dir, "pages")
    document = F.nullif(F.regexp_extract("url", r"://[^?#]*/(\d+)", 1), F.lit("")).try_cast("long")
    poor = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.when(poor, BLOCK).otherwise(ALLOW).alias("verdict"))
    return filter_urls(pages, pages.select("url", document.alias("doc_id")).join(labels, "doc_id"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language in ``documents`` whose words belong together most."""
    return collocations(read_table(spark, data_dir, "documents"))
