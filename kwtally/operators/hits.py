"""Keyword matching: find the keyword hits of each line.

A hit is a token whose Unicode default lower case equals a keyword. Only
hits leave the task that tokenized them, so the shuffles here move a small
fraction of the text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwtally.functions.text import DEFAULT_KEYWORDS, clean_keywords, token_pieces
from kwtally.sources.lines import LINE_KEY


def keyword_list(keywords: Iterable[str | None] | None, separators: str | None = None) -> list[str]:
    """Clean a keyword list; fail when nothing could ever match."""
    cleaned = clean_keywords(DEFAULT_KEYWORDS if keywords is None else keywords, separators)
    if not cleaned:
        raise ValueError("no usable keyword: each is null, empty or holds a separator")
    return cleaned


def keyword_filter(
    corpus: DataFrame, keywords: Iterable[str] | None = None, separators: str | None = None
) -> DataFrame:
    """Hits per line and keyword: ``path, offset, entity, keyword, hits``.

    Each token keeps its position in the line, so copies of a line (rows
    sharing ``path`` and ``offset``) yield the same positions and
    ``count_distinct`` counts every occurrence once. The hits are hashed on
    the line key, so a very large file or entity spreads over all tasks.

    A corpus without a line key (a plain table where every row counts) gets
    one row per hit with ``hits = 1`` instead. ``separators`` replaces the
    default separator set (CR and LF always separate).
    """
    words = keyword_list(keywords, separators)
    keyed = all(c in corpus.columns for c in LINE_KEY)
    if not keyed:
        return (
            corpus.select("entity", F.explode(token_pieces("line", separators)).alias("token"))
            .select("entity", F.lower("token").alias("keyword"))
            .where(F.col("keyword").isin(words))
            .withColumn("hits", F.lit(1).cast("long"))
        )
    found = (
        corpus.select(*LINE_KEY, "entity", F.posexplode(token_pieces("line", separators)).alias("pos", "token"))
        .select(*LINE_KEY, "entity", "pos", F.lower("token").alias("keyword"))
        .where(F.col("keyword").isin(words))
    )
    return _per_line(found)


def _per_line(found: DataFrame) -> DataFrame:
    """Count each line's distinct hit positions per keyword.

    Hashing the hits on the line key satisfies both steps of the distinct
    count, so the hits cross the network once.
    """
    return (
        found.repartition(*LINE_KEY)
        .groupBy(*LINE_KEY, "entity", "keyword")
        .agg(F.count_distinct("pos").alias("hits"))
    )


def keyword_table_counts(corpus: DataFrame, keywords: DataFrame, separators: str | None = None) -> DataFrame:
    """``entity, keyword, cnt`` for a keyword table whose words are frequent.

    With a large vocabulary most tokens are hits, so copies of a line are
    removed before tokenizing (one shuffle of the line text, hashed on the
    line key) and hits are then counted per entity and keyword with partial
    aggregation; no per-hit row crosses the network.
    """
    words = keywords.select("keyword").where(F.col("keyword").isNotNull()).distinct()
    if all(c in corpus.columns for c in LINE_KEY):
        corpus = corpus.dropDuplicates(list(LINE_KEY))
    pieces = corpus.select("entity", F.explode(token_pieces("line", separators)).alias("token"))
    found = pieces.select("entity", F.lower("token").alias("keyword")).join(words, "keyword", "left_semi")
    return found.groupBy("entity", "keyword").agg(F.count(F.lit(1)).alias("cnt"))
