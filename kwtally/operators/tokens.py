"""Token operators: split lines into tokens and count token frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwtally.functions.text import token_count, token_pieces
from kwtally.sources.lines import LINE_KEY, distinct_lines


def _has_line_key(corpus: DataFrame) -> bool:
    return all(c in corpus.columns for c in LINE_KEY)


def tokenize(corpus: DataFrame, separators: str | None = None) -> DataFrame:
    """One row per token occurrence: ``entity, token`` (case kept).

    A corpus with a line key has its copies removed first, so each line is
    tokenized once. ``separators`` replaces the default separator set.
    """
    if _has_line_key(corpus):
        corpus = distinct_lines(corpus)
    pieces = corpus.select("entity", F.explode(token_pieces("line", separators)).alias("token"))
    return pieces.where(F.col("token") != "")


def lowercase_tokens(token_rows: DataFrame) -> DataFrame:
    """Lower-case the ``token`` column by Unicode default case mapping."""
    return token_rows.withColumn("token", F.lower("token"))


def token_frequencies(token_rows: DataFrame) -> DataFrame:
    """``token, cnt``: occurrences of each distinct token (partial counts per task)."""
    return token_rows.groupBy("token").agg(F.count(F.lit(1)).alias("cnt"))


def entity_token_counts(token_rows: DataFrame) -> DataFrame:
    """``entity, token, cnt``: occurrences of each token within each entity."""
    return token_rows.groupBy("entity", "token").agg(F.count(F.lit(1)).alias("cnt"))


def line_token_totals(corpus: DataFrame, separators: str | None = None) -> DataFrame:
    """``entity, tokens``: all token occurrences of each entity.

    Only the token count of each line travels: copies of a line are matched
    on the line key, never by moving the text.
    """
    sized = corpus.select(*[c for c in LINE_KEY if c in corpus.columns], "entity",
                          token_count("line", separators).cast("long").alias("n"))
    if _has_line_key(corpus):
        sized = sized.groupBy(*LINE_KEY).agg(F.first("entity").alias("entity"),
                                             F.max("n").alias("n"))
    return sized.groupBy("entity").agg(F.sum("n").alias("tokens")).where(F.col("tokens") > 0)


def file_token_use(corpus: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """``path, tokens`` and a column of hits for each keyword, in one pass over the text.

    Only the counts of each line travel, and copies of a line count once.
    """
    lowered = F.transform(token_pieces("line"), F.lower)
    uses = lambda keyword: F.size(F.filter("words", lambda token: token == keyword)).alias(keyword)
    lines = corpus.select(*LINE_KEY, token_count("line").alias("tokens"), lowered.alias("words"))
    lines = lines.select(*LINE_KEY, "tokens", *map(uses, keywords)).dropDuplicates(list(LINE_KEY))
    return lines.groupBy("path").agg(*(F.sum(c).cast("long").alias(c) for c in ("tokens", *keywords)))
