"""What changes from one saved version of a page to the next."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kwtally.functions.text import entity_of_path, is_hidden, token_pieces
from kwtally.operators.hits import keyword_list
from kwtally.sources.lines import LINE_KEY


def page_versions(listing: DataFrame) -> DataFrame:
    """``entity, path, previous_path``: each listed file and the one that it replaced, by ``modified_at``, then path."""
    files = listing.select(entity_of_path("path").alias("entity"), "path", "modified_at").where(~is_hidden("entity"))
    before = F.lag("path").over(Window.partitionBy("entity").orderBy("modified_at", "path"))
    return files.select("entity", "path", before.alias("previous_path"))


def changed_lines(corpus: DataFrame, versions: DataFrame, keywords: Iterable[str] | None = None) -> DataFrame:
    """``path, line, hits, now, before``: how often a version and its predecessor have each line.

    Lines match by their text wherever they stand, and each copy matches one
    copy. ``hits`` counts the keywords in the line. Every line meets its like
    in a shuffle by version and text, so no page comes together in one task.
    """
    words = F.array(*map(F.lit, keyword_list(keywords)))
    hits = F.size(F.filter(F.transform(token_pieces("line"), F.lower), lambda token: F.array_contains(words, token)))
    lines = corpus.where("line is not null").dropDuplicates(list(LINE_KEY))
    replaced = versions.where("previous_path is not null")
    # A page's lines belong to its own version, and as what was there before to the next one.
    roles = replaced.select(F.col("path").alias("version"), "path", F.lit(True).alias("is_new")).unionByName(
        replaced.select(F.col("path").alias("version"), F.col("previous_path").alias("path"), F.lit(False).alias("is_new"))
    )
    return (
        lines.join(roles, "path")
        .groupBy("version", "line")
        .agg(F.count_if("is_new").alias("now"), F.count_if(~F.col("is_new")).alias("before"))
        .select(F.col("version").alias("path"), "line", hits.cast("long").alias("hits"), "now", "before")
    )


def version_changes(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """``entity, path, previous_path, kept, added, removed, added_hits, removed_hits`` for each version with a predecessor.

    ``changes`` are those of :func:`changed_lines`; versions without lines changed nothing.
    """
    more, fewer = (F.greatest(F.lit(0), F.col(a) - F.col(b)) for a, b in (("now", "before"), ("before", "now")))
    sums = {
        "kept": F.least("now", "before"),
        "added": more,
        "removed": fewer,
        "added_hits": more * F.col("hits"),
        "removed_hits": fewer * F.col("hits"),
    }
    found = changes.groupBy("path").agg(*(F.sum(value).cast("long").alias(name) for name, value in sums.items()))
    return versions.where("previous_path is not null").join(found, "path", "left").fillna(0, list(sums)).select(
        "entity", "path", "previous_path", *sums
    )
