"""Likely misspellings of keywords."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORTEST = 5


def _with_one_left_out(word: str) -> Column:
    """``word`` and every word that leaving out one of its characters gives."""
    place = F.sequence(F.lit(1), F.length(word))
    shorter = F.transform(place, lambda i: F.concat(F.substring(F.col(word), F.lit(1), i - 1), F.substring(F.col(word), i + 1, F.length(word))))
    return F.array_distinct(F.array_append(shorter, F.col(word)))


def _is_one_swap(a: str, b: str) -> Column:
    """Whether swapping two neighbouring characters of ``a`` gives ``b``."""
    part = lambda i, n: F.substring(F.col(a), i, n)
    swapped = lambda i: F.concat(part(F.lit(1), i - 1), part(i + 1, F.lit(1)), part(i, F.lit(1)), part(i + 2, F.length(a)))
    return (F.length(a) == F.length(b)) & F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: swapped(i) == F.col(b))


def misspellings(token_counts: DataFrame, keywords: DataFrame) -> DataFrame:
    """``keyword, form, cnt, entities``: words that one edit turns into a keyword.

    ``token_counts`` holds ``entity, token, cnt`` in lower case, ``keywords``
    one ``keyword`` a row. A form has only letters and is no keyword; an edit
    inserts, deletes or replaces a character or swaps two neighbours. Keywords
    of fewer than ``SHORTEST`` characters have too many neighbours and are left
    out. A form close to several keywords has a row for each.

    Two words are one edit apart only if leaving out a character at most on
    each side makes them equal. They meet in a join on what is left, which
    needs a few rows for each distinct word and compares no word with all others.
    """
    known = keywords.select("keyword").where("keyword is not null").distinct()
    forms = (
        token_counts.where(F.col("token").rlike(r"^\p{L}+$") & (F.length("token") >= SHORTEST - 1))
        .groupBy(F.col("token").alias("form"))
        .agg(F.sum("cnt").cast("long").alias("cnt"), F.count_distinct("entity").alias("entities"))
        .join(known, F.col("form") == F.col("keyword"), "left_anti")
    )
    near = known.where(F.length("keyword") >= SHORTEST).select("keyword", F.explode(_with_one_left_out("keyword")).alias("left"))
    return (
        forms.select("*", F.explode(_with_one_left_out("form")).alias("left"))
        .join(near, "left")
        .drop("left")
        .distinct()
        .where((F.levenshtein("keyword", "form") == 1) | _is_one_swap("keyword", "form"))
        .select("keyword", "form", "cnt", "entities")
    )
