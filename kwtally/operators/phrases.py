"""Keywords of several words."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwtally.functions.text import token_pieces
from kwtally.operators.counts import keyword_counts
from kwtally.sources.lines import LINE_KEY


def phrase_counts(corpus: DataFrame, phrases: Iterable[str]) -> DataFrame:
    """``entity, phrase, cnt``: how often each entity has the words of a phrase in a row.

    ``corpus`` has the columns ``path, offset, entity, line``; copies of a line
    count once. Words are tokens of one line in lower case, whatever separators
    stand between them. A phrase counts at every token where it starts, also
    within a longer phrase. Blank phrases never match. Only places where some
    phrase's first word stands leave the tokenizing task.
    """
    wanted = [p for p in dict.fromkeys(" ".join(p.lower().split()) for p in phrases) if p]
    if not wanted:
        raise ValueError("no phrase to count")
    lengths = sorted({p.count(" ") + 1 for p in wanted})
    words = F.transform(F.array_remove(token_pieces("line"), ""), F.lower)
    starts = corpus.select(*LINE_KEY, "entity", words.alias("words")).select(
        *LINE_KEY, "entity", "words", F.posexplode("words").alias("at", "word")
    )
    from_here = F.array(*(F.array_join(F.slice("words", F.col("at") + 1, n), " ") for n in lengths))
    found = (
        starts.where(F.col("word").isin(sorted({p.split()[0] for p in wanted})))
        .select(*LINE_KEY, "entity", "at", F.explode(F.array_distinct(from_here)).alias("keyword"))
        .where(F.col("keyword").isin(wanted))
        .repartition(*LINE_KEY)
        .groupBy(*LINE_KEY, "entity", "keyword")
        .agg(F.count_distinct("at").alias("hits"))
    )
    return keyword_counts(found).withColumnRenamed("keyword", "phrase")
