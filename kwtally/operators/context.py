"""What stands around keywords, and forms of them that aren't hits."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwtally.functions.text import token_pieces, tokens
from kwtally.operators.hits import keyword_list
from kwtally.sources.lines import LINE_KEY, distinct_lines
from kwtally.sources.storage import checkpoint_dir


def missed_keyword_forms(corpus: DataFrame, keywords: Iterable[str] | None = None) -> DataFrame:
    """``keyword, form, cnt, entities``: lower-cased tokens that hold a keyword and more.

    A form that holds two keywords has a row for each. Only such tokens leave
    the task that found them; copies of a line are removed by their positions.
    """
    words = keyword_list(keywords)
    holds = [F.when(F.col("form").contains(w) & (F.col("form") != w), w) for w in words]
    found = (
        corpus.select(*LINE_KEY, "entity", F.posexplode(token_pieces("line")).alias("pos", "token"))
        .select(*LINE_KEY, "entity", "pos", F.lower("token").alias("form"))
        .where(reduce(Column.__or__, (F.col("form").contains(w) for w in words)))
        .repartition(*LINE_KEY)
        .dropDuplicates([*LINE_KEY, "pos"])
    )
    forms = found.select("entity", "form", F.explode(F.array_compact(F.array(*holds))).alias("keyword"))
    per_entity = forms.groupBy("keyword", "form", "entity").agg(F.count("*").alias("cnt"))
    return per_entity.groupBy("keyword", "form").agg(F.sum("cnt").alias("cnt"), F.count("*").alias("entities"))


def keyword_neighbours(corpus: DataFrame, keywords: Iterable[str] | None = None) -> DataFrame:
    """``keyword, neighbour, before, after, lift``: the tokens directly beside each keyword's hits.

    ``before`` and ``after`` count the hits that the neighbour precedes and
    follows; ``lift`` compares them with chance, given how frequent both words
    are. One pass counts each word by the keywords at its sides, which gives
    all the numbers needed.
    """
    checkpoint_dir(corpus.sparkSession)
    words = keyword_list(keywords)
    lowered = distinct_lines(corpus).select(F.transform(tokens("line"), lambda t: F.lower(t)).alias("words"))

    def keyword_at(place: Column) -> Column:
        return F.when(F.get("words", place).isin(words), F.get("words", place))

    places = F.transform(
        "words",
        lambda w, i: F.struct(w.alias("word"), keyword_at(i - 1).alias("left"), keyword_at(i + 1).alias("right")),
    )
    seen = lowered.select(F.inline(places)).groupBy("word", "left", "right").agg(F.count("*").alias("n")).checkpoint()

    none = F.lit(0).cast("long")
    sides = F.array(
        F.struct(F.col("right").alias("keyword"), F.col("n").alias("before"), none.alias("after")),
        F.struct(F.col("left").alias("keyword"), none.alias("before"), F.col("n").alias("after")),
    )
    beside = seen.select("word", F.inline(sides)).where("keyword is not null").groupBy("keyword", "word")
    beside = beside.agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    times = seen.groupBy("word").agg(F.sum("n").alias("times"))
    hits = times.where(F.col("word").isin(words)).select(F.col("word").alias("keyword"), F.col("times").alias("hits"))
    together = (F.col("before") + F.col("after")).cast("double")
    lift = together * seen.select(F.sum("n")).scalar() / (F.lit(2.0) * F.col("hits") * F.col("times"))
    return beside.join(times, "word").join(hits, "keyword").select(
        "keyword", F.col("word").alias("neighbour"), "before", "after", lift.alias("lift")
    )
