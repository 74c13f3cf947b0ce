"""Where keyword hits stand: in visible text or markup, in a page's own lines or in shared ones."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwtally.functions.text import token_pieces
from kwtally.operators.hits import keyword_list
from kwtally.sources.lines import LINE_KEY

# Comments, scripts and styles with their content, and other tags; each runs to the end when it is not closed.
MARKUP = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(script|style)(?=[\s/>]|\z)(?:[^>]*>.*?(?:</\1(?=[\s/>]|\z)[^>]*(?:>|\z)|\z)|[^>]*\z)"
    r"|<[a-z/!?][^>]*(?:>|\z)"
)
# One of these may end a file's name without making it another region.
FILE_ENDINGS = r"\.(?:html|txt|gz)$"


def visible_text(html: Column | str) -> Column:
    """What a reader sees of a page's HTML; a space stands for each piece of markup."""
    return F.regexp_replace(html, MARKUP, " ")


def visible_and_markup_hits(pages: DataFrame, key: str, html: str, keywords: Iterable[str] | None = None) -> DataFrame:
    """``key, keyword, visible, markup`` for every keyword in the HTML of each ``key``.

    ``visible`` counts hits in visible text, ``markup`` all others. Rows that
    share a key are added up, rows without one are dropped, and null HTML has
    no hits.
    """
    words = keyword_list(keywords)
    texts = F.array(F.struct(F.lit(1).alias("seen"), visible_text(html).alias("text")), F.struct(F.lit(0).alias("seen"), F.col(html).alias("text")))
    hits = (
        pages.where(F.col(key).isNotNull())
        .select(key, F.inline(texts))
        .select(key, "seen", F.explode(token_pieces("text")).alias("token"))
        .select(key, "seen", F.lower("token").alias("keyword"))
        .where(F.col("keyword").isin(words))
    )
    visible = F.count_if(F.col("seen") == 1)
    return hits.groupBy(key, "keyword").agg(visible.alias("visible"), (F.count_if(F.col("seen") == 0) - visible).alias("markup"))


def own_and_shared_hits(corpus: DataFrame, keywords: Iterable[str] | None = None) -> DataFrame:
    """``entity, keyword, own, shared``: hits in a region's own lines and in lines that other regions have too.

    ``corpus`` has the columns ``path, offset, entity, line``; copies of a line
    count once. Entities that differ only in a final ``.html``, ``.txt`` or
    ``.gz`` are one region, and repeats within it don't make a line shared.
    Only lines with hits are compared, since equal lines have equal hits; they
    are added up for each entity before they meet.
    """
    words = F.array(*map(F.lit, keyword_list(keywords)))
    found = F.filter(F.transform(token_pieces("line"), F.lower), lambda token: F.array_contains(words, token))
    lines = (
        corpus.select(*LINE_KEY, "entity", "line", found.alias("found"))
        .where(F.size("found") > 0)
        .dropDuplicates(list(LINE_KEY))
        .groupBy("line", "entity", "found")
        .agg(F.count("*").alias("times"))
        .withColumn("region", F.regexp_replace("entity", FILE_ENDINGS, ""))
    )
    shared = lines.groupBy("line").agg((F.min("region") != F.max("region")).alias("is_shared"))
    hits = lines.join(shared, "line").select("entity", "times", "is_shared", F.explode("found").alias("keyword"))
    total = lambda shared: F.sum(F.when(F.col("is_shared") == shared, F.col("times")).otherwise(0)).cast("long")
    return hits.groupBy("entity", "keyword").agg(total(False).alias("own"), total(True).alias("shared"))
