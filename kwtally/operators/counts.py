"""Aggregations over keyword hits: counts, merges, totals, rates and shares.

All of them aggregate with Spark's two-phase hash aggregation: each task
combines its own rows first, so a hot entity or keyword costs one row per
task in the shuffle, not one row per hit.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwtally.functions.text import DEFAULT_KEYWORDS, clean_keywords


def keyword_counts(line_hits: DataFrame) -> DataFrame:
    """``entity, keyword, cnt``: hits per entity and keyword; no zero rows."""
    return line_hits.groupBy("entity", "keyword").agg(F.sum("hits").cast("long").alias("cnt"))


def merge_counts(*counts: DataFrame, with_runs: bool = False) -> DataFrame:
    """Add count tables together by ``(entity, keyword)``.

    With ``with_runs``, each input row must carry a ``run`` column and the
    result also gives ``runs``, the number of distinct runs adding to a key.
    """
    if not counts:
        raise ValueError("merge_counts needs at least one table")
    cols = ["entity", "keyword", "cnt"] + (["run"] if with_runs else [])
    union = counts[0].select(*cols)
    for more in counts[1:]:
        union = union.unionByName(more.select(*cols))
    aggs = [F.sum("cnt").cast("long").alias("cnt")]
    if with_runs:
        aggs.append(F.count_distinct("run").alias("runs"))
    return union.groupBy("entity", "keyword").agg(*aggs)


def keyword_totals(counts: DataFrame) -> DataFrame:
    """``keyword, cnt``: each keyword's hits over the whole corpus."""
    return counts.groupBy("keyword").agg(F.sum("cnt").cast("long").alias("cnt"))


def keyword_matrix(
    counts: DataFrame, entities: DataFrame, keywords: Iterable[str] | None = None
) -> DataFrame:
    """Entity by keyword matrix with zeros: ``entity, keyword, cnt``.

    ``entities`` lists every entity to show (one column ``entity``). Each is
    paired with the keyword list, which is a fixed, small literal array, so
    the pairing is a per-row ``explode`` and no cross join.
    """
    words = clean_keywords(DEFAULT_KEYWORDS if keywords is None else keywords)
    grid = entities.select("entity").distinct().select(
        "entity", F.explode(F.array(*[F.lit(w) for w in words])).alias("keyword")
    )
    return grid.join(counts.select("entity", "keyword", "cnt"), ["entity", "keyword"], "left").select(
        "entity", "keyword", F.coalesce("cnt", F.lit(0)).cast("long").alias("cnt")
    )


def keyword_rates(counts: DataFrame, token_totals: DataFrame) -> DataFrame:
    """``entity, keyword, hits, tokens, rate``: hits per thousand tokens."""
    return counts.join(token_totals, "entity").select(
        "entity",
        "keyword",
        F.col("cnt").alias("hits"),
        "tokens",
        (F.lit(1000.0) * F.col("cnt") / F.col("tokens")).alias("rate"),
    )


def keyword_shares(counts: DataFrame) -> DataFrame:
    """``entity, keyword, cnt, share``: each keyword's part of the entity's hits."""
    per_entity = counts.groupBy("entity").agg(F.sum("cnt").alias("_total"))
    return counts.join(per_entity, "entity").select(
        "entity", "keyword", "cnt", (F.col("cnt") / F.col("_total")).cast("double").alias("share")
    )


def file_keyword_stats(line_hits: DataFrame) -> DataFrame:
    """``path, entity, keyword, lines, hits``: lines with a hit and hits per file."""
    return line_hits.groupBy("path", "entity", "keyword").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("hits").cast("long").alias("hits")
    )


def keyword_document_frequency(line_hits: DataFrame) -> DataFrame:
    """``keyword, entities, files, lines, hits``: how widely each keyword is used.

    Lines are reduced to files, files to entities, entities to keywords; each
    step shuffles the already-reduced rows of the step before.
    """
    per_file = file_keyword_stats(line_hits)
    per_entity = per_file.groupBy("entity", "keyword").agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"), F.sum("hits").alias("hits")
    )
    return per_entity.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("entities"),
        F.sum("files").cast("long").alias("files"),
        F.sum("lines").cast("long").alias("lines"),
        F.sum("hits").cast("long").alias("hits"),
    )


def keyword_cooccurrence(line_hits: DataFrame) -> DataFrame:
    """``keyword_a, keyword_b, lines, entities`` for keywords sharing a line.

    The pairs are formed inside each line from its (few) distinct keywords,
    so no join is needed and nothing grows with the number of lines.
    """
    per_line = line_hits.groupBy("path", "offset", "entity").agg(
        F.array_sort(F.collect_set("keyword")).alias("kws")
    ).where(F.size("kws") >= 2)
    pairs = per_line.select(
        "entity",
        F.explode(
            F.flatten(
                F.transform(
                    "kws",
                    lambda a, i: F.transform(
                        F.slice("kws", i + 2, F.lit(1 << 30)),
                        lambda b: F.struct(a.alias("keyword_a"), b.alias("keyword_b")),
                    ),
                )
            )
        ).alias("pair"),
    ).select("entity", "pair.keyword_a", "pair.keyword_b")
    per_entity = pairs.groupBy("keyword_a", "keyword_b", "entity").agg(F.count(F.lit(1)).alias("lines"))
    return per_entity.groupBy("keyword_a", "keyword_b").agg(
        F.sum("lines").cast("long").alias("lines"), F.count(F.lit(1)).alias("entities")
    )
