"""Ordering and ranking: report order, positions within a keyword and top-k.

Top-k uses ``row_number`` or ``rank`` windows with a constant limit, which
Spark turns into a partial per-task limit before the shuffle, so each
keyword's task receives at most ``k`` rows from every map task. Full
numbering (every row kept) uses a range-partitioned sort and per-partition
offsets instead of a window, so no group ever sits in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kwtally.functions.text import DEFAULT_TOP_K
from kwtally.sources.storage import checkpoint_dir

_ID_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
    name: str = "pos",
) -> DataFrame:
    """Number rows from 1 in ``order``, restarting for each ``within`` group.

    The rows are range-partitioned and sorted, then written to the session's
    checkpoint folder so that their placement is fixed. Each row's position
    is its partition's start plus its index inside the partition; the starts
    come from one count per partition, a table as small as the partition
    count. A group spanning many partitions is numbered by many tasks.
    """
    checkpoint_dir(df.sparkSession)
    keys = [F.col(c) for c in within] + _cols(order)
    tagged = df.orderBy(*keys).withColumn("_id", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    tagged = tagged.withColumn("_part", F.shiftright("_id", _ID_BITS)).withColumn(
        "_idx", F.col("_id").bitwiseAND(F.lit((1 << _ID_BITS) - 1))
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    numbered = tagged.join(F.broadcast(starts), "_part").withColumn(
        "_g", F.col("_start") + F.col("_idx") + 1
    )
    if within:
        firsts = numbered.groupBy(*within).agg(F.min("_g").alias("_first"))
        numbered = numbered.join(firsts, list(within))
        numbered = numbered.withColumn(name, F.col("_g") - F.col("_first") + 1)
    else:
        numbered = numbered.withColumn(name, F.col("_g"))
    return numbered.drop("_id", "_part", "_idx", "_start", "_g", "_first")


def sort_counts(counts: DataFrame) -> DataFrame:
    """Counts in report order, by entity then keyword in UTF-8 byte order, with ``pos``."""
    return number_rows(counts, ["entity", "keyword"]).select("pos", "entity", "keyword", "cnt")


def sort_within_keyword(counts: DataFrame) -> DataFrame:
    """Every count row placed within its keyword: ``keyword, pos, entity, cnt``.

    Highest count first, ties by entity ascending.
    """
    return number_rows(counts, [F.desc("cnt"), "entity"], within=["keyword"]).select(
        "keyword", "pos", "entity", "cnt"
    )


def top_k(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column | str],
    k: int = DEFAULT_TOP_K,
    name: str = "rnk",
) -> DataFrame:
    """Keep the first ``k`` rows of each partition group in ``order``.

    Ties at the cut are broken by ``order``, so at most ``k`` rows remain.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*partition).orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w).cast("long")).where(F.col(name) <= k)


def top_k_per_keyword(counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """``keyword, rnk, entity, cnt``: the ``k`` entities with most hits per keyword.

    Ordered by count descending, then entity ascending; at most ``k`` rows
    per keyword even with ties.
    """
    ranked = top_k(counts, ["keyword"], [F.desc("cnt"), "entity"], k)
    return ranked.select("keyword", "rnk", "entity", "cnt")


def top_k_with_ties(counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """``keyword, rnk, entity, cnt`` keeping every entity tied at the cut.

    The ``k`` best rows of a keyword tell which counts are in and at which
    rank; the entities are then found by their counts, so any number of them
    can tie without meeting in one task.
    """
    best = top_k(counts, ["keyword"], [F.desc("cnt"), "entity"], k)
    ranks = best.groupBy("keyword", "cnt").agg(F.min("rnk").alias("rnk"))
    return counts.join(ranks, ["keyword", "cnt"]).select("keyword", "rnk", "entity", "cnt")


def ranking_history(day_counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """``day, keyword, rnk, entity, cnt``: the ``k`` leaders of a keyword after each of its days.

    ``day_counts`` holds ``day, entity, keyword, cnt``. Counts never fall, so
    whoever leads after a day led the day before or is among that day's ``k``
    best. Only those rows, ``k`` for each day, are followed through time.
    """
    so_far = Window.partitionBy("keyword", "entity").orderBy("day")
    grown = day_counts.select("day", "keyword", "entity", F.sum("cnt").over(so_far).cast("long").alias("cnt"))
    best = top_k(grown, ["keyword", "day"], [F.desc("cnt"), "entity"], k)

    def follow(rows: pd.DataFrame) -> pd.DataFrame:
        leaders, history = {}, []
        for day, found in rows.groupby("day"):
            leaders |= dict(zip(found.entity, found.cnt))
            leaders = dict(sorted(leaders.items(), key=lambda x: (-x[1], x[0].encode()))[:k])
            history += [(day, rows.keyword.iloc[0], i, *leader) for i, leader in enumerate(leaders.items(), 1)]
        return pd.DataFrame(history, columns=["day", "keyword", "rnk", "entity", "cnt"])

    return best.groupBy("keyword").applyInPandas(follow, "day date, keyword string, rnk long, entity string, cnt long")


def top_k_by_rate(rates: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """``keyword, rnk, entity, hits, rate``: highest hits per thousand tokens."""
    ranked = top_k(rates, ["keyword"], [F.desc("rate"), F.desc("hits"), "entity"], k)
    return ranked.select("keyword", "rnk", "entity", "hits", "rate")
