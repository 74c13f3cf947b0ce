"""Approximate and bounded-memory token statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwtally.functions.text import token_pieces

# Relative standard deviation asked of HyperLogLog++: 2% keeps nineteen in
# twenty estimates within 5% and all of them far inside 15%.
DISTINCT_RSD = 0.02


def approx_distinct_tokens(corpus: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """``entity, est_distinct``: estimated distinct lower-cased tokens per entity.

    Copies of a line cannot change a distinct count, so no line is shuffled:
    each task folds its tokens into one fixed-size HyperLogLog++ sketch per
    entity and only the sketches are merged.
    """
    toks = corpus.select("entity", F.explode(token_pieces("line")).alias("token"))
    toks = toks.where(F.col("token") != "")
    return toks.groupBy("entity").agg(
        F.approx_count_distinct(F.lower("token"), rsd).cast("long").alias("est_distinct")
    )


def heavy_hitters(token_rows: DataFrame, per: int) -> DataFrame:
    """``token, est_cnt`` for tokens making up more than one in ``per`` of all tokens.

    The counts are exact (two-phase aggregation); the corpus total comes from
    a scalar subquery over the same counts, so no row meets a cross join.
    """
    freq = token_rows.groupBy("token").agg(F.count(F.lit(1)).alias("est_cnt"))
    total = freq.select(F.sum("est_cnt")).scalar()
    return freq.where(F.col("est_cnt") * F.lit(per) > total)
