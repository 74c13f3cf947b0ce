"""Periods in which a keyword is used far more than usual."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame


def best_periods(scores: list[float], cost: float) -> list[tuple[int, int]]:
    """First and last places of the disjoint runs whose scores, less ``cost`` for each run, total the most."""
    outside, inside = (0.0, None), (-math.inf, None)
    for at, score in enumerate(scores):
        # Runs are linked lists (first, last, earlier runs), so every step is short.
        started = (outside[0] - cost + score, (at, at, outside[1]))
        if inside[1] is not None and inside[0] + score >= started[0]:
            first, _, earlier = inside[1]
            started = (inside[0] + score, (first, at, earlier))
        inside = started
        outside = max(outside, inside, key=lambda way: way[0])
    runs, chain = [], outside[1]
    while chain:
        runs.append(chain[:2])
        chain = chain[2]
    return runs[::-1]


def keyword_bursts(days: DataFrame) -> DataFrame:
    """``keyword, start_day, end_day, hits, expected`` from ``keyword, day, hits, tokens``.

    A day with ``n`` tokens, of which ``k`` are hits, scores ``k ln 2 - p n``,
    where ``p`` is the keyword's share of all tokens: the gain in likelihood if
    the keyword is twice as frequent. Bursts are the disjoint runs of days that
    total the most, when each run costs the logarithm of the number of days.
    ``expected`` is ``p`` times the run's tokens. Each keyword needs a row for every day with
    tokens; as many rows as there are days come together in one task.
    """

    def bursts(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("day", ignore_index=True)
        share = group.hits.sum() / group.tokens.sum()
        scores = (group.hits * math.log(2) - share * group.tokens).tolist()
        rows = [
            (group.keyword[0], group.day[a], group.day[b], group.hits[a : b + 1].sum(), share * group.tokens[a : b + 1].sum())
            for a, b in best_periods(scores, math.log(len(group)))
        ]
        return pd.DataFrame(rows, columns=["keyword", "start_day", "end_day", "hits", "expected"])

    schema = "keyword string, start_day date, end_day date, hits long, expected double"
    return days.groupBy("keyword").applyInPandas(bursts, schema)
