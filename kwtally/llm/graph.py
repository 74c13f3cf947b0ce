"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwtally.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``, both long).

    ``component`` is the smallest node reachable. Alternates two steps until
    nothing changes: every node points its larger neighbours to the smallest
    node it knows, then its smaller ones. The number of rounds grows with the
    logarithm of the graph, and each round only aggregates and joins edges, so
    no node's neighbours are ever gathered in one place. Self-links and
    repeated or null edges are ignored; no edges give no rows.
    """
    links = saved(_ordered(edges), "links")
    state = _state(links)
    while True:
        links = saved(_toward_smallest(_toward_smallest(links, larger=True), larger=False), "links")
        before, state = state, _state(links)
        if state == before:
            break
    # Every component is now a star around its smallest node.
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _ordered(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _toward_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Replace links (a > b) by links to the smallest neighbour of their shared node."""
    if larger:
        seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = seen.where("b > a")
    else:
        seen = moved = links
    smallest = seen.groupBy("a").agg(F.min("b").alias("m"))
    smallest = smallest.select("a", F.least("a", "m").alias("m"))
    pointed = moved.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        pointed = pointed.unionByName(smallest.select("a", F.col("m").alias("b")))
    return _ordered(pointed)


def _state(links: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), total).first())
