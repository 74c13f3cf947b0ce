"""Boilerplate lines: those that a large share of a site's pages carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwtally.llm.tables import saved

MAX_SHARE = 0.01
MIN_PAGES = 5
# Lines at the top and bottom of a page where headers and footers stand.
EDGE_LINES = 3
# The share for lines that stand there on at least MOSTLY of their pages.
EDGE_SHARE = 0.001
MOSTLY = 0.9


def drop_boilerplate(
    docs: DataFrame, host: str = "source", max_share: float | None = None, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``docs`` without boilerplate lines, plus ``dropped_lines``.

    A line is boilerplate on a host when more than ``MAX_SHARE`` of the host's
    pages hold it, and at least ``min_pages`` do. For headers and footers, lines
    that nearly always are among the first or last ``EDGE_LINES`` of a page,
    ``EDGE_SHARE`` is enough, since a host may mix several sets of them, such as
    one for each language. A ``max_share`` given holds for every line. Pages
    with equal texts count as one page, so copies of a page don't turn its
    content into boilerplate.
    Lines end at LF and are compared without surrounding white space; blank
    lines always stay. Every document stays, if need be with an empty text.

    Rows whose host, text or ``doc_id`` is null are returned as they are.
    Repeated rows are treated alike. An empty table gives no rows. A column
    ``dropped_lines`` of ``docs`` is replaced.
    """
    rows = docs.where(F.col(host).isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    keys = F.array_compact(F.transform(_lines("text"), _key))
    edges = F.concat(F.slice("keys", 1, EDGE_LINES), F.slice("keys", -EDGE_LINES, EDGE_LINES))
    pages = saved(
        rows.select("doc_id", F.col(host).alias("host"), F.xxhash64("text").alias("page"), keys.alias("keys"))
        .select("doc_id", "host", "page", F.array_distinct("keys").alias("lines"), edges.alias("edges")),
        "page-lines",
    )
    totals = pages.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    holding = (
        pages.select("host", "page", "edges", F.explode("lines").alias("line"))
        .select("host", "page", "line", F.array_contains("edges", F.col("line")).alias("edge"))
        .distinct()
        .groupBy("host", "line")
        .agg(F.count("*").alias("holding"), F.count_if("edge").alias("at_edge"))
        .where(F.col("holding") >= min_pages)
    )
    needed = F.when(F.col("at_edge") >= MOSTLY * F.col("holding"), EDGE_SHARE).otherwise(MAX_SHARE)
    needed = needed if max_share is None else F.lit(max_share)
    # One row for each host, which has few such lines, so texts rarely have to move to meet them.
    frequent = saved(
        holding.join(totals, "host")
        .where(F.col("holding") > needed * F.col("pages"))
        .groupBy("host")
        .agg(F.collect_list("line").alias("boilerplate")),
        "boilerplate",
    ).select(F.col("host").alias("h"), "boilerplate")
    docs = docs.drop("dropped_lines")
    found = docs.alias("t").join(frequent, (F.col(f"t.{host}") == F.col("h")) & F.col("t.doc_id").isNotNull(), "left")
    drop = F.array_intersect(F.array_compact(F.transform(_lines("t.text"), _key)), "boilerplate")
    found = found.select(F.struct("t.*").alias("t"), drop.alias("drop"))
    kept = F.filter(_lines("t.text"), lambda x: ~F.coalesce(F.array_contains("drop", _key(x)), F.lit(False)))
    found = found.select("t", F.when(F.size("drop") > 0, kept).alias("kept"))
    cleaned = F.when(F.col("kept").isNull(), F.col("t.text")).otherwise(F.array_join("kept", "\n"))
    dropped = F.when(F.col("kept").isNull(), 0).otherwise(F.size(_lines("t.text")) - F.size("kept"))
    columns = [cleaned.alias("text") if c == "text" else F.col(f"t.`{c}`") for c in docs.columns]
    return found.select(*columns, dropped.cast("int").alias("dropped_lines"))


def _lines(text: str) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    """Hash of a line; null for blank ones."""
    bare = F.trim(line, F.lit(" \t\r\f\v"))
    return F.when(bare != "", F.xxhash64(bare))
