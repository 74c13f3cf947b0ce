"""Benchmark questions that leaked into documents, also with other numbers, names and units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kwtally.llm.tables import joined_in_place, saved, without_documents

WINDOW_WORDS = 5
MIN_SHARE = 0.8
# Hashes sent whole to every task at most: 8 bytes each, 32 MB.
BROADCAST_HASHES = 4_000_000

# One character of Unicode's private area for each kind of placeholder.
NUMBER, UNIT, NAME = "\ue000", "\ue001", "\ue002"
UNITS = (
    "mm cm m km mg g kg t ml l s min h hz kb mb gb tb w kw v a j kj n pa k c f mph kmh "
    "inch inches foot feet yard yards mile miles ounce ounces pound pounds ton tons gallon gallons liter liters "
    "litre litres meter meters metre metres gram grams second seconds minute minutes hour hours day days week weeks "
    "month months year years percent dollar dollars cent cents euro euros degree degrees"
).split()
IN_WORD = r"\p{L}\p{M}\p{N}"
GAP = f"[^{IN_WORD}{NUMBER}{UNIT}{NAME}]+"
# Looks back only once a digit or capital is found, which is rare.
STARTS_WORD = f"(?<![{IN_WORD}].)"
NUMBER_WORD = f"[0-9]{STARTS_WORD}[{IN_WORD}]*"
NAME_WORD = rf"\p{{Lu}}{STARTS_WORD}[\p{{L}}\p{{M}}]*\p{{Ll}}[{IN_WORD}]*"
UNIT_WORD = f"({NUMBER}{GAP}{NAME}?)(?:{'|'.join(UNITS)})(?![{IN_WORD}])"


def _whole(text: str) -> Column:
    """``text`` with numbers such as ``1,000.5`` as one word."""
    return F.regexp_replace(text, r"[.,](?<=[0-9].)(?=[0-9])", "")


def _words(text: str | Column) -> Column:
    return F.array_remove(F.split(text, GAP), "")


def _template(whole: Column) -> Column:
    """The words of ``_whole`` text in lower case, numbers and units as placeholders, names with ``NAME`` before them."""
    marked = F.regexp_replace(F.regexp_replace(whole, NUMBER_WORD, NUMBER), NAME_WORD, f"{NAME}$0")
    # The capital form of a sharp s is SS.
    return _words(F.regexp_replace(F.replace(F.lower(marked), F.lit("ß"), F.lit("ss")), UNIT_WORD, f"$1{UNIT}"))


def with_template(texts: DataFrame, key: str) -> DataFrame:
    """``key, words, template``: the words of ``text``, as written and with placeholders.

    Words are runs of letters and digits; ``1,000.5`` is one word. In the
    template they are in lower case, and numbers and units after a number
    become placeholders. Names are marked, so that they can be read in two
    ways: ``named`` puts a placeholder for each, and ``plain`` keeps them as
    words, so it is the same for a text in capitals or small letters. A name is
    any word with a capital at its start and a small letter after it, so the
    first word of a sentence counts as one wherever the sentence stands.
    """
    return texts.select(key, _whole("text").alias("whole")).select(
        key, _words("whole").alias("words"), _template(F.col("whole")).alias("template")
    )


def named(word: Column) -> Column:
    """A word of a template, or a placeholder for a name."""
    return F.when(word.startswith(NAME), NAME).otherwise(word)


def plain(word: Column) -> Column:
    """A word of a template, names as words too."""
    return F.when(word.startswith(NAME), F.substring(word, 2, 1 << 30)).otherwise(word)


KINDS = {"named": named, "plain": plain}


def windows_of(texts: DataFrame, *arrays: str) -> DataFrame:
    """A row for every ``WINDOW_WORDS`` words in a row, with its place ``at``.

    Each of ``arrays``, which are equally long, becomes a struct of the words
    ``w0``, ``w1`` and so on. A row holds no more of the text than these.
    """
    shifted = [F.slice(a, i + 1, F.size(a)).alias(f"{a}{i}") for a in arrays for i in range(WINDOW_WORDS)]
    others = [c for c in texts.columns if c not in arrays]
    last = f"x.{arrays[0]}{WINDOW_WORDS - 1}"
    rows = texts.select(*others, F.posexplode(F.arrays_zip(*shifted)).alias("at", "x")).where(F.col(last).isNotNull())
    return rows.select(*others, "at", "x.*")


def window_hashes(template: str, words: int = WINDOW_WORDS) -> Column:
    """A hash of every ``words`` words in a row; none for shorter texts."""
    starts = F.when(F.size(template) >= words, F.sequence(F.lit(1), F.size(template) - (words - 1)))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(template, i, words)))


def window_hash(kind: str) -> Column:
    """A hash of the template's words in a row of ``windows_of``."""
    return F.xxhash64(*(KINDS[kind](F.col(f"template{i}")) for i in range(WINDOW_WORDS)))


def windows_with_slots(texts: DataFrame, key: str) -> DataFrame:
    """``key, kind, at, window, slots``: every window of both kinds, its place and what its placeholders stand for."""
    kinds = F.array(*(F.struct(F.lit(kind).alias("kind"), window_hash(kind).alias("window")) for kind in KINDS))
    windows = windows_of(with_template(texts, key), "template", "words").select("*", F.inline(kinds))

    def slot(i: int) -> Column:
        word = F.col(f"template{i}")
        word = F.when(F.col("kind") == "named", named(word)).otherwise(plain(word))
        return F.when(word.isin(NUMBER, UNIT, NAME), F.lower(f"words{i}"))

    slots = F.array_compact(F.array(*map(slot, range(WINDOW_WORDS))))
    return windows.select(key, "kind", "at", "window", slots.alias("slots"))


def suspect_documents(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, windows``: how many different windows of a document are ``known`` in either kind."""
    templates = texts.select("doc_id", _template(_whole("text")).alias("template"))
    found = windows_of(templates, "template").select("doc_id", *(window_hash(kind).alias(kind) for kind in KINDS))
    for kind in KINDS:
        found = found.join(known.select(F.col("window").alias(kind), F.lit(True).alias(f"{kind}_known")), kind, "left")
    return found.where("named_known or plain_known").groupBy("doc_id").agg(F.countDistinct(*KINDS).alias("windows"))


def short_items_held(texts: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, share, changed`` for the items with fewer words than a window.

    Such an item is a window of its own, and a document holds it when it has
    the same words in a row in any letter case. With placeholders, so few words
    would fit far too much.
    """
    lower = lambda df, key: with_template(df, key).select(key, F.transform("words", F.lower).alias("words"))
    short = saved(lower(items, "item_id").where(F.size("words").between(1, WINDOW_WORDS - 1)).distinct(), "short-items")
    lengths = sorted(r[0] for r in short.select(F.size("words")).distinct().collect())
    if not lengths:
        return short.select(F.lit(0).alias("doc_id"), "item_id", F.lit(1.0).alias("share"), F.lit(False).alias("changed"))
    windows = F.array_distinct(F.flatten(F.array(*(F.coalesce(window_hashes("words", n), F.array().cast("array<bigint>")) for n in lengths))))
    held = lower(texts, "doc_id").select("doc_id", F.explode(windows).alias("window"))
    found = held.join(short.select("item_id", F.xxhash64("words").alias("window")), "window").select("doc_id", "item_id").distinct()
    return found.select("doc_id", "item_id", F.lit(1.0).alias("share"), F.lit(False).alias("changed"))


def _stretches(start: Column, width: Column) -> Column:
    """The stretches of a document in which an item that starts at ``start`` is looked for.

    These are the whole document, and cells of two grids shifted by half a
    cell. Two versions of an item never start in one cell, and the windows of
    one version share a cell even when some words were added or left out.
    """
    cells = [F.lit(0), F.floor(start / width), F.floor(start / width + 0.5)]
    return F.array(*(F.struct(F.lit(i).alias("grid"), cell.cast("long").alias("cell")) for i, cell in enumerate(cells)))


def candidate_pairs(held: DataFrame, items: DataFrame, sizes: DataFrame, min_share: float) -> DataFrame:
    """``doc_id, item_id, kind`` for the documents that may hold enough of an item's windows.

    A document may lack some of the windows. Whichever these are, it has one at
    least of any larger number, so only that many of an item are looked up: the
    ones that fewest windows of documents equal. Openings that many questions
    share so bring no documents and items together by themselves.
    """
    often = held.groupBy("kind", "window").agg(F.count("*").alias("places"))
    distinct = items.select("item_id", "kind", "window").distinct().join(often, ["kind", "window"], "left")
    rarest = F.row_number().over(Window.partitionBy("item_id", "kind").orderBy(F.coalesce("places", F.lit(0)), "window"))
    looked_up = F.col("all_windows") - F.ceil(min_share * F.col("all_windows")) + 1
    telling = distinct.withColumn("nth", rarest).join(sizes, ["item_id", "kind"]).where(F.col("nth") <= looked_up)
    return held.select("doc_id", "kind", "window").join(telling.select("item_id", "kind", "window"), ["kind", "window"]).select(
        "doc_id", "item_id", "kind"
    ).distinct()


def leaked_items(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``doc_id, item_id, share, changed``: which documents hold which benchmark items.

    Both sides are turned into templates in which numbers, units and names are
    placeholders, and compared by windows of ``WINDOW_WORDS`` words. A document
    holds an item when it has at least ``min_share`` of the item's distinct
    windows, counting only those whose placeholders are filled consistently: a
    value of the item must always meet the same value. That is asked of each
    place where the item may stand, so a document can hold several versions of
    it, and of the document as a whole. ``share`` and ``changed``, which tells
    that some value differs, are those of the closest version.

    Names are known by their capitals. Windows in which names stay as words are
    compared as well, so copies in other letter case are found, though not when
    their names were changed too.

    Items with fewer words than a window are found when a document holds just
    these words in a row, in any letter case. Null texts, and items without
    words, match nothing. Rows with a null ``doc_id`` or ``item_id`` are left out, repeated rows count
    once, and an empty table on either side gives no rows. Other columns are
    ignored.
    """
    benchmark = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    items = saved(windows_with_slots(benchmark, "item_id").distinct(), "benchmark-windows")
    known = items.select("window").distinct()
    if known.count() <= BROADCAST_HASHES:
        known = F.broadcast(known)
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    suspects = saved(suspect_documents(texts, known), "suspect-documents")
    # A document needs at least min_share of the shortest item's windows.
    sizes = items.groupBy("item_id", "kind").agg(
        F.countDistinct("window").alias("all_windows"), F.ceil((F.max("at") + 1) / 2).alias("width")
    )
    shortest = sizes.agg(F.min("all_windows")).first()[0] or 0
    suspects = suspects.where(F.col("windows") >= min_share * shortest).select("doc_id")
    held = windows_with_slots(texts.join(joined_in_place(suspects), "doc_id", "left_semi"), "doc_id").join(known, "window", "left_semi")
    held = saved(held.withColumnsRenamed({"slots": "doc_slots", "at": "doc_at"}), "suspect-windows")
    pairs = candidate_pairs(held, items, sizes, min_share)
    version = ["doc_id", "item_id", "kind", "stretch"]
    both = saved(
        pairs.join(items.join(sizes, ["item_id", "kind"]), ["item_id", "kind"])
        .join(held, ["doc_id", "kind", "window"])
        .select(
            *version[:3],
            F.explode(_stretches(F.col("doc_at") - F.col("at"), F.col("width"))).alias("stretch"),
            "window",
            "all_windows",
            F.arrays_zip("slots", "doc_slots").alias("filled"),
        )
        .distinct(),
        "matching-windows",
    )
    votes = both.select(*version, F.explode("filled").alias("x")).groupBy(*version, "x")
    chosen = (
        votes.agg(F.count("*").alias("n"))
        .groupBy(*version, F.col("x.slots").alias("value"))
        .agg(F.max(F.struct("n", F.col("x.slots") == F.col("x.doc_slots"), "x.doc_slots")).alias("best"))
        .groupBy(*version)
        .agg(F.map_from_entries(F.collect_list(F.struct("value", "best.doc_slots"))).alias("filling"))
    )
    fits = F.forall("filled", lambda x: F.element_at("filling", x["slots"]) == x["doc_slots"])
    differs = F.exists("filled", lambda x: x["slots"] != x["doc_slots"])
    return (
        both.join(chosen, version, "left")
        .where((F.size("filled") == 0) | fits)
        .groupBy(*version, "all_windows")
        .agg(F.countDistinct("window").alias("found"), F.max(differs).alias("changed"))
        .where(F.col("found") >= min_share * F.col("all_windows"))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct((F.col("found") / F.col("all_windows")).alias("share"), (~F.col("changed")).alias("same"))).alias("best"))
        .select("doc_id", "item_id", "best.share", (~F.col("best.same")).alias("changed"))
        .unionByName(short_items_held(texts, benchmark))
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return without_documents(docs, leaked_items(docs, benchmark))
