"""Phrases whose words belong together, found by growing the most promising ones first.

The corpus is read once for words, once for pairs of words, and then once for
every batch of pairs to grow. No phrase can score more than its first pair
allows, so only pairs that may still lead into the result are grown.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kwtally.llm.tables import saved

TOP = 2000
MIN_COUNT = 30
LONGEST = 4
# A phrase goes when a longer one accounts for this percentage of it.
ABSORBED = 80
# Pairs are grown as if this many times the result were wanted, since longer
# phrases push some of the best out again.
SPARE = 2
UNKNOWN = "und"

# Everything that ends a piece becomes a full stop, and a tab a space.
ENDS_PIECE = bytes.maketrans(b",;:!?\n\v\f\r\t", b"." * 9 + b" ")
# Bytes of text that a task counts together before it passes the counts on.
BYTES_AT_ONCE = 24_000_000
# Sets of phrases are sent to the tasks as 8 MB of bits, whatever their size.
# Phrases that share a bit by chance are counted for nothing, never wrongly.
BITS = 1 << 26
BLOCK = 1 << 15
TURN = 7


def numbered_words(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """The words of some texts as numbers, and the words that these stand for.

    The text of a word starts after one space and ends before the next. ``.``,
    which no word can be, stands around every piece.
    """
    data = b" . ".join([b" . ", *texts, b" "])
    after = np.flatnonzero(np.frombuffer(data, np.uint8) == 32) + 1
    ends = pa.py_buffer(np.concatenate([[0], after]).astype(np.int64))
    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(after), [None, ends, pa.py_buffer(data)]).dictionary_encode()
    words = pc.binary_slice(found.dictionary, 0, -1).cast(pa.string())
    ids = found.indices.to_numpy()
    # Between two spaces in a row there is nothing.
    return ids[ids != pc.index(words, "").as_py()], words


def phrase_bit(lang: str, phrase: str) -> Column:
    """The bit that stands for a phrase in a set."""
    turned = lambda x: F.shiftleft(x, TURN).bitwiseOR(F.shiftrightunsigned(x, 64 - TURN))
    mixed = F.aggregate(F.split(phrase, " "), F.xxhash64(lang), lambda x, word: turned(x).bitwiseXOR(F.xxhash64(word)))
    return mixed.bitwiseAND(F.lit(BITS - 1))


def bit_set(phrases: DataFrame) -> np.ndarray:
    """The bits of all rows of ``lang, phrase``, packed; Spark puts them together."""
    bit = phrase_bit("lang", "phrase")
    blocks = phrases.select(F.shiftright(bit, 15).alias("block"), (bit % BLOCK).alias("bit")).groupBy("block")
    bits = np.zeros((BITS // BLOCK, BLOCK // 8), np.uint8)
    for row in blocks.agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        bits[row.block] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


class Counter:
    """Counts phrases in the texts that a task reads, many texts at a time."""

    def __init__(self, sizes: tuple[int, ...], pairs: np.ndarray | None, heads: np.ndarray | None, tails: np.ndarray | None):
        self.sizes, self.pairs, self.heads, self.tails = sizes, pairs, heads, tails
        self.texts: dict[str, list[bytes]] = {}
        self.held = 0

    def add(self, lang: str, text: str | None) -> None:
        data = (text or "").encode().lower().translate(ENDS_PIECE).replace(b".", b" . ")
        self.texts.setdefault(lang, []).append(data)
        self.held += len(data)

    def counts(self) -> Iterator[pa.RecordBatch]:
        """``lang, size, phrase, cnt`` of what was added since the last call."""
        for lang, texts in self.texts.items():
            ids, words = numbered_words(texts)
            hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in words.to_pylist()), np.uint64, len(words))
            spoken = ids != pc.index(words, ".").as_py()
            seed = np.uint64(xxhash.xxh64_intdigest(lang, 42))
            for size in self.sizes:
                at = self.places(ids, spoken, hashes, seed, size)
                codes = ids[at].astype(np.int64)
                for step in range(1, size):
                    codes = pa.array(codes << 32 | ids[at + step]).dictionary_encode().indices.to_numpy().astype(np.int64)
                # Equal phrases have equal codes; any of their places tells the words.
                cnt = np.bincount(codes)
                place = np.zeros(len(cnt), np.int64)
                place[codes] = at
                place, cnt = place[cnt > 0], cnt[cnt > 0]
                for some in range(0, len(cnt), 100_000):
                    starts = place[some : some + 100_000]
                    phrases = pc.binary_join_element_wise(*(words.take(pa.array(ids[starts + i])) for i in range(size)), " ")
                    columns = [pa.array([lang] * len(starts)), pa.array(np.full(len(starts), size, np.int32)), phrases]
                    yield pa.record_batch([*columns, pa.array(cnt[some : some + 100_000])], ["lang", "size", "phrase", "cnt"])
        self.texts, self.held = {}, 0

    def places(self, ids: np.ndarray, spoken: np.ndarray, hashes: np.ndarray, seed: np.uint64, size: int) -> np.ndarray:
        """Where the phrases of ``size`` words that are to be counted start."""
        many = len(ids) - size + 1
        if many < 1:
            return np.empty(0, np.int64)
        at = np.flatnonzero(np.logical_and.reduce([spoken[i : i + many] for i in range(size)]))

        def among(bits: np.ndarray, start: int, length: int) -> np.ndarray:
            mixed = np.full(len(at), seed)
            for i in range(start, start + length):
                mixed = (mixed << np.uint64(TURN) | mixed >> np.uint64(64 - TURN)) ^ hashes[ids[at + i]]
            bit = (mixed & np.uint64(BITS - 1)).astype(np.int64)
            return bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1

        if self.pairs is not None:
            # Every part of a frequent phrase is frequent.
            part = min(size - 1, 2)
            for start in range(size - part + 1):
                at = at[among(self.pairs, start, part)]
        if self.heads is not None:
            at = at[among(self.heads, 0, 2) | among(self.tails, size - 2, 2)]
        return at


def count_phrases(docs: DataFrame, sizes: tuple[int, ...], *sets: np.ndarray) -> DataFrame:
    """``lang, size, phrase, cnt`` of the phrases of these sizes in ``lang, text``.

    ``sets`` limits what is counted: frequent words or pairs of which a phrase
    must consist, then pairs with which it must begin, or else end.
    """
    shared = docs.sparkSession.sparkContext.broadcast([*sets, None, None, None][:3])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(sizes, *shared.value)
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                counter.add(lang.as_py(), text.as_py())
                if counter.held > BYTES_AT_ONCE:
                    yield from counter.counts()
        yield from counter.counts()

    return (
        docs.mapInArrow(count, "lang string, size int, phrase string, cnt long")
        .groupBy("lang", "size", "phrase")
        .agg(F.sum("cnt").alias("cnt"))
    )


def scored(known: DataFrame) -> DataFrame:
    """``lang, size, phrase, a, l, r, score, bound`` for the phrases of two words or more in ``known``.

    ``score`` is that of the cut where it is lowest, null while a part's count
    isn't known. No phrase that begins with this one can score above ``bound``.
    """
    counts = known.select("lang", "phrase", "cnt")
    cuts = (
        known.where("size > 1")
        .select("lang", "size", "phrase", F.col("cnt").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
        .withColumns({"head": _words(1, F.col("k")), "tail": _words(F.col("k") + 1, F.col("size"))})
        .join(counts.withColumnsRenamed({"phrase": "head", "cnt": "l"}), ["lang", "head"], "left")
        .join(counts.withColumnsRenamed({"phrase": "tail", "cnt": "r"}), ["lang", "tail"], "left")
        .withColumn("score", F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0)) div (l + r)"))
    )
    lowest = F.min(F.struct("score", "k", "l", "r"))
    return (
        cuts.groupBy("lang", "size", "phrase", "a")
        .agg(lowest.alias("cut"), F.max(F.when(F.col("k") == 1, F.col("l"))).alias("first"))
        .select(
            "lang", "size", "phrase", "a", "cut.l", "cut.r", "cut.score",
            F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0)) div (first + a)").alias("bound"),
        )
    )


def _words(first: Column | int, last: Column) -> Column:
    words = F.split("phrase", " ")
    return F.array_join(F.slice(words, first, last - first + 1), " ")


def not_absorbed(phrases: DataFrame, absorbed: int) -> DataFrame:
    """``phrases`` without those that nearly always stand in a phrase one word longer.

    What a still longer phrase absorbs, the one between them absorbs as well.
    """
    last = F.col("size")
    inner = (
        phrases.where("size > 2")
        .select("lang", F.col("a").alias("longer"), F.explode(F.array(_words(1, last - 1), _words(2, last))).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("longer").alias("longer"))
    )
    kept = F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a"))
    return phrases.join(inner, ["lang", "phrase"], "left").where(kept).drop("longer")


def frontier(phrases: DataFrame, best: DataFrame, top: int, longest: int) -> dict[str, DataFrame]:
    """Pairs to grow before the first ``top`` of ``best`` are settled, ties with the last one included.

    ``heads`` are to be continued: pairs whose bound reaches the last score,
    and pairs that may follow on those, as the ends of longer phrases have to
    be known too. ``tails`` end a phrase of the result, so what stands before
    them may absorb it. Where fewer than ``top`` phrases are known, all pairs are open.
    """
    last = best.where(F.col("rank") == top).select("lang", F.col("score").alias("last"))

    def reaching(rows: DataFrame, value: str) -> DataFrame:
        return rows.join(last, "lang", "left").where(F.col(value) >= F.coalesce("last", F.lit(0)))

    pairs = phrases.where("size = 2")
    heads = reaching(pairs, "bound").select("lang", "phrase")
    follow = heads.select("lang", F.substring_index("phrase", " ", -1).alias("word")).distinct()
    ends = pairs.withColumn("word", F.substring_index("phrase", " ", 1)).join(follow, ["lang", "word"], "left_semi")
    tails = reaching(best.where(F.col("size") < longest), "score").select("lang", F.substring_index("phrase", " ", -2).alias("phrase"))
    return {"heads": heads.union(ends.select("lang", "phrase")).distinct(), "tails": tails.distinct()}


def collocations(
    docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT, longest: int = LONGEST, absorbed: int = ABSORBED
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    ``docs`` holds ``lang, text``. Texts are cut into pieces at ``.,;:!?`` and
    line ends, and pieces into words at spaces and tabs. Phrases have 2 to
    ``longest`` words of one piece and occur ``min_count`` times or more
    (``a``). Cut in two, their parts occur ``l`` and ``r`` times; ``score`` is
    two million times ``a / (l + r)``, rounded down, at the cut where that is
    lowest. ``n`` counts the language's words. A phrase goes when a longer one
    accounts for ``absorbed`` percent of it.

    A null language counts as ``und``, a null text as empty. Repeated rows
    count each time. A language without such phrases has no rows, nor has an
    empty table. Other columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("string").alias("text"))
    frequent = F.col("cnt") >= min_count
    words = saved(count_phrases(docs, (1,)), "words")
    totals = words.groupBy("lang").agg(F.sum("cnt").alias("n"))
    words = words.where(frequent)
    pairs = saved(count_phrases(docs, (2,), bit_set(words)).where(frequent), "word-pairs")
    known = words.unionByName(pairs)
    pair_bits = bit_set(pairs)
    grown = dict.fromkeys(("heads", "tails"), pairs.where("false").select("lang", "phrase"))
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    while True:
        phrases = saved(scored(known), "scored-phrases")
        kept = not_absorbed(phrases, absorbed).where("score is not null")
        best = saved(kept.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= SPARE * top), "best-phrases")
        # Pairs that may still bring something into the result, or push something out of it.
        open_pairs = frontier(phrases, best, top, longest)
        if all(pairs.join(grown[side], ["lang", "phrase"], "left_anti").isEmpty() for side, pairs in open_pairs.items()):
            break
        new = {
            side: saved(pairs.join(grown[side], ["lang", "phrase"], "left_anti"), side)
            for side, pairs in frontier(phrases, best, SPARE * top, longest).items()
        }
        found = count_phrases(docs, tuple(range(3, longest + 1)), pair_bits, *map(bit_set, new.values())).where(frequent)
        known = saved(known.unionByName(found).dropDuplicates(["lang", "phrase"]), "known-phrases")
        grown = {side: grown[side].unionByName(pairs) for side, pairs in new.items()}
    best = best.where(F.col("rank") <= top)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score")
    )
