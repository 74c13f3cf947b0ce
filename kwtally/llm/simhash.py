"""SimHash near-duplicates of texts, found with pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwtally.llm.buckets import compare_in_buckets
from kwtally.llm.graph import connected_components
from kwtally.llm.tables import saved, without_documents

SHINGLE_WORDS = 3
MAX_BITS = 3
PIVOTS = 16
SLICE_ROWS = 4096
HASH_SEED = 42


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned integer.

    Words are split at ASCII white space after lower-casing A-Z. A text with
    fewer words than a shingle counts as one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 200_000):
        part = hashes[at : at + 200_000].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits`` (the fingerprint as a signed long) for every document."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        each, "doc_id long, bits long"
    )


def block_keys(max_bits: int) -> list[int]:
    """Bit masks of which two fingerprints within ``max_bits`` agree on at least one.

    The 64 bits are cut into ``max_bits + 2`` blocks. Differences spoil at
    most ``max_bits`` of them, so two blocks at least are equal, and each mask
    selects one pair of blocks.
    """
    cuts = np.linspace(0, 64, max_bits + 3).round().astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(cuts, cuts[1:])]
    return [x | y for x, y in combinations(blocks, 2)]


def pivot_fingerprints(count: int = PIVOTS) -> np.ndarray:
    """Reference fingerprints, each with half of its bits set."""
    draw = np.random.default_rng(0)
    bits = np.array([draw.permutation(64) < 32 for _ in range(count)])
    return np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()


def linked_fingerprints(part: pa.Table, max_bits: int, pivots: np.ndarray) -> pa.RecordBatch:
    """Links ``a, b`` that connect all fingerprints of ``part`` within ``max_bits``.

    Distances to the pivots are computed once. Two fingerprints whose
    distances to any pivot differ by more than ``max_bits`` can't be within
    ``max_bits`` of each other; only the rest is compared. The search walks
    from fingerprint to fingerprint and takes each out of the table when it is
    reached, so a dense group gives one link for each member, not for each pair.
    """
    node = part.column("node").to_numpy()
    bits = part.column("bits").to_numpy().view(np.uint64)
    table = np.bitwise_count(bits[:, None] ^ pivots[None, :]).astype(np.int8)
    left = np.arange(len(bits))
    a, b = [], []
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = left[np.abs(table[left] - table[at]).max(axis=1) <= max_bits]
            near = near[np.bitwise_count(bits[near] ^ bits[at]) <= max_bits]
            if len(near):
                a.append(np.full(len(near), node[at]))
                b.append(node[near])
                frontier.extend(near.tolist())
                left = np.setdiff1d(left, near, assume_unique=True)
    ends = [np.concatenate(x) if x else np.empty(0, np.int64) for x in (a, b)]
    return pa.record_batch([pa.array(x) for x in ends], ["a", "b"])


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Documents link when their SimHash fingerprints differ in ``max_bits`` bits
    or fewer; ``component_id`` is the smallest ``doc_id`` reachable by links.

    Equal fingerprints are first joined into one. Blocks of bits then bring
    together all fingerprints that may be close, and distances to reference
    fingerprints discard most of them before the bits are compared. Null texts
    count as empty, and all texts without words link with each other. Rows
    with a null ``doc_id`` are left out; a repeated ``doc_id`` gives repeated
    rows. An empty table gives no rows. Other columns are ignored.
    """
    prints = saved(fingerprints(docs.where("doc_id is not null"), shingle_words), "fingerprints")
    nodes = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(_signed(m))) for i, m in enumerate(block_keys(max_bits))))
    pivots = pivot_fingerprints()
    links = compare_in_buckets(
        nodes.withColumn("bucket", F.explode(keys)),
        "bucket",
        "node",
        SLICE_ROWS,
        lambda part: linked_fingerprints(part, max_bits, pivots),
        "a long, b long",
    )
    found = connected_components(links)
    nodes = saved(
        nodes.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id")),
        "fingerprint-groups",
    )
    return prints.join(nodes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each linked group, the smallest ``doc_id`` stays."""
    return without_documents(docs, near_duplicates(docs).where("doc_id <> component_id"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask
