"""Quality scores of texts by a vote of their nearest labelled texts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIT_ROWS = 6000
DIMENSIONS = 48
NEIGHBOURS = 15
CUT = 0.3

# Kinds of bytes that make up a text's shape.
LOWER, UPPER, DIGIT, SPACE, LINE, STOP, BAR, MARK, OTHER = range(9)
KINDS = 9
RUN = 3
SHAPES = KINDS**RUN + 1
# Words share this many terms by a hash.
WORDS = 512


def _kinds() -> bytes:
    kinds = bytearray([OTHER] * 256)
    for kind, chars in (
        (LOWER, bytes(range(97, 123)) + bytes(range(128, 256))),
        (UPPER, bytes(range(65, 91))),
        (DIGIT, b"0123456789"),
        (SPACE, b" \t\r\x0b\x0c"),
        (LINE, b"\n"),
        (STOP, b".,;:"),
        (BAR, b"|/\\_<>{}[]="),
        (MARK, b"!?#$%&*@~^+"),
    ):
        for c in chars:
            kinds[c] = kind
    return bytes(kinds)


KIND_OF_BYTE = _kinds()
SIGNS = bytes(c for c in range(33, 128) if not chr(c).isalnum())


def shape_terms(text: str | None) -> np.ndarray:
    """How often each run of ``RUN`` kinds of bytes occurs in a text, as roots of shares.

    Line ends are put around the text, so an empty one has a shape too. The
    last term is the share of words that repeat the word before.
    """
    data = b"\n\n\n" + (text or "").encode("utf-8", "surrogatepass") + b"\n\n\n"
    counts = np.zeros(SHAPES - 1)
    for at in range(0, len(data) - RUN + 1, 1 << 20):
        part = np.frombuffer(data[at : at + (1 << 20) + RUN - 1].translate(KIND_OF_BYTE), np.uint8)
        code = np.zeros(len(part) - RUN + 1, np.int32)
        for i in range(RUN):
            code = code * KINDS + part[i : len(part) - RUN + 1 + i]
        counts += np.bincount(code, minlength=SHAPES - 1)
    words = data.split()
    repeated = sum(map(eq, words, words[1:])) / max(1, len(words))
    return np.sqrt([*(counts / counts.sum()), repeated]).astype(np.float32)


def word_terms(text: str | None) -> np.ndarray:
    """How often a text's words fall on each of ``WORDS`` terms, as roots of shares; letter case and signs are ignored."""
    counts = Counter((text or "").encode("utf-8", "surrogatepass").lower().translate(None, SIGNS).split())
    terms = np.fromiter(map(crc32, counts), np.int64, len(counts)) % WORDS
    found = np.bincount(terms, np.fromiter(counts.values(), float, len(counts)), WORDS)
    return np.sqrt(found / max(1, found.sum())).astype(np.float32)


def text_terms(text: str | None) -> np.ndarray:
    """What a text looks like, then which words it has."""
    return np.concatenate([shape_terms(text), word_terms(text)])


class Neighbours:
    """Labelled texts as latent-semantic vectors."""

    def __init__(self, terms: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int):
        self.weights = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))).astype(np.float32) + 1
        blocks = [terms[i : i + 500] for i in range(0, len(terms), 500)]
        squares = sum(weighted.T @ weighted for weighted in (block * self.weights.astype(np.float64) for block in blocks))
        values, axes = np.linalg.eigh(squares)
        self.axes = axes[:, np.argsort(-values)[:dimensions]].astype(np.float32)
        self.vectors = np.concatenate([self.place(block) for block in blocks])
        self.labels = labels.astype(np.float32)
        self.neighbours = min(neighbours, len(labels))

    def place(self, terms: np.ndarray) -> np.ndarray:
        found = (terms * self.weights) @ self.axes
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)

    def score(self, terms: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, weighted by cosine."""
        cosines = self.place(terms) @ self.vectors.T
        near = np.argpartition(-cosines, self.neighbours - 1, axis=1)[:, : self.neighbours]
        weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-6).astype(np.float64)
        return (weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1)


def is_held_out(doc_id: str = "doc_id"):
    """True for the fifth of documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Neighbours | None:
    """A vote over at most ``fit_rows`` labelled documents; None when there are none.

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1). Held-out documents
    and null labels aren't used; of a repeated ``doc_id``, the lowest label and
    the first text in order are. The sample is drawn by a hash of the id, and
    only its term vectors come to Spark's driver, 2.5 kB for each.
    """
    labelled = labels.where(~is_held_out() & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    drawn = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    texts = texts.groupBy("doc_id", "quality").agg(F.min("text").alias("text")).select("text", "quality")

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = pa.array([text_terms(t.as_py()).astype(np.float16).tobytes() for t in batch.column(0)], pa.binary())
            yield pa.record_batch([terms, batch.column(1).cast(pa.int32())], ["terms", "quality"])

    rows = texts.mapInArrow(described, "terms binary, quality int").toArrow()
    if not rows.num_rows:
        return None
    terms = np.stack([np.frombuffer(t.as_py(), np.float16) for t in rows.column("terms")])
    return Neighbours(terms, rows.column("quality").to_numpy(), DIMENSIONS, NEIGHBOURS)


def quality_score(text: str, model: Neighbours | None):
    """Column with the score of a text column, 0 to 1; higher is better.

    Null texts count as empty. Without any labelled text every score is 0.5.
    """
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        blocks = [
            model.score(np.stack([text_terms(t) for t in texts.iloc[i : i + 256]]))
            for i in range(0, len(texts), 256)
        ]
        return pd.Series(np.concatenate(blocks) if blocks else np.empty(0))

    return score(F.col(text).cast("string"))


def score_documents(docs: DataFrame, labels: DataFrame, cut: float = CUT) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    ``score`` is the share of good texts (``quality`` 1) among the labelled
    texts nearest to this one, weighted by cosine; ``predicted`` is 1 from
    ``cut`` on. Labelled texts lie as latent-semantic vectors in every task,
    and each document is compared with all of them. Only the text is looked at.
    Rows with a null ``doc_id`` keep it; an empty table gives no rows.
    """
    scored = docs.select("doc_id", quality_score("text", fit_quality(docs, labels)).alias("score"))
    return scored.select(
        "doc_id",
        F.coalesce(is_held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= cut).cast("int").alias("predicted"),
    )


def good_documents(docs: DataFrame, labels: DataFrame, cut: float = CUT) -> DataFrame:
    """The documents whose score reaches ``cut``, with all their columns."""
    return docs.where(quality_score("text", fit_quality(docs, labels)) >= cut)
