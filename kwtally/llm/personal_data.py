"""Personal data in texts: known forms, and what stands where known forms stand."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwtally.llm.tables import saved

KINDS = ("email", "ip", "card", "phone")
IN_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Repeats give nothing back, which keeps long runs of digits linear; as each
# pattern takes whole runs of digits, that finds the same matches.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# What an unknown identifier may look like: groups of digits, or a word of up to
# 64 signs with a digit, a capital after a small letter, or one of @_.()[] between letters.
IDENTIFIER = re.compile(
    r"(?<!\S)(?:\+?[0-9]+(?:[ -][0-9]+)+(?!\S)"
    r"|(?=[^\s0-9]{0,63}[0-9]|\S{0,62}[a-z][A-Z]|\S{0,61}[^\W\d_][@_.()\[\]]+[^\W\d_])\S{3,64}(?!\S))"
)
CONTEXT_WORDS = 2
MIN_SEEDS = 3
MIN_CONFIDENCE = 0.8
ROUNDS = 3


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost e-mail addresses: around each @, as far as the signs allow."""
    passed, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > passed and text[start - 1] in IN_NAME:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            passed = domain.end()
            yield start, passed
        at = text.find("@", max(at + 1, passed))


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of e-mail and IP addresses, card and phone numbers, by kind, then start."""
    found = [("email", *span) for span in emails(text)]
    for match in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append(("phone", *match.span()))
    return found


def context(text: str, start: int) -> str | None:
    """The ``CONTEXT_WORDS`` words before a place, in lower case; null when there are fewer."""
    words = text[max(0, start - 80) : start].lower().split()
    return " ".join(words[-CONTEXT_WORDS:]) if len(words) > CONTEXT_WORDS or start <= 80 and len(words) == CONTEXT_WORDS else None


def confident_contexts(marks: DataFrame) -> DataFrame:
    """``pattern``: contexts that foretell personal data.

    ``marks`` holds ``pattern, instance, known``. Instances of known forms
    score 1, others as high as the best context they stand in. A context's
    confidence is the mean score of its distinct instances, and counts when at
    least ``MIN_SEEDS`` of them are known. After ``ROUNDS`` rounds of scoring
    one side by the other, contexts from ``MIN_CONFIDENCE`` on are returned.
    """
    edges = saved(
        marks.where("pattern is not null")
        .groupBy("pattern", "instance")
        .agg(F.max(F.col("known").cast("double")).alias("score")),
        "context-instances",
    )
    seeded = edges.groupBy("pattern").agg(F.sum("score").alias("seeds")).where(F.col("seeds") >= MIN_SEEDS)
    edges = saved(edges.join(seeded.select("pattern"), "pattern", "left_semi"), "seeded-contexts")
    for _ in range(ROUNDS):
        patterns = edges.groupBy("pattern").agg(F.avg("score").alias("confidence"))
        reached = edges.join(patterns, "pattern").groupBy("instance").agg(F.max("confidence").alias("reached"))
        edges = saved(
            edges.join(reached, "instance").select("pattern", "instance", F.greatest("score", "reached").alias("score")),
            "scored-contexts",
        )
    patterns = edges.groupBy("pattern").agg(F.avg("score").alias("confidence"))
    return patterns.where(F.col("confidence") >= MIN_CONFIDENCE).select("pattern")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` for every document.

    The counts and ``base_sha256``, the SHA-256 of the list ``kind:start:end``
    by kind and start, are those of the known forms. ``spans`` adds, as kind
    ``context``, what may be an identifier (``IDENTIFIER``) and follows the same
    words as known forms do across the corpus: codes, user names such as
    ``ann_lee`` or ``annLee``, disguised addresses and grouped digits. Places count characters, ends are exclusive.

    Null texts count as empty. Every row is read for itself, also when
    ``doc_id`` is null or repeated; an empty table gives no rows. Other columns
    are ignored.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or ""
                found = known_forms(text)
                base = ",".join(f"{k}:{a}:{b}" for k, a, b in found)
                taken = sorted((a, b) for _, a, b in found)
                marks = [(context(text, a), text[a:b].lower(), True, a, b) for a, b in taken]
                at = 0
                for match in IDENTIFIER.finditer(text):
                    while at < len(taken) and taken[at][1] <= match.start():
                        at += 1
                    if at == len(taken) or taken[at][0] >= match.end():
                        marks.append((context(text, match.start()), match[0].lower(), False, *match.span()))
                keys = ("pattern", "instance", "known", "start", "end")
                counts = [sum(k == kind for k, _, _ in found) for kind in KINDS]
                rows.append((*counts, hashlib.sha256(base.encode()).hexdigest(), base, [dict(zip(keys, m)) for m in marks]))
            mark = pa.struct([("pattern", pa.string()), ("instance", pa.string()), ("known", pa.bool_()), ("start", pa.int64()), ("end", pa.int64())])
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.list_(mark)]
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "base", "marks"]
            yield pa.record_batch([batch.column(0), *columns], names)

    schema = (
        f"doc_id long, {', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, base string, "
        "marks array<struct<pattern string, instance string, known boolean, start long, end long>>"
    )
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(read, schema)
    found = saved(found.withColumn("row", F.monotonically_increasing_id()), "personal-data")
    marks = found.select("row", F.inline("marks"))
    more = (
        marks.where("not known")
        .join(confident_contexts(marks), "pattern", "left_semi")
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("more"))
    )
    added = F.array_join(F.transform("more", lambda x: F.concat_ws(":", F.lit("context"), x["start"], x["end"])), ",")
    spans = F.concat_ws(",", F.when(F.col("base") != "", F.col("base")), added)
    return found.join(more, "row", "left").select("doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", spans.alias("spans"))
