"""Web archives: WARC files of captured pages, and an index of their captures in order."""

from __future__ import annotations

import re
import uuid
from base64 import b32encode
from collections.abc import Iterable, Iterator
from hashlib import sha1
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtally.llm.buckets import runs
from kwtally.llm.tables import saved
from kwtally.sources.storage import fresh_path

BLANK_LINE = "\r\n\r\n"
RECORDS_PER_FILE = 50_000
ROWS_PER_BATCH = 10_000
ENTRIES_PER_RANGE = 200_000
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# How every record begins; its last digit is left to what follows.
MARK = "WARC/1."
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURES = ("response", "revisit", "resource")


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC digests are written."""
    digits = F.sha1(payload.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def write_archives(pages: DataFrame, path: str, run: str, captured_at: str, least_bytes: int = 0) -> None:
    """Write a WARC record for each row of ``page_id, url, html`` to gzipped files under ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest ``page_id`` is kept as a response and the others become revisits
    that refer to it and hold no payload. Spark's text writer makes the files:
    every record ends with the blank line that WARC asks for.
    """
    pages = pages.select(
        "page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
    ).withColumns({"digest": sha1_base32(F.col("html")), "bytes": F.octet_length("html")})
    copies = saved(
        pages.where(F.col("bytes") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages"),
        "copied-payloads",
    )
    revisit = F.col("page_id") < F.col("original")
    block = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("bytes"),
        F.lit(BLANK_LINE),
        F.when(revisit, "").otherwise(F.col("html")),
    )
    # Line breaks would end a header, so white space in an address is escaped.
    address = F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20"), F.lit("\r\n"))
    record = F.concat(
        F.lit(f"{MARK}1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Record-ID: <urn:uuid:{run}#"),
        F.col("page_id"),
        F.lit(">\r\n"),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: <urn:uuid:{run}#"), "original", F.lit(">\r\n"))).otherwise(""),
        F.coalesce(address, F.lit("")),
        F.lit(f"WARC-Date: {captured_at}\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block"),
        F.lit(BLANK_LINE),
        F.col("block"),
    )
    records = pages.join(copies, "digest", "left").where("page_id is not null").withColumn("block", block).select(record)
    writer = records.write.option("lineSep", BLANK_LINE).option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer.text(path, compression="gzip")


def whole_records(pieces: Iterable[tuple[str, bytes]]) -> Iterator[tuple[str, dict[str, str], bytes]]:
    """``(archive, fields, block)`` of every record, fields by lower-case name.

    ``pieces`` are ``(archive, bytes)``: what stands between the marks of each
    archive, in order. A mark may also stand inside a record, so pieces are put
    together until a record has the length that it states. What follows a
    record before the next one is passed over, and so is a last record that
    its archive breaks off.
    """
    begins, blank, mark = re.compile(rb"\d\r\n"), BLANK_LINE.encode(), MARK.encode()
    last, held, size, whole = None, [], 0, None
    for archive, piece in pieces:
        if archive != last or not held:
            last, held, size, whole = archive, [piece] if begins.match(piece) else [], len(piece), None
        else:
            held += mark, piece
            size += len(mark) + len(piece)
        if held and whole is None:
            held = [b"".join(held)]
            split = held[0].find(blank)
            if split >= 0:
                lines = held[0][:split].decode("utf-8", "replace").split("\r\n")[1:]
                fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
                whole = split + len(blank) + int(fields.get("content-length") or 0)
        if whole is not None and size >= whole:
            yield archive, fields, b"".join(held)[split + len(blank) : whole]
            held = []


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the gzipped WARC files under ``path``, whoever wrote them.

    ``record_id, url, captured_at, record_type, refers_to, payload_bytes,
    payload_digest, archive``. The payload of an HTTP record is what follows the
    HTTP header. Its length and digest are those of the bytes read; a revisit
    states those of the payload it refers to, or null. Each file is read by one
    task from first to last record, holding a record at a time.
    """

    names = ["record_id", "url", "captured_at", "record_type", "refers_to", "payload_bytes", "payload_digest", "archive"]
    types = [pa.int64() if name == "payload_bytes" else pa.string() for name in names]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)], names)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((a.as_py(), v.as_py()) for b in batches for a, v in zip(b.column(0), b.column(1)))
        rows = []
        for archive, fields, block in whole_records(pieces):
            head, payload = b"", block
            if fields.get("content-type", "").lower().startswith("application/http"):
                head, _, payload = block.partition(BLANK_LINE.encode())
            size, digest = len(payload), b32encode(sha1(payload).digest()).decode()
            if fields.get("warc-type") == "revisit":
                stated = re.search(rb"(?im)^content-length:\s*(\d+)", head)
                size = int(stated[1]) if stated else None
                digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
            named = [fields.get(f"warc-{name}") for name in ("record-id", "target-uri", "date", "type", "refers-to")]
            rows.append((*named, size, digest, archive))
            if len(rows) == ROWS_PER_BATCH:
                yield batch_of(rows)
                rows = []
        yield batch_of(rows)

    # Spark can't split gzipped files, which keeps their pieces together and in order.
    files = spark.read.option("lineSep", MARK).option("pathGlobFilter", "*.gz").option("recursiveFileLookup", "true").text(path)
    pieces = files.select(F.col("_metadata.file_path").alias("archive"), F.col("value").cast("binary").alias("piece"))
    return pieces.mapInArrow(parse, ", ".join(f"{n} {'long' if n == 'payload_bytes' else 'string'}" for n in names))


def url_key(url: str) -> Column:
    """An address in sorting form: host names from the right, then the path."""
    bare = F.lower(F.regexp_replace(url, r"^[A-Za-z]+://(?:www\.)?|#.*$", ""))
    host = F.regexp_extract(bare, "^[^/?]*", 0)
    rest = F.substring(bare, F.length(host) + 1, F.length(bare))
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(""))


class LoserTree:
    """Merges sorted runs, holding the next entry of each.

    Each inner place remembers who lost there, so a step replays one path.
    """

    def __init__(self, runs: Iterable[Iterable]):
        self.runs = [iter(run) for run in runs]
        self.losers = [None] * len(self.runs)
        self.heads = [()] * len(self.runs)
        for number in range(len(self.runs)):
            self.advance(number)

    def advance(self, number: int) -> None:
        """Take the next entry of a run and let it play; a run that is used up comes after all others."""
        self.heads[number] = next(((0, entry, number) for entry in self.runs[number]), (1,))
        place = (number + len(self.runs)) // 2
        while place:
            other = self.losers[place]
            if other is None:
                self.losers[place] = number
                return
            if self.heads[other] < self.heads[number]:
                self.losers[place], number = number, other
            place //= 2
        self.winner = number

    def __iter__(self) -> Iterator[tuple]:
        """``(entry, run)`` of every entry, in order."""
        while self.runs and self.heads[self.winner] != (1,):
            _, entry, number = self.heads[self.winner]
            yield entry, number
            self.advance(number)


def capture_history(records: DataFrame, last_key: str = "record_id") -> DataFrame:
    """``records`` with ``url_key``, in the order of ``url_key, captured_at`` and ``last_key``.

    Each archive gives a run of captures sorted by these keys. The keys are cut
    into ranges of about ``ENTRIES_PER_RANGE`` captures, also within one
    address, and a task merges what all runs hold of its range. Null keys sort
    as empty addresses and times.
    """
    order = ["url_key", "captured_at", last_key]
    records = records.withColumns({"url_key": url_key("url"), "captured_at": F.coalesce("captured_at", F.lit(""))})
    entries = saved(records, "captures")
    shuffled = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(shuffled, entries.count() // ENTRIES_PER_RANGE + 1)
    held = entries.repartitionByRange(ranges, *order).sortWithinPartitions("archive", *order)

    def keys(part: pa.Table, first: int) -> Iterator[tuple]:
        """The sorting keys of a run with their places, made a batch at a time."""
        for batch in part.select(order).to_batches(max_chunksize=1000):
            for key in zip(*(column.to_pylist() for column in batch.columns)):
                yield *key, first
                first += 1

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(runs(batches, ["archive"]))
        if not parts:
            return
        first = [0, *accumulate(map(len, parts))]
        places = (entry[-1] for entry, _ in LoserTree(map(keys, parts, first)))
        rows = pa.concat_tables(parts).combine_chunks()
        while chosen := list(islice(places, ROWS_PER_BATCH)):
            yield from rows.take(pa.array(chosen)).to_batches()

    return held.mapInArrow(merge, held.schema)


def archive_captures(spark: SparkSession, path: str) -> DataFrame:
    """The capture history of the gzipped WARC files under ``path``: an index of what they hold.

    Responses, revisits and resources count as captures, other records don't.
    """
    return capture_history(read_archives(spark, path).where(F.col("record_type").isin(*CAPTURES)))


def archive_pages(pages: DataFrame, captured_at: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to WARC files, read them back and return their capture history.

    One row for each page: ``page_id, payload_bytes, payload_digest,
    record_type, refers_to, url_key, captured_at, archive``. ``captured_at`` is the
    time that the records state. The files stay under the session's checkpoint
    folder.

    Null payloads count as empty and null addresses sort first. Rows with a
    null ``page_id`` are left out; a repeated one gives repeated records. An
    empty table gives no rows. Other columns are ignored.
    """
    spark, run = pages.sparkSession, str(uuid.uuid4())
    path = fresh_path(spark, "warc")
    write_archives(pages, path, run, captured_at, least_bytes)
    number = lambda name: F.nullif(F.regexp_extract(name, r"#(-?\d+)>", 1), F.lit("")).cast("long")
    records = read_archives(spark, path).withColumns({"page_id": number("record_id"), "refers_to": number("refers_to")})
    return capture_history(records, "page_id").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive"
    )
