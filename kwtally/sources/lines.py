"""Corpus sources: text folders and captured-line tables, each a DataFrame of lines.

A *corpus* is a DataFrame with an ``entity`` column and a ``line`` column.
Corpora read from a capture table also carry ``path`` and ``offset``; rows
that agree on both are copies of one line, and the counting operators count
such a line once. Nothing here triggers a Spark action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtally.functions.text import entity_of_path, folder_of, is_hidden, strip_bom

LINE_KEY = ("path", "offset")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def entity_from_filename(lines: DataFrame, path: str = "path") -> DataFrame:
    """Label each line with its file's entity: the percent-decoded file name."""
    return lines.withColumn("entity", entity_of_path(path))


def captured_lines(page_lines: DataFrame, keep_hidden: bool = False) -> DataFrame:
    """Corpus of captured lines ``(path, offset, entity, line)``.

    ``page_lines`` holds ``path, offset, line``. The entity is the file's
    percent-decoded name; a byte order mark opening a file is removed; files
    whose name starts with ``_`` or ``.`` are dropped unless ``keep_hidden``.
    Copies of a line are kept here and removed by the operators that count,
    at the point where the data is smallest.
    """
    lines = page_lines.select(
        "path",
        "offset",
        entity_of_path("path").alias("entity"),
        strip_bom("line", "offset").alias("line"),
    )
    if not keep_hidden:
        lines = lines.where(~is_hidden("entity"))
    return lines


def distinct_lines(corpus: DataFrame) -> DataFrame:
    """One row per line: copies sharing ``(path, offset)`` collapse to one.

    This shuffles the line text once, hashed on the line key, so no file or
    entity lands on a single task however large it is.
    """
    return corpus.repartition(*LINE_KEY).dropDuplicates(list(LINE_KEY))


def corpus_scan(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Read a folder of text or HTML files as a corpus, one row per line.

    Spark's text reader splits large files, decompresses ``.gz``, accepts
    LF, CR and CRLF line ends, drops a leading UTF-8 byte order mark and
    skips names that start with ``_`` or ``.``. Files in sub-folders are read
    only when ``recursive`` is set. Columns: ``path, entity, line``. File
    lines have no offsets, so every row counts.
    """
    reader = spark.read.option("recursiveFileLookup", str(bool(recursive)).lower())
    raw = reader.text(path).select("value", "_metadata.file_path")
    return raw.select(
        F.col("file_path").alias("path"),
        entity_of_path("file_path").alias("entity"),
        F.col("value").alias("line"),
    )


def text_corpus(table: DataFrame, entity: str, text: str) -> DataFrame:
    """Corpus from any table with a text column; every row counts.

    Rows whose entity is null are dropped; null text gives no tokens.
    """
    corpus = table.select(F.col(entity).alias("entity"), F.col(text).alias("line")).where(
        F.col("entity").isNotNull()
    )
    return corpus


def with_folder(corpus: DataFrame) -> DataFrame:
    """Add ``folder``: the path up to its last ``/``."""
    return corpus.withColumn("folder", folder_of("path"))
