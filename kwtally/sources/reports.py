"""Text reports: write counts and rankings as sorted lines, and read them back.

A counts report line is ``entity:keyword<TAB>cnt``; a ranking report line is
``keyword:cnt<TAB>entity``. A report is one folder of part files that, read
in name order, give the lines in order. Writing refuses an existing folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtally.functions.text import folder_of
from kwtally.operators.ranking import number_rows

LINE_KEY = ("path", "offset")

# The count field of a well-formed line: a signed decimal padded by spaces.
COUNT_PATTERN = r"\A *[+-]?[0-9]+ *\z"

_BREAKS = "[\t\r\n]"


def _checked(entity: Column, line: Column) -> Column:
    """``line``, or a task failure when the entity would break the line format."""
    return F.when(
        entity.rlike(_BREAKS),
        F.raise_error(F.concat(F.lit("entity holds TAB, CR or LF: "), entity)),
    ).otherwise(line)


def counts_line() -> Column:
    """The counts report line ``entity:keyword<TAB>cnt`` of a counts row."""
    line = F.concat_ws("", "entity", F.lit(":"), "keyword", F.lit("\t"), F.col("cnt").cast("string"))
    return _checked(F.col("entity"), line)


def ranking_line() -> Column:
    """The ranking report line ``keyword:cnt<TAB>entity`` of a ranking row."""
    line = F.concat_ws("", "keyword", F.lit(":"), F.col("cnt").cast("string"), F.lit("\t"), "entity")
    return _checked(F.col("entity"), line)


def _in_order(rows: DataFrame, order: list[str], single_file: bool) -> DataFrame:
    """Rows sorted over all partitions, or within the only one."""
    return rows.repartition(1).sortWithinPartitions(*order) if single_file else rows.orderBy(*order)


def counts_report_lines(counts: DataFrame, single_file: bool = False) -> DataFrame:
    """``value`` lines of a counts report, sorted by entity then keyword (UTF-8 bytes)."""
    return _in_order(counts, ["entity", "keyword"], single_file).select(counts_line().alias("value"))


def ranking_report_lines(ranking: DataFrame, single_file: bool = False) -> DataFrame:
    """``value`` lines of a ranking report, sorted by keyword then rank."""
    return _in_order(ranking, ["keyword", "rnk"], single_file).select(ranking_line().alias("value"))


def counts_report_sink(counts: DataFrame, path: str, single_file: bool = False) -> None:
    """Write counts as a report folder; the range-sorted part files keep the order."""
    counts_report_lines(counts, single_file).write.mode("errorifexists").text(path)


def ranking_report_sink(ranking: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a ranking (``keyword, rnk, entity, cnt``) as a report folder."""
    ranking_report_lines(ranking, single_file).write.mode("errorifexists").text(path)


def read_report_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a report folder back as ``line_no, value`` in file order.

    Part files are taken in name order; inside a file, its splits by their
    start byte and each split's lines as read. Numbering is distributed.
    """
    raw = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    numbered = number_rows(raw, ["_file", "_block", "_seq"], name="line_no")
    return numbered.select("line_no", "value")


def report_lines_from_folder(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Report lines of saved report folders as ``path, value``; every row counts."""
    reader = spark.read.option("recursiveFileLookup", str(bool(recursive)).lower())
    return reader.text(path).select(F.col("_metadata.file_path").alias("path"), "value")


def parse_report_lines(report_lines: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Parse report lines: ``path, offset, run, value, entity, keyword, cnt, reason``.

    Rows repeating ``(path, offset)`` count once when both columns exist;
    empty values are dropped unless ``keep_empty`` (their reason is null
    and so are the parsed fields). ``reason`` is null for a well-formed line and
    otherwise the first that applies: ``no_tab``, ``extra_field``,
    ``no_colon`` (no colon before the TAB, or an empty keyword) or
    ``bad_count`` (count not a padded, signed decimal within 64 bits).
    """
    lines = report_lines
    if all(c in lines.columns for c in LINE_KEY):
        lines = lines.dropDuplicates(list(LINE_KEY))
    else:
        lines = lines.withColumn("offset", F.lit(None).cast("long"))
    if not keep_empty:
        lines = lines.where(F.col("value") != "")
    value = F.col("value")
    tabs = F.size(F.split(value, "\t")) - 1
    key = F.substring_index(value, "\t", 1)
    count_text = F.substring_index(value, "\t", -1)
    keyword = F.substring_index(key, ":", -1)
    count_ok = count_text.rlike(COUNT_PATTERN)
    parsed = F.when(count_ok, F.trim(F.regexp_replace(count_text, r"^ *\+", " ")).try_cast("long"))
    reason = (
        F.when(value == "", F.lit(None))
        .when(tabs == 0, F.lit("no_tab"))
        .when(tabs > 1, F.lit("extra_field"))
        .when(~key.contains(":") | (keyword == ""), F.lit("no_colon"))
        .when(parsed.isNull(), F.lit("bad_count"))
    )
    ok = reason.isNull() & (value != "")
    out = lines.select(
        "path",
        "offset",
        folder_of("path").alias("run"),
        "value",
        F.when(ok, key.substr(F.lit(1), F.length(key) - F.length(keyword) - 1)).alias(
            "entity"
        ),
        F.when(ok, keyword).alias("keyword"),
        F.when(ok, parsed).alias("cnt"),
        reason.alias("reason"),
    )
    return out


def counts_report_scan(report_lines: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Well-formed report lines as ``path, offset, run, entity, keyword, cnt``.

    Keys written twice are not summed and keywords are kept as written. When
    ``quarantine`` is given, the malformed lines (with path and offset) are
    written there as Parquet first, so none is dropped silently.
    """
    parsed = parse_report_lines(report_lines)
    if quarantine is not None:
        counts_report_validate(parsed).write.mode("errorifexists").parquet(quarantine)
    return parsed.where(F.col("reason").isNull()).select(
        "path", "offset", "run", "entity", "keyword", "cnt"
    )


def read_counts_report(spark: SparkSession, path: str, quarantine: str | None = None) -> DataFrame:
    """Saved counts report folders under ``path`` as a typed table (see :func:`counts_report_scan`)."""
    return counts_report_scan(report_lines_from_folder(spark, path), quarantine)


def counts_report_validate(parsed_or_lines: DataFrame) -> DataFrame:
    """Malformed report lines: ``path, offset, run, value, reason``."""
    parsed = parsed_or_lines
    if "reason" not in parsed.columns:
        parsed = parse_report_lines(parsed)
    return parsed.where(F.col("reason").isNotNull()).select("path", "offset", "run", "value", "reason")
