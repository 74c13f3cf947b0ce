"""Queries over a captured crawl: the ``page_lines`` and ``crawl_files`` tables.

Each function takes a session and the folder holding the tables and returns
a DataFrame; nothing is collected. Lines come from :func:`captured_lines`:
hidden files skipped, a byte order mark at offset 0 removed, the entity
taken from the file name. Copies of a line are removed where the data is
smallest: keyword queries after matching (only hits travel), token queries
by one shuffle of the line text keyed by ``(path, offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwtally.functions.text import DEFAULT_KEYWORDS, entity_of_path, is_hidden
from kwtally.operators import context as X
from kwtally.operators import counts as C
from kwtally.operators import ranking as R
from kwtally.operators import sketches as S
from kwtally.operators import tokens as T
from kwtally.operators.hits import keyword_filter as match_keywords
from kwtally.operators.similarity import entity_profile_clusters as cluster_profiles
from kwtally.operators.similarity import similar_entities as nearest_profiles
from kwtally.operators.token_index import write_token_index
from kwtally.sources.lines import captured_lines, distinct_lines, read_table, with_folder
from kwtally.sources.storage import fresh_path
from kwtally.sources.timeline import files_listed_late, utc_day


def lines(spark: SparkSession, data_dir: str, keep_hidden: bool = False) -> DataFrame:
    """The corpus of captured lines, copies not yet removed."""
    return captured_lines(read_table(spark, data_dir, "page_lines"), keep_hidden)


def line_hits(spark: SparkSession, data_dir: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Hits per distinct line and keyword: ``path, offset, entity, keyword, hits``."""
    return match_keywords(lines(spark, data_dir), keywords)


def counts(spark: SparkSession, data_dir: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """``entity, keyword, cnt`` over the captured lines."""
    return C.keyword_counts(line_hits(spark, data_dir, keywords))


def corpus_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the non-hidden files, one per ``(path, offset)``, labelled by entity."""
    return distinct_lines(lines(spark, data_dir)).select("path", "offset", "entity", "line")


def entity_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """``entity, files, lines``: files and distinct lines behind each entity.

    Only the line keys are shuffled, never the text: copies collapse on the
    line key (no hot key possible), then lines are counted per file with
    partial counts per task, so a huge file costs one row per task.
    """
    keys = lines(spark, data_dir).select("path", "offset", "entity")
    once = keys.groupBy("path", "offset").agg(F.first("entity").alias("entity"))
    per_file = once.groupBy("entity", "path").agg(F.count(F.lit(1)).alias("lines"))
    return per_file.groupBy("entity").agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").cast("long").alias("lines")
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """``token, cnt``: every raw token's frequency, case kept."""
    return T.token_frequencies(T.tokenize(lines(spark, data_dir)))


def lowercase_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``token, cnt``: frequency of each lower-cased token."""
    return T.token_frequencies(T.lowercase_tokens(T.tokenize(lines(spark, data_dir))))


def keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, offset, entity, keyword, hits``: keyword hits in each line."""
    return line_hits(spark, data_dir)


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``entity, keyword, cnt``: hits per entity and keyword."""
    return counts(spark, data_dir)


def keyword_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``keyword, cnt``: hits of each keyword over the whole corpus."""
    return C.keyword_totals(counts(spark, data_dir))


def sort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pos, entity, keyword, cnt`` in report order."""
    return R.sort_counts(counts(spark, data_dir))


def sort_within_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """``keyword, pos, entity, cnt``: every count placed within its keyword."""
    return R.sort_within_keyword(counts(spark, data_dir))


def top_k_per_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """``keyword, rnk, entity, cnt``: the three entities with most hits per keyword."""
    return R.top_k_per_keyword(counts(spark, data_dir), 3)


def top_k_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """``keyword, rnk, entity, cnt``: top three per keyword, ties at the cut kept."""
    return R.top_k_with_ties(counts(spark, data_dir), 3)


def _rates(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = lines(spark, data_dir)
    hits = C.keyword_counts(match_keywords(corpus, DEFAULT_KEYWORDS))
    return C.keyword_rates(hits, T.line_token_totals(corpus))


def keyword_rate_per_thousand(spark: SparkSession, data_dir: str) -> DataFrame:
    """``entity, keyword, hits, tokens, rate``: hits per thousand tokens."""
    return _rates(spark, data_dir)


def top_k_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """``keyword, rnk, entity, hits, rate``: top three entities by rate per keyword."""
    return R.top_k_by_rate(_rates(spark, data_dir), 3)


def keyword_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``keyword, entities, files, lines, hits``: how widely each keyword is used."""
    return C.keyword_document_frequency(line_hits(spark, data_dir))


def keyword_share_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``entity, keyword, cnt, share``: each keyword's part of an entity's hits."""
    return C.keyword_shares(counts(spark, data_dir))


def keyword_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """``entity, keyword, cnt`` for every entity with a line and every keyword, zeros kept."""
    corpus = lines(spark, data_dir)
    hits = C.keyword_counts(match_keywords(corpus, DEFAULT_KEYWORDS))
    return C.keyword_matrix(hits, corpus.select("entity"), DEFAULT_KEYWORDS)


def keyword_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """``keyword_a, keyword_b, lines, entities`` for keyword pairs sharing a line."""
    return C.keyword_cooccurrence(line_hits(spark, data_dir))


def folder_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``folder, entity, keyword, cnt``: partial counts of each input folder."""
    hits = with_folder(line_hits(spark, data_dir))
    return hits.groupBy("folder", "entity", "keyword").agg(F.sum("hits").cast("long").alias("cnt"))


def _file_stats_with_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file keyword stats of listed files, with the file's ``modified_at``.

    The join happens after lines are reduced to one row per file and keyword.
    """
    listing = read_table(spark, data_dir, "crawl_files").select("path", "modified_at")
    return C.file_keyword_stats(line_hits(spark, data_dir)).join(listing, "path")


def daily_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``day, keyword, cnt, entities``: hits per UTC day of file modification."""
    stats = _file_stats_with_listing(spark, data_dir)
    day = utc_day("modified_at")
    per_entity = stats.groupBy(day.alias("day"), "keyword", "entity").agg(F.sum("hits").alias("cnt"))
    return per_entity.groupBy("day", "keyword").agg(
        F.sum("cnt").cast("long").alias("cnt"), F.count(F.lit(1)).alias("entities")
    )


def keyword_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """``entity, keyword, first_seen, last_seen, files`` by file modification time."""
    stats = _file_stats_with_listing(spark, data_dir)
    return stats.groupBy("entity", "keyword").agg(
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
        F.count(F.lit(1)).alias("files"),
    )


def distinct_tokens_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``entity, tokens, distinct_tokens``: vocabulary size of each entity.

    One pass: each entity's token counts give both the total (their sum)
    and the vocabulary (their number).
    """
    vocab = T.entity_token_counts(T.lowercase_tokens(T.tokenize(lines(spark, data_dir))))
    return vocab.groupBy("entity").agg(
        F.sum("cnt").cast("long").alias("tokens"), F.count(F.lit(1)).alias("distinct_tokens")
    )


def approx_distinct_tokens_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``entity, est_distinct``: HyperLogLog estimate of each entity's vocabulary."""
    return S.approx_distinct_tokens(lines(spark, data_dir))


def top_tokens_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``entity, rnk, token, cnt``: the ten most frequent lower-cased tokens per entity."""
    vocab = T.entity_token_counts(T.lowercase_tokens(T.tokenize(lines(spark, data_dir))))
    ranked = R.top_k(vocab, ["entity"], [F.desc("cnt"), "token"], 10)
    return ranked.select("entity", "rnk", "token", "cnt")


def heavy_hitter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``token, est_cnt``: lower-cased tokens above one in a thousand of all tokens."""
    return S.heavy_hitters(T.lowercase_tokens(T.tokenize(lines(spark, data_dir))), 1000)


def similar_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """``entity, rnk, other, similarity``: three most alike keyword profiles per entity."""
    return nearest_profiles(counts(spark, data_dir), DEFAULT_KEYWORDS, 3)


def entity_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """``entity, cluster, ...``: entities grouped by their keyword emphasis."""
    return cluster_profiles(counts(spark, data_dir), DEFAULT_KEYWORDS)


def orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, entity, lines, rows`` for captured paths missing from the listing."""
    raw = read_table(spark, data_dir, "page_lines").select("path", "offset")
    per_line = raw.groupBy("path", "offset").agg(F.count(F.lit(1)).alias("copies"))
    per_path = per_line.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("copies").cast("long").alias("rows")
    )
    listing = read_table(spark, data_dir, "crawl_files").select("path")
    return per_path.join(listing, "path", "left_anti").select(
        "path", entity_of_path("path").alias("entity"), "lines", "rows"
    )


def corpus_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed file: entity, skipped, lines, repeated_rows, null_lines and hits.

    Hits count every file, hidden or not. Line statistics move only keys.
    """
    listing = read_table(spark, data_dir, "crawl_files").select("path")
    every = lines(spark, data_dir, keep_hidden=True)
    per_line = every.groupBy("path", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.col("line").isNull().cast("int")).alias("null")
    )
    per_file = per_line.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("copies") - 1).cast("long").alias("repeated_rows"),
        F.sum("null").cast("long").alias("null_lines"),
    )
    hits = match_keywords(every, DEFAULT_KEYWORDS).groupBy("path").agg(
        F.sum("hits").cast("long").alias("hits")
    )
    entity = entity_of_path("path")
    return (
        listing.join(per_file, "path", "left")
        .join(hits, "path", "left")
        .select(
            "path",
            entity.alias("entity"),
            is_hidden(entity).alias("skipped"),
            F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
            F.coalesce("repeated_rows", F.lit(0)).cast("long").alias("repeated_rows"),
            F.coalesce("null_lines", F.lit(0)).cast("long").alias("null_lines"),
            F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
        )
    )


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, modified_at, listed_at, max_seen`` of files a 2-day watermark drops."""
    listing = read_table(spark, data_dir, "crawl_files")
    return files_listed_late(listing, lateness_days=2).select(
        "path", "modified_at", "listed_at", "max_seen"
    )


def entity_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, keyword, cnt, entities``: counts per entity name without its file extension.

    One region is often saved as ``Ab``, ``Ab.html`` and ``Ab.txt``; this adds
    their counts together. The extension is a final ``.`` followed by letters
    or digits; a name that is only an extension keeps it.
    """
    named = counts(spark, data_dir).withColumn(
        "name", F.regexp_replace("entity", r"(?<=.)\.[A-Za-z0-9]+$", "")
    )
    return named.groupBy("name", "keyword").agg(
        F.sum("cnt").cast("long").alias("cnt"), F.count(F.lit(1)).alias("entities")
    )


def keyword_hits_per_folder_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """``folder, day, keyword, cnt, files``: which drops brought which topics.

    Hits of listed, non-hidden files per input folder and UTC day the file
    was listed; ``files`` counts the files of that folder and day holding a
    hit of the keyword. Lines are reduced to per-file rows before the join.
    """
    listing = read_table(spark, data_dir, "crawl_files").select("path", utc_day("listed_at").alias("day"))
    per_file = C.file_keyword_stats(line_hits(spark, data_dir)).join(listing, "path")
    return with_folder(per_file).groupBy("folder", "day", "keyword").agg(
        F.sum("hits").cast("long").alias("cnt"), F.count(F.lit(1)).alias("files")
    )


def entity_keyword_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """``entity, keyword, week_start, cnt``: an entity's hits by week of file modification.

    Weeks begin on Monday in UTC. Only listed, non-hidden files count.
    """
    monday = F.date_sub(F.next_day(utc_day("modified_at"), "Mon"), 7)
    listing = read_table(spark, data_dir, "crawl_files").select("path", monday.alias("week_start"))
    per_file = C.file_keyword_stats(line_hits(spark, data_dir)).join(listing, "path")
    return per_file.groupBy("entity", "keyword", "week_start").agg(F.sum("hits").cast("long").alias("cnt"))


def keyword_example_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``entity, keyword, pos, path, offset, line``: the lines in which an entity uses a keyword.

    ``pos`` numbers them by path, then offset, so the first few serve as
    examples. Numbering moves only keys; the text joins in afterwards.
    """
    used = line_hits(spark, data_dir).select("path", "offset", "entity", "keyword")
    numbered = R.number_rows(used, ["path", "offset"], within=["entity", "keyword"])
    text = lines(spark, data_dir).select("path", "offset", "line").join(
        used.select("path", "offset").distinct(), ["path", "offset"], "left_semi"
    )
    found = numbered.join(text.dropDuplicates(["path", "offset"]), ["path", "offset"])
    return found.select("entity", "keyword", "pos", "path", "offset", "line")


def missed_keyword_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """``keyword, form, cnt, entities``: tokens that hold a keyword but aren't hits, such as plurals."""
    return X.missed_keyword_forms(lines(spark, data_dir))


def keyword_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """``keyword, neighbour, before, after, lift``: the words that stand next to each keyword."""
    return X.keyword_neighbours(lines(spark, data_dir))


def corpus_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """``token, path, entity, cnt, lines``: every token by file, written as a table ordered by token.

    The table goes to a new folder ``token-index-...`` under the session's
    checkpoint folder.
    """
    index = fresh_path(spark, "token-index")
    write_token_index(lines(spark, data_dir), index)
    return spark.read.parquet(index)


def ranking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """``day, keyword, rnk, entity, cnt``: the three leaders after each day of file modification."""
    stats = _file_stats_with_listing(spark, data_dir)
    days = stats.groupBy(utc_day("modified_at").alias("day"), "entity", "keyword").agg(F.sum("hits").alias("cnt"))
    return R.ranking_history(days, 3)
