"""An index of all tokens by file, to count new keywords without reading the corpus again."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwtally.functions.text import tokens
from kwtally.operators.hits import keyword_list

# Bytes of text for one task, and of a file that are counted together.
TASK_BYTES = 8 << 20
BLOCK_BYTES = 1 << 20


def task_count(corpus: DataFrame) -> int:
    """Tasks among which a corpus is divided, so that none gets more to hold when the corpus grows."""
    size = F.coalesce(F.octet_length("line"), F.lit(0)) + F.octet_length("path")
    return (corpus.agg(F.sum(size.cast("long"))).first()[0] or 0) // TASK_BYTES + 1


def token_index(corpus: DataFrame, tasks: int | None = None) -> DataFrame:
    """``token, path, entity, cnt, lines``: occurrences of each lower-cased token in each file.

    ``lines`` counts the file's lines that hold the token. Counts are made per
    line, then per block of a file, where the lines already are, and last per
    file, so a very large file spreads over many tasks.
    """
    tasks = tasks or task_count(corpus)
    block = ["path", "block"]
    placed = corpus.withColumn("block", F.floor(F.col("offset") / BLOCK_BYTES)).repartition(tasks, *block)
    found = placed.dropDuplicates([*block, "offset"]).select(*block, "offset", "entity", F.explode(tokens("line")).alias("token"))
    per_line = found.groupBy(*block, "offset", "entity", F.lower("token").alias("token")).agg(F.count("*").alias("cnt"))
    per_block = per_line.groupBy(*block, "entity", "token").agg(F.sum("cnt").alias("cnt"), F.count("*").alias("lines"))
    return per_block.repartition(tasks, "token", "path").groupBy("token", "path", "entity").agg(
        F.sum("cnt").alias("cnt"), F.sum("lines").alias("lines")
    )


def write_token_index(corpus: DataFrame, path: str) -> None:
    """Write :func:`token_index` as Parquet ordered by token.

    Each file then holds a narrow range of tokens, so looking some up skips
    all others by their statistics. A frequent token spreads over several files.
    """
    tasks = task_count(corpus)
    index = token_index(corpus, tasks).select("token", "path", "entity", "cnt", "lines")
    index.repartitionByRange(tasks, "token", "path").sortWithinPartitions("token", "path").write.parquet(path)


def indexed_keyword_counts(index: DataFrame, keywords: Iterable[str] | None = None) -> DataFrame:
    """``entity, keyword, cnt`` from a token index, equal to a fresh count of the corpus."""
    found = index.where(F.col("token").isin(keyword_list(keywords)))
    return found.groupBy("entity", F.col("token").alias("keyword")).agg(F.sum("cnt").alias("cnt"))
