"""Count and rank keywords from the command line: ``python -m kwtally INPUT OUTPUT``.

Reads the text files under INPUT and writes two reports under OUTPUT, ``counts``
and ``ranking``. Ends with a non-zero exit code when anything fails.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from kwtally.functions.text import DEFAULT_KEYWORDS, DEFAULT_TOP_K
from kwtally.plans.jobs import keyword_ranking
from kwtally.sources.lines import corpus_scan


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds a file or folder at ``path``, in whatever store it lies."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the command and return its exit code."""
    parser = argparse.ArgumentParser(prog="kwtally", description="Count keywords in text files and rank the files.")
    parser.add_argument("input", help="folder of text or HTML files; subfolders are read too")
    parser.add_argument("output", help="new folder for the reports 'counts' and 'ranking'")
    parser.add_argument("--keyword", action="append", help=f"keyword to count, may be repeated (default: {', '.join(DEFAULT_KEYWORDS)})")
    parser.add_argument("--top", type=int, default=DEFAULT_TOP_K, help="files to rank for each keyword (default: %(default)s)")
    given = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("kwtally").getOrCreate()
    if path_exists(spark, given.output):
        print(f"kwtally: output folder exists: {given.output}", file=sys.stderr)
        return 1
    output = given.output.rstrip("/")
    keyword_ranking(
        corpus_scan(spark, given.input, recursive=True), f"{output}/counts", f"{output}/ranking", given.keyword, given.top
    )
    return 0


if __name__ == "__main__":
    sys.exit(main())
