"""Keyword counting and ranking over large text collections, on Spark.

Read a folder of text or HTML files, or any table with a text column, split
the text into tokens, count chosen keywords per file or other entity
regardless of case, merge and total those counts, and rank the top entities
for each keyword. Results are DataFrames or sorted text reports.
"""

from kwtally.functions.text import DEFAULT_KEYWORDS, DEFAULT_TOP_K, DELIMITERS, TOKEN_PATTERN

__all__ = ["DEFAULT_KEYWORDS", "DEFAULT_TOP_K", "DELIMITERS", "TOKEN_PATTERN"]
